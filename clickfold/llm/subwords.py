"""SentencePiece encoding and decoding, with words solved together along their common prefixes.

A SentencePiece BPE model merges neighbours by rank. A split of a word is the
model's own exactly when each pair of neighbouring pieces is what merging
gives for that pair alone. Each prefix of a word therefore has one best last
piece, found from the results of its shorter prefixes, as in a Viterbi search
in which forbidden neighbours have no score. Distinct words are sorted, so
that a word starts from the results that it shares with the word before.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.session import ship_library
from clickfold.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: A word with what stands before it. Pieces never hold a mark after another character, and line ends are in no piece.
WORDS = re.compile(f"(?:{MARK}+|\n)[^{MARK}\n]*")
#: Bytes of words that a Python worker remembers within a partition, counted with what Python adds to each.
REMEMBERED_BYTES = 130_000_000
ENTRY_BYTES = 250
#: Pairs of pieces remembered; they take about 70 MB.
REMEMBERED_PAIRS = 300_000


def split_words(text: str) -> list[str]:
    """The parts of a text that can be encoded alone.

    Each begins with a line end or with its marks. A single mark, which most
    words have, is left out.
    """
    if not text:
        return []
    if "  " in text or text[0] == " " or MARK in text:
        found = WORDS.findall(MARK + text.replace(" ", MARK))
        return [word[1:] if word[0] == MARK and word[1:2] != MARK else word for word in found]
    return text.replace("\n", " \n").split(" ")


class Pieces:
    """The pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        model_pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [model_pieces.id_to_piece(i) for i in range(model_pieces.get_piece_size())]
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in range(len(self.texts)) if model_pieces.is_byte(i)}
        normal = [i for i in range(len(self.texts)) if not (model_pieces.is_byte(i) or model_pieces.is_control(i) or model_pieces.is_unknown(i))]
        self.ids = {self.texts[i]: i for i in normal}
        self.rank = {self.texts[i]: -model_pieces.get_score(i) for i in normal}
        code = lambda i: i.to_bytes(4, sys.byteorder)
        self.codes = {piece: code(i) for piece, i in self.ids.items()}
        self.byte_codes = {value: code(i) for value, i in self.bytes.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}  # ids of words, as 32-bit integers
        self.held = 0  # their bytes
        self.whole = {piece for piece in self.ids if len(piece) > 1 and self.merge(piece) == [piece]}
        sizes: dict[str, set[int]] = {}
        for piece in self.whole:
            sizes.setdefault(piece[-2:], {1}).add(len(piece))
        #: Lengths, longest first, of the pieces that end with two given characters.
        self.sizes = {end: sorted(own, reverse=True) for end, own in sizes.items()}
        values, own = {i: bytes([b]) for b, i in self.bytes.items()}, set(normal)
        self.decoded = [values[i] if i in values else text.replace(MARK, " ").encode() if i in own else b"" for i, text in enumerate(self.texts)]

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def forget_words(self) -> None:
        self.known.clear()
        self.held = 0

    def neighbours(self, left: str, right: str) -> bool:
        """Whether merging leaves the text of two pieces as exactly these two."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return found

    def solve(self, words: list[str]) -> None:
        """Encode distinct words in sorted order, which walks their trie depth first.

        ``last[n]`` is the last piece of the current word's first n characters.
        Entries up to the prefix shared with the previous word stay valid.
        """
        codes, whole, sizes, pairs, known, single = self.codes, self.whole, self.sizes, self.pairs, self.known, (1,)
        last, found, before = [""], [b""], ""  # by prefix length: its last piece, and the ids of all its pieces
        for word in sorted([word if word[:1] == "\n" or word[:1] == MARK else MARK + word for word in words]):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], found[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in sizes.get(word[end - 2:end], single) if end > 1 else single:
                    piece = word[end - size:end]
                    if size == 1 or size <= end and piece in whole:
                        pair = (last[end - size], piece)
                        if size == end or (pairs[pair] if pair in pairs else self.neighbours(*pair)):
                            last.append(piece)
                            found.append(found[end - size] + (codes[piece] if piece in codes else b"".join([self.byte_codes[b] for b in piece.encode()])))
                            break
            before = word
            known[word[1:] if word[0] == MARK and word[1:2] != MARK else word] = found[-1]

    def encode(self, rows: list[str]) -> list[np.ndarray]:
        """Ids of each text, as SentencePiece gives them: spaces become marks, and one mark is put in front."""
        split = [split_words(text) for text in rows]
        words = set().union(*split)
        new = [word for word in words if word not in self.known]
        if self.held > REMEMBERED_BYTES:
            self.forget_words()
            new = list(words)
        self.solve(new)
        self.held += sum([ENTRY_BYTES + len(word) + len(self.known[word]) for word in new])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that aren't UTF-8 become replacement characters."""
        text = b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


LOADED: dict[int, Pieces] = {}


def loaded(model: bytes) -> Pieces:
    """The model's pieces, built once in each Python worker."""
    key = hash(model)
    if key not in LOADED:
        LOADED.clear()
        LOADED[key] = Pieces(model)
    return LOADED[key]


#: Characters of text encoded together.
GROUP_CHARS = 2_000_000


def text_groups(rows: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in rows:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32)))


def read_model(path: str | None) -> bytes:
    """A model file's content; without a path, that of ``MODEL_FILE`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids): each text as the piece ids that the model's own library gives.

    One row comes back per input row, repeated rows included. Null and empty
    texts give an empty list. Other columns are ignored. The mark that
    SentencePiece uses for spaces is read as a space if a text holds it.
    """
    spark = docs.sparkSession
    ship_library(spark)
    sent = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(sent.value)
        for batch in batches:
            at = 0
            for group in text_groups([t or "" for t in batch.column(1).to_pylist()]):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), id_lists(pieces.encode(group))], names=["id", "ids"])
                at += len(group)
        pieces.forget_words()  # the worker lives on for other stages
        pieces.pairs.clear()

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model_path: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """``encoded`` with the text of its ``ids`` as a column ``decoded``; null ids give null."""
    spark = encoded.sparkSession
    ship_library(spark)
    sent = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(sent.value)
        for batch in batches:
            lists = batch.column(1)
            values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            out = [pieces.decode(values[a:b]) if ok else None for a, b, ok in zip(offsets, offsets[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(out, pa.string())], names=["id", "ids", "decoded"])

    source = encoded.select(F.col(id_column).alias("id"), "ids")
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with the text that they decode to."""
    return decode(encode(read_table(spark, tables_dir, "documents")))
