"""Short fingerprints of texts whose likeness estimates how much two texts share.

One-permutation MinHash: every run of ``SHINGLE`` characters is hashed once.
The hash picks one of ``BINS`` bins, and each bin keeps its smallest value. A
bin without a value copies one from a bin that has one, found by trying
others in an order that depends on the bin alone (optimal densification).
Four low bits of each bin are stored, two bins a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickfold.session import ship_library

#: Characters hashed together; a power of two.
SHINGLE = 8
#: Bins of a fingerprint: the estimate's standard error is at most 0.035.
BINS = 256
#: Share of bins that agree by chance, because only four bits of each are stored.
CHANCE = 1 / 16
#: Characters and texts hashed at a time.
GROUP_CHARS = 2_000_000
GROUP_TEXTS = 4096

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mixed(values: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of splitmix64, in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def smallest_by_bin(texts: list[str]) -> np.ndarray:
    """For each text the smallest hash in each bin; ``EMPTY`` where it has none.

    A text shorter than a shingle is filled up with zeros to one shingle.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    sizes = np.maximum(lengths, SHINGLE)
    ends = np.cumsum(sizes)
    characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = np.zeros(ends[-1], np.uint64)
    hashes[np.arange(len(characters)) + np.repeat(ends - sizes - np.cumsum(lengths) + lengths, lengths)] = characters.astype(np.uint64) + np.uint64(1)
    hashes, width = mixed(hashes), 1
    while width < SHINGLE:  # join neighbouring halves
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
    hashes = mixed(hashes)
    counts = sizes - SHINGLE + 1
    text = np.repeat(np.arange(len(texts)), counts)
    own = hashes[np.arange(len(text)) + np.repeat(ends - sizes - np.cumsum(counts) + counts, counts)]
    found = np.full(len(texts) * BINS, EMPTY)
    np.minimum.at(found, text * BINS + (own >> np.uint64(56)).astype(np.int64) % BINS, own & np.uint64((1 << 56) - 1))
    return found.reshape(len(texts), BINS)


def without_empty_bins(bins: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first bin with a value in its own order of trials."""
    full, (text, place) = bins.copy(), np.nonzero(bins == EMPTY)
    trial = 0
    while len(text):
        trial += 1
        donors = mixed(np.arange(BINS, dtype=np.uint64) + np.uint64(trial * BINS)) % np.uint64(BINS)
        values = bins[text, donors[place].astype(np.int64)]
        full[text, place] = values
        text, place = text[values == EMPTY], place[values == EMPTY]
    return full


def packed(texts: list[str]) -> list[bytes]:
    low = (without_empty_bins(smallest_by_bin(texts)) & np.uint64(15)).astype(np.uint8)
    return [row.tobytes() for row in low[:, ::2] << 4 | low[:, 1::2]]


def grouped(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS or len(group) >= GROUP_TEXTS:
            yield group
            group, size = [], 0
    if group:
        yield group


@F.pandas_udf(T.BinaryType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([print_ for group in grouped([t or "" for t in texts]) for print_ in packed(group)], dtype=object)


@F.pandas_udf(T.DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    there = (left.notna() & right.notna()).to_numpy()
    a, b = (np.frombuffer(b"".join(side[there]), np.uint8).reshape(-1, BINS // 2) for side in (left, right))
    differ = a ^ b
    equal = ((differ & 15) == 0).mean(axis=1) / 2 + ((differ >> 4) == 0).mean(axis=1) / 2
    result = np.full(len(left), np.nan)
    result[there] = np.clip((equal - CHANCE) / (1 - CHANCE), 0, 1)
    return pd.Series(result).astype(object).where(there, None)


def with_fingerprint(docs: DataFrame, text_column: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column, as 128 bytes.

    Equal texts have equal fingerprints. Null counts as the empty text, which
    has a fingerprint of its own. All rows and columns stay; a column that is
    already called ``into`` is replaced.
    """
    ship_library(docs.sparkSession)
    return docs.withColumn(into, _fingerprint(F.col(text_column)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of the shingles of two texts that both have, 0 to 1, from their fingerprints.

    Agreement by chance is taken off. Null if a fingerprint is.
    """
    return _likeness(left, right)
