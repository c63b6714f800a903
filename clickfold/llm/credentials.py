"""Scans for secrets, with weak candidates confirmed by the other parts of a credential.

Three patterns find secrets that stand alone: assignments of secret names,
access key ids and long hexadecimal strings. Other strings are weak signs: a
random-looking string, a user or client id, or an address proves nothing by
itself. They are reported when complementary parts stand close together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.session import ship_library
from clickfold.sources.tables import read_table

#: Spans found by pattern alone, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Parts that count only together.
IDENTIFIER = re.compile(r"""(?:client_?id|user_?name|login|account|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""", re.I | re.A)
IDENTIFIER_WORDS = ("client", "user", "login", "account", "access")
ENDPOINT = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s\"'<>]+")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Code points between two parts of one credential, which also share a paragraph.
REACH = 200
PARAGRAPH = re.compile(r"\n\s*\n")


def pattern_spans(text: str, low: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in ``KINDS``, leftmost and not overlapping; matches that are too short are dropped."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    if any(word in low for word in ASSIGN_WORDS):
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    return found


def looks_random(value: str) -> bool:
    """Upper case, lower case and digits together, changing class often, as keys do and words don't."""
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "-" for c in value]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    return {"d", "u", "l"} <= set(classes) and changes * 4 >= len(value)


def near(spans: np.ndarray, others: np.ndarray, scopes: np.ndarray) -> np.ndarray:
    """For each span, whether one of ``others`` lies within ``REACH`` in the same scope.

    An interval join by binary search: of spans sorted by start, only the
    next one and the one before can be the closest.
    """
    if not len(spans) or not len(others):
        return np.zeros(len(spans), bool)
    others = others[np.argsort(others[:, 0])]
    after = np.searchsorted(others[:, 0], spans[:, 0])
    hit = np.zeros(len(spans), bool)
    for at in (after, after - 1):
        other = others[np.clip(at, 0, len(others) - 1)]
        gap = np.maximum(other[:, 0] - spans[:, 1], spans[:, 0] - other[:, 1])
        same = np.searchsorted(scopes, spans[:, 0], "right") == np.searchsorted(scopes, other[:, 0], "right")
        hit |= (at >= 0) & (at < len(others)) & (gap <= REACH) & same
    return hit


def linked_parts(text: str, low: str, found: dict[str, list[tuple[int, int]]]) -> list[tuple[str, int, int]]:
    """Weak candidates that complementary parts confirm, as (kind, start, end).

    A random string needs an identifier or an endpoint nearby; an identifier
    needs a secret; an endpoint needs both.
    """
    names = [m.span() for m in IDENTIFIER.finditer(text)] if any(word in low for word in IDENTIFIER_WORDS) else []
    places = [m.span() for m in ENDPOINT.finditer(text)] if "://" in text else []
    sure = found["assign"] + found["hex"]
    if not names and not places and not found["access"]:
        return []
    taken = sorted(sure + found["access"] + names + places)
    starts = np.array([s for s, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([e for _, e in taken], np.int64)) if taken else starts
    weak = []
    for m in RANDOM.finditer(text):
        before = np.searchsorted(starts, m.end()) - 1
        if (before < 0 or ends[before] <= m.start()) and looks_random(m[0]):
            weak.append(m.span())
    as_array = lambda spans: np.array(spans, np.int64).reshape(-1, 2)
    scopes = np.array([m.end() for m in PARAGRAPH.finditer(text)], np.int64)
    ids, ends_at, secrets = as_array(found["access"] + names), as_array(places), as_array(sure + weak)
    weak, names = as_array(weak), as_array(names)
    kept = [("secret", weak[near(weak, ids, scopes) | near(weak, ends_at, scopes)]), ("identifier", names[near(names, secrets, scopes)]),
            ("endpoint", ends_at[near(ends_at, secrets, scopes) & near(ends_at, ids, scopes)])]
    return [(kind, int(s), int(e)) for kind, spans in kept for s, e in spans]


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = {kind: i for i, kind in enumerate((*KINDS, "identifier", "secret", "endpoint"))}
    place = lambda span: (span[1], order[span[0]], span[2])
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            text = text or ""
            low = text.lower()
            found = pattern_spans(text, low)
            base = sorted(((kind, s, e) for kind in KINDS for s, e in found[kind]), key=place)
            more = linked_parts(text, low, found)
            rows.append([len(found[kind]) for kind in KINDS] + [joined(base), joined(sorted(base + more, key=place) if more else base)])
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, kinds))],
                                         names=["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"])


def find_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every whole text: (doc_id, n_assign, n_access, n_hex, base, spans).

    ``base`` lists the spans found by pattern alone and ``spans`` adds the
    linked parts, both as kind:start:end in code points, by start. One row
    comes back per input row, repeated rows included; a null or empty text has
    no spans, a null id stays null, and other columns are ignored.
    """
    ship_library(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(scan_batches, "doc_id long, n_assign long, n_access long, n_hex long, base string, spans string")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret spans of every document, with a digest of those found by pattern alone."""
    found = find_credentials(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
