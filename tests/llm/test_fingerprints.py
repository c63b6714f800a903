"""Fingerprints against the exact shares of equal shingles, on texts made up for the test."""

import random

from pyspark.sql import functions as F

from clickfold.llm.fingerprints import BINS, SHINGLE, likeness, packed, with_fingerprint

LETTERS = "abcdefghijklmnop qrst uvwxyz éñ漢🙂"


def text(seed, size):
    return "".join(random.Random(seed).choices(LETTERS, k=size))


def shared(a, b):
    a, b = ({t[i:i + SHINGLE] for i in range(max(1, len(t) - SHINGLE + 1))} for t in (a, b))
    return len(a & b) / len(a | b)


def test_likeness_estimates_the_shared_part(spark):
    pairs = []
    for k in range(200):
        size = (20, 100, 1000, 8000)[k % 4]
        whole = text(k, size)
        pairs.append((k, whole, whole[:size * (k % 11) // 10] + text(1000 + k, size - size * (k % 11) // 10)))
    docs = spark.createDataFrame(pairs, "doc_id long, text string, other string")
    docs = with_fingerprint(with_fingerprint(docs), "other", "other_print")
    found = docs.select("doc_id", likeness(F.col("fingerprint"), F.col("other_print")).alias("near")).collect()
    errors = [r.near - shared(*pairs[r.doc_id][1:]) for r in found]
    assert max(map(abs, errors)) < 0.15
    assert abs(sum(errors)) / len(errors) < 0.01


def test_equal_texts_and_odd_rows(spark):
    rows = [(1, "same"), (1, "same"), (2, None), (3, ""), (4, "x" * 500_000), (None, text(1, 50_000)), (5, "same "), (6, "\x00")]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], "doc_id long, text string, fingerprint string, bins int")
    found = with_fingerprint(docs).collect()
    prints = {}
    for row in found:
        assert len(row.fingerprint) == BINS // 2
        prints.setdefault(row.text or "", set()).add(bytes(row.fingerprint))
    assert len(found) == len(rows) and all(len(own) == 1 for own in prints.values())
    assert len(set.union(*prints.values())) == len(prints)
    assert with_fingerprint(docs.limit(0)).count() == 0
    none = docs.limit(1).select(likeness(F.lit(None).cast("binary"), F.lit(b"0" * 128)).alias("near"))
    assert none.first().near is None


def test_texts_do_not_depend_on_their_neighbours():
    texts = [text(k, k * 3 % 40) for k in range(300)]
    assert packed(texts) == [packed([t])[0] for t in texts]
