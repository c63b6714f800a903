"""Corpus operators against plain versions, on small rows made up for the test."""

import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clickfold.llm import (components, credentials, decontamination, line_dedup, near_duplicates, personal_data, quality, subwords,
                           toxicity, vector_search)

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "ve", "din", "gor", "st", "pel")]
#: Columns whose names also occur inside the operators.
EXTRA = "score double, row string, place int, component_id int, id string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns."""
    return spark.createDataFrame([(i, t, 0.5, "x", 1, 2, "y") for i, t in rows], f"doc_id long, text string, {EXTRA}")


ODD = [(None, "no id"), (90, None), (91, ""), (92, " \n\t\n "), (93, "é ñ 漢字 🙂 \u0000 ▁"), (93, "é ñ 漢字 🙂 \u0000 ▁"), (94, "x" * 50_000), (95, prose(5, 20_000))]


def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(60)], "doc_id long, quality int, toxic int")


def test_line_dedup_keeps_first_lines(spark):
    a, b, c = prose(1, 9), prose(2, 16), prose(3, 6)
    near, longer = b.replace(b.split()[4], "other", 1), c + " more"
    rows = [(1, f"{a}\nshort line\n{b}"), (2, f"{a}\nshort line"), (3, f"{near}\n{c}"), (4, longer), (5, f" {a} \n{prose(4, 30)}")]
    found = line_dedup.without_repeated_lines(documents(spark, rows))
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"{a}\nshort line\n{b}", 2: "short line", 3: c, 5: prose(4, 30)}
    assert found.columns == documents(spark, rows).columns


def test_line_dedup_of_few_words(spark):
    unspaced = "这一行没有空格但是相当长所以也要比较"
    rows = [(1, f"All rights reserved.\n{unspaced}\nYes."), (2, f"one\nAll rights reserved.\nYes."), (3, f"{unspaced}\ntwo\nAll rights deserved.")]
    found = line_dedup.without_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "one\nYes.", 3: "two\nAll rights deserved."}


def test_line_dedup_odd_rows(spark):
    found = line_dedup.without_repeated_lines(documents(spark, ODD))
    key = lambda r: (r[0] or -1, r[1] or "")
    assert sorted([(r.doc_id, r.text) for r in found.collect()], key=key) == sorted(ODD, key=key)
    assert line_dedup.without_repeated_lines(documents(spark, [])).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rows, rng = [], random.Random(8)
    for group in range(12):
        base = prose(100 + group, 120).split()
        for _ in range(rng.choice([1, 2, 70])):
            words = base[:]
            for at in rng.sample(range(len(words)), rng.randint(0, 4)):
                words[at] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(words)))
    sets = {i: {tuple(t.split()[k:k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    owner = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = owner[a], owner[b]
                owner = {i: min(x, y) if o in (x, y) else o for i, o in owner.items()}
    found = near_duplicates.near_duplicate_groups(documents(spark, rows), size=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), owner[i]) for i in sets}


def pairs_from_a_template(seed, n):
    """``n`` pairs of 300-word texts. Pairs have 0.82 of their words in common, and other texts 0.75."""
    rng = random.Random(seed)
    base, texts = [f"w{seed}x{i}" for i in range(300)], []
    for _ in range(n):
        places = rng.sample(range(300), 36)
        for own in (places[6:21], places[21:]):
            words = base[:]
            for at in places[:6]:
                words[at] = f"pair{len(texts) // 2}x{seed}x{at}"
            for at in own:
                words[at] = f"own{len(texts)}x{seed}x{at}"
            texts.append(" ".join(words))
    return texts


def test_near_duplicates_behind_failed_links(spark):
    rows = list(enumerate(text for seed in range(30) for text in pairs_from_a_template(seed, 20)))
    found = near_duplicates.near_duplicate_groups(documents(spark, rows), size=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_near_duplicates_of_a_large_template_group(spark):
    rows = list(enumerate(pairs_from_a_template(3, 700)))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, rows), size=1).collect()}
    assert all(found[i] in (i, i - i % 2) for i in found)
    recall = np.mean([found[i] == i - 1 for i in range(1, len(rows), 2)])
    assert recall > 0.97, recall


def test_near_duplicates_odd_rows(spark):
    found = near_duplicates.near_duplicate_groups(documents(spark, ODD)).collect()
    assert len(found) == len(ODD) and {r.doc_id: r.n_shingles for r in found}[90] == 0
    assert all(r.component_id == r.doc_id for r in found)
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


def test_classifiers_learn_and_take_odd_rows(spark):
    rows = [(i, (prose(i, 60) if i % 2 else " ".join(w + "###" for w in prose(i, 60).split())) + (" scoundrel" if i % 3 == 0 else "")) for i in range(120)]
    docs = documents(spark, rows + ODD)
    good = {r.doc_id: r.score for r in quality.score_quality(docs, labels(spark)).collect()}
    bad = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels(spark)).collect()}
    held_out = [i for i in range(60, 120) if i not in dict(ODD)]
    assert np.mean([(good[i] >= 0.7) == (i % 2 == 1) for i in held_out]) > 0.95
    assert np.mean([(bad[i] >= 0.5) == (i % 3 == 0) for i in held_out]) > 0.9
    assert all(0 <= s <= 1 for s in [*good.values(), *bad.values()])
    none = labels(spark).where("false")
    assert quality.score_quality(docs, none).where("score != 0.5").count() == 0 and toxicity.score_toxicity(docs, none).count() == docs.count()


def test_subwords_equal_the_library_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(1, "The quick  brown fox,\n\n internationalization\t"), (2, "  two spaces "), (3, prose(1, 300)), *ODD]
    found = subwords.decode(subwords.encode(documents(spark, rows), path), path).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text in rows:
        assert by_id[doc_id].ids == library.encode(text or "") and by_id[doc_id].decoded == (text or "").replace("▁", " ")


def test_personal_data_patterns_and_votes(spark):
    # Made-up addresses and numbers.
    text = "é write to a.b@mail.example.com or 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, +44 (20) 7946-0958."
    calls = [(10 + i, f"{prose(i, 5)} phone: (0{i % 9 + 1}1) 555-01{i:02d} {prose(i, 3)}") for i in range(30)]
    other = [(50 + i, f"{prose(i, 5)} order {1000000 + i * 7919} {prose(i, 3)}") for i in range(30)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, [(1, text), *calls, *other, *ODD[1:]])).collect()}
    spans = {kind: [text[s.start:s.end] for s in found[1][kind]] for kind in personal_data.PATTERNS}
    assert spans == {"email": ["a.b@mail.example.com"], "ip": ["10.0.0.255"], "card": ["4111 1111 1111 1111"], "phone": ["+44 (20) 7946-0958"]}
    assert all(len(found[i].more_phone) == 1 for i, _ in calls) and not any(found[i].more_phone for i, _ in other)
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_passages_survive_replaced_words(spark):
    item = prose(50, 40)
    words = item.upper().split()
    for at in (6, 13, 21, 30):
        words[at] = "CHANGED"
    rows = [(1, prose(51, 50) + " " + " ".join(words) + ". " + prose(52, 9)), (2, prose(53, 400)), (3, item), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "zz yy xx"), (10, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.end_word, r.equal_words) for r in found} == {(1, 7, 50, 90, 36), (3, 7, 0, 40, 40)}
    assert decontamination.without_benchmark(documents(spark, rows), benchmark).count() == len(rows) - 2
    assert decontamination.benchmark_overlaps(documents(spark, rows), benchmark.where("false")).count() == 0


def test_weak_secrets_need_their_counterparts(spark):
    # Made-up credentials.
    weak = "aB3dE6gH9jK2mN5pQ8sT1vW4"
    rows = [(1, f"password = hunter22 and {'0123456789abcdef' * 2}"), (2, f"{weak} alone"), (3, f"client_id: web-app then {weak}"),
            (4, f"client_id: web-app\n\n{weak}"), *ODD]
    found = {r.doc_id: r for r in credentials.find_credentials(documents(spark, rows)).collect()}
    assert (found[1].n_assign, found[1].n_hex) == (1, 1)
    assert found[2].spans == found[4].spans == "" and re.findall("[a-z]+", found[3].spans) == ["identifier", "secret"]


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)] + [(i, [0.5] * 8) for i in range(400, 600)]
    odd = [(601, None), (602, [None] * 8), (603, [float("nan")] * 8), (604, []), (None, [1.0] * 8), (605, [1.0] * 3)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(int)
    expected = {(q, rank + 1, i, s) for q in range(0, 600, 50)
                for rank, (s, i) in enumerate(sorted(((int(whole[q] @ whole[i]), i) for i in range(600) if i != q), key=lambda x: (-x[0], x[1]))[:10])}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_k(vectors.where("false"), vectors).count() == 0


def test_vector_search_with_large_components_and_repeated_ids(spark):
    """Scores near and beyond 64 bits, which end at the range's ends, where ties go by id."""
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=4) * 10.0 ** rng.integers(-2, 9)).tolist()) for i in range(300)] + [(300, [1e300, 0.0, 0.0, 0.0]), (301, [-1e308, 1e308, 0.0, 1.0])]
    repeated = [(0, [9.0, 9.0, 9.0, 9.0]), (0, [float("nan")] * 4), (0, None)]
    vectors = spark.createDataFrame(rows + repeated, "vec_id long, embedding array<double>")
    found = {tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()}
    whole = lambda v: [math.floor(Fraction(x) * 1024) for x in v]
    every, asked = [(i, whole(v)) for i, v in rows + repeated[:1]], {i: whole(v) for i, v in rows if i % 20 == 0}
    asked[0] = min(whole(rows[0][1]), whole(repeated[0][1]))
    score = lambda a, b: min(max(sum(x * y for x, y in zip(a, b)), -2 ** 63), 2 ** 63 - 1)
    expected = set()
    for q, vector in asked.items():
        best = sorted((-score(vector, v), i) for i, v in every if i != q)[:7]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert found == expected


def test_neighbouring_phone_numbers_are_two(spark):
    # Made-up numbers.
    rows = [(i, f"{prose(i, 5)} phone: 030 555 01{i:02d} / 030 555 02{i:02d} {prose(i, 3)}") for i in range(30)]
    rows += [(50 + i, f"{prose(i, 5)} order {1000000 + i * 7919} {prose(i, 3)}") for i in range(30)] + [(99, "12 " * 20_000 + "x")]
    found = {r.doc_id: [dict(rows)[r.doc_id][s.start:s.end] for s in r.more_phone] for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert all(found[i] == [f"030 555 01{i:02d}", f"030 555 02{i:02d}"] for i in range(30)) and not any(found[i] for i in range(50, 80))


def test_dialling_codes_are_looked_up(spark):
    # Made-up numbers.
    numbers = ["030 5550100", "0044 20 555010", "0999 5550100", "000 123 4567", "1234567"]
    rows = spark.createDataFrame([(n,) for n in numbers], "value string")
    vote = personal_data.votes(F.lit(""), F.col("value"))["codes"]
    assert [r[0] for r in rows.select(vote).collect()] == [1, 1, 2, 0, 2]
