"""Personal data in texts: patterns, plus spans that several weak labelers agree on.

Everything here is DataFrame functions. Mail addresses, IP addresses, card
numbers and international phone numbers are found by pattern. Other groups
of digits may be phone numbers too. Labelers vote on them by form, by number
range, by tables of dialling codes and by the words in front. How reliable each labeler is follows from
how the votes of all candidates agree (expectation-maximisation); the
resulting probabilities train a classifier of spans, which decides.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import stored
from clickfold.sources.tables import read_table

#: Patterns by kind. Possessive repeats keep the time linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Groups of digits without a plus sign. A slash between blanks parts two numbers. Possessive repeats keep the time linear here too.
CANDIDATE = r"(?<![0-9A-Za-z+.@(-])\(?[0-9]++(?![A-Za-z@])(?:(?:[ ().-]{1,3}+|/)[0-9]++(?![A-Za-z@]))*+"
#: Country calling codes of one and two digits.
COUNTRY_CODES = """
1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98
""".split()
#: Area codes of large cities and of mobile networks in Germany, Britain and Spain, as dialled within the country.
AREA_CODES = """
030 040 069 089 0201 0211 0221 0231 0341 0351 0421 0511 0711 0911 0151 0152 0157 0160 0162 0170 0171 0172 0173 0175 0176 0177 0178 0179
020 0113 0114 0115 0116 0117 0118 0121 0131 0141 0151 0161 0191 074 075 077 078 079
91 93 94 95 96
""".split()
#: Words that name a phone number, in the languages of the corpus, and words that name other numbers.
PHONE_WORDS = "phone|tel|call|mobile|fax|cell|contact|telefon|anruf|handy|téléphone|appel|teléfono|móvil|llama"
OTHER_WORDS = "order|invoice|isbn|version|page|no|id|nr|date|total|price|bestellung|rechnung|facture|pedido|factura"
#: Code points in front of a candidate that labelers read.
CONTEXT = 30
#: Probability from which a candidate counts as personal data.
ACCEPT = 0.9
EM_STEPS = 50

SPAN = "array<struct<start:int,end:int,value:string>>"


def spans(text: Column, pattern: str) -> Column:
    """(start, end, value) of a pattern's leftmost non-overlapping matches, in code points."""
    parts = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern),
                       lambda found, gap: F.struct(found.alias("found"), gap.alias("gap")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"), part["found"].alias("value"))
        return F.when(part["found"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out")))

    return F.aggregate(parts, begin, add, lambda state: state["out"])


def digits(value: Column) -> Column:
    return F.translate(value, "+ ().-/", "")


def passes_luhn(value: Column) -> Column:
    figures = F.filter(F.split(F.reverse(digits(value)), ""), lambda c: c != "")
    doubled = F.transform(figures, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.pmod(c.cast("int") * 2, F.lit(10)) + F.floor(c.cast("int") / 5)).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda total, c: total + c) % 10 == 0


def is_valid(kind: str, span: Column) -> Column:
    """What a match must meet besides its pattern."""
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits(value)).between(16, 19) & passes_luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def votes(before: Column, value: Column) -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for a phone number, 0 against, 2 for no opinion."""
    count, groups = F.length(digits(value)), F.size(F.split(value, "[ ().-]+"))
    dialled = digits(value)
    begins = lambda codes, at=1: reduce(or_, (F.substring(dialled, at, size).isin([c for c in codes if len(c) == size]) for size in sorted(set(map(len, codes)))))
    says = lambda yes, no=F.lit(False): F.when(yes, 1).when(no, 0).otherwise(2)
    return {
        "form": says(value.rlike(r"^\(?[0-9]{2,5}\)?[ .-][0-9]{2,4}(?:[ .-][0-9]{2,5}+)++$"), groups == 1),
        "range": says(count.between(9, 12), ~count.between(8, 15)),
        "prefix": says(value.rlike(r"^\(?0[1-9]|^\([1-9]")),
        "codes": says((dialled.startswith("00") & begins(COUNTRY_CODES, 3)) | (begins(AREA_CODES) & count.between(9, 12)), dialled.startswith("000")),
        "words": says(before.rlike(rf"(?i)\b(?:{PHONE_WORDS})\b")),
        "others": says(F.lit(False), before.rlike(rf"(?i)\b(?:{OTHER_WORDS})\b\W*$") | value.rlike(r"^[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}$|^[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}$")),
    }


def traits(before: Column, value: Column) -> dict[str, Column]:
    """What the span classifier sees; each trait has few values."""
    return {
        "digits": F.least(F.length(digits(value)), F.lit(20)).cast("string"),
        "groups": F.least(F.size(F.split(value, "[ ().-]+")), F.lit(8)).cast("string"),
        "begins": F.substring(value, 1, 1),
        "separator": F.regexp_extract(value, "[^0-9(]", 0),
        "before": F.when(before.rlike(r"[:=]\s*$"), "colon").when(before.rlike(r"[A-Za-z]\s*$"), "word").otherwise("other"),
        "phone_word": before.rlike(rf"(?i)\b(?:{PHONE_WORDS})\b").cast("string"),
    }


def found_spans(docs: DataFrame) -> DataFrame:
    """(id, one array of spans per kind, candidates with votes and traits) of each text."""
    text, empty = F.col("text"), F.array().cast(SPAN)
    needs = {"email": F.contains(text, F.lit("@")), "ip": F.col("has_digit") & F.contains(text, F.lit(".")), "card": F.col("has_digit"), "phone": F.contains(text, F.lit("+"))}
    found = docs.withColumn("has_digit", text.rlike("[0-9]"))
    found = found.withColumns({kind: F.when(needs[kind], spans(text, pattern)).otherwise(empty) for kind, pattern in PATTERNS.items()} |
                              {"other": F.when(F.col("has_digit"), spans(text, CANDIDATE)).otherwise(empty)})
    valid = {kind: F.filter(kind, partial(is_valid, kind)) for kind in PATTERNS}
    found = found.withColumns(valid)
    taken = F.concat(*PATTERNS)
    free = F.filter("other", lambda s: (F.length(digits(s["value"])) >= 7) & ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    def described(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.concat_ws("", *(v.cast("string") for v in votes(before, span["value"]).values())).alias("votes"),
                        F.array(*(F.concat(F.lit(name + "="), v) for name, v in traits(before, span["value"]).items())).alias("traits"))

    bare = {kind: F.transform(kind, lambda s: F.struct(s["start"], s["end"])) for kind in PATTERNS}
    return found.withColumn("candidates", F.transform(free, described)).select("id", *(c.alias(k) for k, c in bare.items()), "candidates")


def agreed(patterns: list[tuple[str, int]]) -> dict[str, float]:
    """The probability of being a phone number for each pattern of votes.

    Expectation-maximisation over labelers that err independently. It begins
    with the mean vote, and counts are smoothed, so that few votes stay near one half.
    """
    seen = np.array([[int(c) for c in votes] for votes, _ in patterns])
    count = np.array([n for _, n in patterns], float)
    said = np.ma.masked_equal(seen, 2)
    belief = np.ma.filled(said.mean(axis=1), 0.3) * 0.8 + 0.1
    for _ in range(EM_STEPS):
        log_odds = np.full(len(seen), math.log(((belief * count).sum() + 1) / (((1 - belief) * count).sum() + 1)))
        for column in seen.T:
            for vote in range(3):
                own = column == vote
                yes = ((belief * count)[own].sum() + 1) / ((belief * count).sum() + 3)
                no = (((1 - belief) * count)[own].sum() + 1) / (((1 - belief) * count).sum() + 3)
                log_odds[own] += math.log(yes / no)
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return {votes: float(p) for (votes, _), p in zip(patterns, belief)}


def as_map(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair)) if values else F.lit(None).cast("map<string,double>")


def learn_classifier(candidates: DataFrame) -> tuple[float, dict[str, float]]:
    """Log odds without any trait, and what each trait adds, from (votes, traits) of all candidates.

    What reaches the driver is one row per pattern of votes and per trait
    value, a few hundred whatever the corpus.
    """
    patterns = sorted((r.votes, r.n) for r in candidates.groupBy("votes").agg(F.count("*").alias("n")).collect())
    if not patterns:
        return -30.0, {}
    belief = agreed(patterns)
    yes = sum(belief[v] * n for v, n in patterns)
    no = sum(n for _, n in patterns) - yes
    weighed = candidates.select(F.element_at(as_map(belief), F.col("votes")).alias("p"), F.explode("traits").alias("trait"))
    rows = weighed.groupBy("trait").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    return math.log((yes + 1) / (no + 1)), {r.trait: math.log((r.yes + 1) / (yes + 10) * (no + 10) / (r.no + 1)) for r in rows}


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text: (id, email, ip, card, phone, more_phone), each an array of (start, end).

    Positions count code points, with the end exclusive. The first four hold
    the matches of fixed patterns, ``more_phone`` what the classifier adds.
    One row comes back per input row, repeated rows included; null and empty
    texts have no spans. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = stored(found_spans(source), "personal-data")
    bias, weights = learn_classifier(found.select(F.explode("candidates").alias("c")).select("c.votes", "c.traits"))
    score = lambda c: F.aggregate(c["traits"], F.lit(bias), lambda total, trait: total + F.coalesce(F.element_at(as_map(weights), trait), F.lit(0.0)))
    more = F.filter("candidates", lambda c: score(c) >= math.log(ACCEPT / (1 - ACCEPT)))
    more = F.transform(more, lambda c: F.struct(c["start"], c["end"]))
    return found.select(F.col("id").alias(id_column), *PATTERNS, more.alias("more_phone"))


def as_text(kind: str, span: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), span["start"], span["end"])


def listed(columns: dict[str, list[str]]) -> Column:
    """Spans as kind:start:end, by kind as given and then by start."""
    return F.array_join(F.concat(*(F.transform(F.array_sort(F.concat(*own)), partial(as_text, kind)) for kind, own in columns.items())), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data spans of every document, with a digest of those found by pattern alone."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = {kind: [kind] for kind in PATTERNS}
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(base | {"phone": ["phone", "more_phone"]}).alias("spans"))
