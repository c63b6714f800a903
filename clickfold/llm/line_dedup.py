"""Removes lines that repeat an earlier line of the corpus, exactly or but for one word.

Everything here is DataFrame functions. Lines that differ by one word (added,
removed or replaced) become equal once the right word is deleted, so each
candidate line gives its deletion variants as hashed keys, and equal keys
bring near lines together. Only lines that share their first or last words
with another line can have such a partner; the others give no variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.common import hash_bitmap, may_hold, stored
from clickfold.sources.tables import read_table

#: Words of the shortest line that is compared with lines one word away. One word of five keeps four fifths of a line.
MIN_WORDS = 5
#: Characters from which a line of fewer words is still compared exactly. Shorter ones repeat by chance.
MIN_CHARS = 12
SPACE = " "


def line_hash(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def document_lines(docs: DataFrame) -> DataFrame:
    """(place, line, words, k1, k2) of every line that counts.

    ``place`` = (id, text hash, line number) orders all lines; k1 and k2
    together identify a line's text by 128 bits.
    """
    split = docs.select("id", line_hash(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    lines = split.select(F.struct("id", "text_key", "at").alias("place"), F.trim("raw").alias("line"))
    words = F.length("line") - F.length(F.replace(F.col("line"), F.lit(SPACE), F.lit(""))) + 1
    lines = lines.withColumn("words", words).where((F.col("words") >= MIN_WORDS) | (F.length("line") >= MIN_CHARS))
    return lines.withColumns({"k1": line_hash(F.col("line")), "k2": line_hash(F.lit("second"), F.col("line"))})


def end_keys() -> Column:
    """Hashes of a line's first and last words, as an array.

    An end is a quarter to half of the line, in powers of two, so one edit
    leaves one end whole. A line may be one word longer than its partner: with
    a power of two as its length it also gives the ends of the size below.
    """
    size = "shiftleft(1, length(bin(words)) - 2)"
    ends = "xxhash64({0}, 1, substring_index(line, ' ', {0})), xxhash64({0}, -1, substring_index(line, ' ', -{0}))"
    return F.expr(f"""if(words = 2 * {size}, array({ends.format(size)}, {ends.format(f"shiftright({size}, 1)")}), array({ends.format(size)}))""")


def one_word_apart() -> Column:
    """Whether the word arrays a and b differ by one word added, removed or replaced."""
    same = lambda a, b: F.coalesce(F.nullif(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)), F.lit(0)) - 1, F.size(a))
    return same(F.col("a"), F.col("b")) + same(F.reverse("a"), F.reverse("b")) >= F.greatest(F.size("a"), F.size("b")) - 1


def word_hashes(lines: DataFrame) -> DataFrame:
    """(order, words, line, placed, own): a hash of each word with its place, and of the line as their exclusive or."""
    placed = lines.select("order", "words", "line", F.expr("transform(split(line, ' '), (w, i) -> xxhash64(w, i))").alias("placed"))
    return placed.withColumn("own", F.expr("aggregate(placed, 0L, (t, h) -> t ^ h)"))


def replaced_keys() -> Column:
    """For each word a hash of the others and of its place: lines that differ in that word alone share it."""
    return F.expr("transform(placed, (h, i) -> xxhash64(i, words, own ^ h))")


def deleted_keys() -> Column:
    """For each word the ``own`` hash that the line would have without it.

    ``moves`` holds, from each word on, what changes in the hash once all later
    words move up one place. It adds up spans of doubling length, so that very
    long lines don't take quadratic time.
    """
    return F.expr("transform(placed, (h, i) -> own ^ h ^ coalesce(get(moves, i + 1), 0L))")


def later_moves() -> Column:
    return F.expr("""aggregate(sequence(0, length(bin(words)) - 1), transform(split(line, ' '), (w, i) -> xxhash64(w, i) ^ xxhash64(w, i - 1)),
        (sums, k) -> transform(sums, (s, i) -> s ^ coalesce(get(sums, i + shiftleft(1, k)), 0L)))""")


def near_lines(lines: DataFrame) -> DataFrame:
    """(k1, k2) of distinct lines for which an earlier line lies one word away.

    ``order`` numbers the lines by their first places. Lines that share a key
    are each compared with the earliest of them, so no group is expanded into pairs.
    """
    hashed = word_hashes(lines)
    # Place 0 holds the line's own hash, which longer lines look up; a key of a replaced word must have two lines.
    keys = hashed.select("order", F.posexplode(F.concat(F.array("own"), replaced_keys())).alias("at", "key"))
    keys = stored(keys.groupBy("key").agg(F.min("order").alias("other"), F.count("*").alias("n"), F.min("at").alias("at"))
                  .where("n > 1 or at = 0").select("key", "other"), "near-line-keys")
    variants = hashed.withColumn("moves", later_moves()).select("order", F.explode(F.concat(replaced_keys(), deleted_keys())).alias("key"))
    met = may_hold(variants, "key", hash_bitmap(keys, "key"), "maybe").where("maybe").join(keys, "key").where("order != other")
    met = stored(met.groupBy(F.greatest("order", "other").alias("order")).agg(F.min(F.least("order", "other")).alias("other")), "near-line-partners")
    words = F.split("line", SPACE)
    return met.join(lines.select("order", words.alias("a"), "k1", "k2"), "order").join(
        lines.select(F.col("order").alias("other"), words.alias("b")), "other").where(one_word_apart()).select("k1", "k2")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(id, text_key, drops): the line numbers that each document loses."""
    lines = document_lines(docs)
    distinct = stored(lines.groupBy("k1", "k2").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.min(F.when(F.col("words") >= MIN_WORDS, end_keys())).alias("ends")), "distinct-lines")
    ends = distinct.select("k1", F.explode("ends").alias("end"))
    shared = stored(ends.groupBy("end").agg(F.count("*").alias("n")).where("n > 1").select("end"), "shared-line-ends")
    candidates = stored(ends.join(shared, "end", "left_semi").select("k1").distinct(), "near-line-candidates")
    seen = may_hold(lines.select("place", "line", "words", "k1", "k2"), "k1", hash_bitmap(candidates, "k1"), "maybe").where("maybe").drop("maybe")
    firsts = distinct.join(candidates, "k1", "left_semi").select(F.col("first").alias("place"))
    # Sorted partitions number their rows in the order of all lines.
    texts = stored(seen.join(firsts, "place", "left_semi").dropDuplicates(["place"]).orderBy("place").withColumn("order", F.monotonically_increasing_id()), "near-line-texts")
    near = near_lines(texts).withColumn("near", F.lit(True))
    repeated = stored(distinct.join(near, ["k1", "k2"], "left").where("near or copies > 1").select("k1", "k2", "first", F.coalesce("near", F.lit(False)).alias("near")),
                      "repeated-lines")
    maybe = may_hold(lines.select("place", "k1", "k2"), "k1", hash_bitmap(repeated, "k1"), "maybe").where("maybe")
    dropped = maybe.join(repeated, ["k1", "k2"]).where("near or place != first")
    return stored(dropped.groupBy("place.id", "place.text_key").agg(F.collect_set("place.at").alias("drops")), "dropped-lines")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every line removed that repeats an earlier one, and without documents that lose all their text.

    Lines are ordered by document id (nulls first), then by line number. A line
    of at least ``MIN_WORDS`` words goes if the same line, or a line one word
    away, came earlier. One of fewer words but at least ``MIN_CHARS`` characters
    goes if the same line did; shorter and blank lines stay. Words are the parts
    between single spaces, and spaces around a line don't count. Null and
    empty texts pass unchanged. Rows that repeat both id and text count as one
    document and stay alike. All other columns are kept, whatever their names.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    own = rows.select("row", F.col(f"row.`{id_column}`").alias("id"), F.col(f"row.`{text_column}`").alias("text"))
    drops = repeated_lines(own.select("id", "text"))
    own = own.withColumn("text_key", line_hash(F.col("text")))
    flagged = may_hold(own, "text_key", hash_bitmap(drops, "text_key"), "maybe")
    changed = flagged.where("maybe").alias("a").join(
        drops.alias("b"), F.col("a.text_key").eqNullSafe(F.col("b.text_key")) & F.col("a.id").eqNullSafe(F.col("b.id")), "left").select("a.row", "a.text", "b.drops")
    kept = F.when(F.col("drops").isNull(), F.col("text")).otherwise(
        F.expr("array_join(filter(split(text, '\\n'), (line, at) -> not array_contains(drops, at)), '\\n')"))
    changed = changed.select("row", "drops", kept.alias("text")).where("drops is null or trim(both ' \\n\\t\\r' from text) != ''").select("row", "text")
    result = changed.unionAll(flagged.where("not maybe").select("row", "text"))
    return result.select(*(F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with each repeated line left only at its first place."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))
