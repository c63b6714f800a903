"""Helpers shared by the corpus operators: stored tables, word hashing, hash bitmaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.session import run_folder

#: Bits of a hash bitmap and of one of its rows. All rows together take 4 MB.
BITMAP_BITS = 1 << 25
BITMAP_ROW_BITS = 32768


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def label_rows(labels: DataFrame, id_column: str, label: str, learn_from: Column | None) -> DataFrame:
    """(id, y) of the rows whose label is 0 or 1 and that may be learnt from."""
    kept = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
    if learn_from is not None:
        kept = kept.where(learn_from)
    return kept.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("y")).distinct()


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus))


def texts(batch: pa.RecordBatch, index: int) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in batch.column(index).cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hash of each word, remembered until ``limit`` words are held."""

    limit = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hash_bitmap(keys: DataFrame, key: str) -> DataFrame:
    """A bitmap with the bit of every 64-bit ``key`` set, as at most 1,024 rows of 512 numbers.

    ``may_hold`` reads it. A set bit may come from another key, a clear bit
    proves absence. The size doesn't depend on the number of keys.
    """
    bit = F.pmod(F.col(key), F.lit(BITMAP_BITS)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bitmap_row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bytes"))
    # Numbers of eight bytes, because the bit of a number is quicker to read than that of a binary value.
    return rows.select("bitmap_row", F.expr(
        f"transform(sequence(0, {BITMAP_ROW_BITS // 64 - 1}), i -> cast(conv(hex(substring(bytes, i * 8 + 1, 8)), 16, -10) as bigint))").alias("bitmap"))


def may_hold(rows: DataFrame, key: str, bitmap: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false where the bitmap proves that ``key`` isn't in it."""
    columns = [F.col(f"`{name}`") for name in rows.columns]
    joined = rows.withColumn("key_bit", F.pmod(F.col(key), F.lit(BITMAP_BITS)))
    joined = joined.join(F.broadcast(bitmap), F.bitmap_bucket_number(F.col("key_bit") + 1) == F.col("bitmap_row"), "left")
    place = F.bitmap_bit_position(F.col("key_bit") + 1)
    joined = joined.withColumn("key_place", place.cast("int"))
    is_set = F.expr("getbit(bitmap[cast(key_place div 64 as int)], 56 - 8 * cast(key_place % 64 div 8 as int) + key_place % 8) = 1")
    return joined.select(*columns, F.coalesce(is_set, F.lit(False)).alias(flag))
