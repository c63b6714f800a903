"""Export jobs: parse the profile changelog, map profiles to documents, maintain the indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import documents
from ..session import run_folder
from ..sinks.index import AppendIndex, KeyedIndex
from ..sources import formats, tables
from .profiles import user_profiles



def quarantine(df: DataFrame, reason, folder: str) -> None:
    """Write rejected records with their log positions and the reason."""
    df.select("log_offset", "log_partition", "msg_key", reason.alias("reason"), "payload") \
        .write.mode("overwrite").parquet(folder)


def scan_profiles(log: DataFrame, folder: str | None = None) -> DataFrame:
    """Parsed JSON profile records; tombstones and non-objects go to quarantine under ``folder``."""
    parsed = documents.parse_profiles(log)
    if folder:
        rejected = parsed.where(~F.col("is_object"))
        quarantine(rejected, F.when(F.col("payload").isNull(), F.lit("tombstone"))
                   .otherwise(F.lit("not a JSON object")), f"{folder}/quarantine")
    return parsed.where(F.col("is_object")).select("log_offset", "msg_key", *documents.profile_fields())


def json_scan_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The JSON profile changelog read with the profile reader schema."""
    return scan_profiles(tables.profile_log(spark, root), run_folder(spark, "json-scan-profiles"))


def conform_profiles(log: DataFrame, folder: str | None = None) -> DataFrame:
    """Parsed profile objects conformed to the profile schema; rejected ones quarantined."""
    parsed = documents.parse_profiles(log).where(F.col("is_object"))
    record, reason = documents.conform(F.col("p"))
    checked = parsed.withColumns({"record": record, "reason": reason})
    if folder:
        quarantine(checked.where(F.col("reason").isNotNull()), F.col("reason"), f"{folder}/quarantine")
    return checked.where(F.col("reason").isNull()).select(
        "log_offset", *[F.col("record")[c].alias(c) for c in schemas.PROFILE_COLUMNS])


def profile_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Profile log records conformed to the profile schema, defaults filled."""
    return conform_profiles(tables.profile_log(spark, root), run_folder(spark, "profile-defaults"))


def document_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles as search documents under the full index mapping."""
    return documents.map_documents(tables.profile_snapshot(spark, root))


def document_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles as summary documents, flagging rows that do not fit 32 bits."""
    return documents.map_summaries(tables.profile_snapshot(spark, root))


def keyed_changes(log: DataFrame) -> DataFrame:
    """A keyed changelog as index changes: records without a key are dropped."""
    return log.where(F.col("msg_key").isNotNull()).select(
        F.col("msg_key").alias("doc_id"), "log_offset", F.col("payload").isNull().alias("deleted"), "payload")


def with_index_names(docs: DataFrame) -> DataFrame:
    return docs.select(F.lit(schemas.PROFILE_INDEX).alias("doc_index"),
                       F.lit(schemas.PROFILE_DOC_TYPE).alias("doc_type"), *docs.columns)


def document_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The profile changelog applied to a keyed document index: latest record per key, deletes applied."""
    index = KeyedIndex(spark, folder or f"{run_folder(spark, 'document-upsert')}/index")
    index.upsert(keyed_changes(tables.profile_log(spark, root)))
    docs = index.read()
    return with_index_names(docs).select("doc_index", "doc_type", "doc_id", "payload", "log_offset")


def append_docs(log: DataFrame) -> DataFrame:
    """Every non-null record as its own document, identified by partition and offset."""
    return log.where(F.col("payload").isNotNull()).select(
        F.lit(schemas.SUMMARY_INDEX).alias("doc_index"),
        F.concat_ws("+", F.lit(schemas.SUMMARY_ID_PREFIX), F.col("log_partition").cast("string"),
                    F.col("log_offset").cast("string")).alias("doc_id"),
        "payload", "log_offset", "msg_key")


def document_append(spark: SparkSession, root: str) -> DataFrame:
    """Every changelog record indexed as its own document, history kept."""
    index = AppendIndex(spark, f"{run_folder(spark, 'document-append')}/index")
    index.append(append_docs(tables.profile_log(spark, root)), 0)
    return index.read().select("doc_index", "doc_id", "payload", "log_offset", "msg_key")


def mapped_changes(log: DataFrame, folder: str | None = None) -> DataFrame:
    """Changelog records as mapped index changes; records that fail parsing or mapping are quarantined."""
    parsed = documents.parse_profiles(log)
    reason = (F.when(F.col("msg_key").isNull(), F.lit("no key"))
              .when(F.col("payload").isNotNull() & ~F.col("is_object"), F.lit("not a JSON object"))
              .when(F.col("payload").isNotNull(), documents.mapping_rejection(F.col("payload"))))
    checked = parsed.withColumn("reason", reason)
    if folder:
        quarantine(checked.where(F.col("reason").isNotNull()), F.col("reason"), f"{folder}/quarantine")
    ok = checked.where(F.col("reason").isNull())
    fields = ok.select("msg_key", "log_offset", F.col("payload").isNull().alias("deleted"),
                       *documents.profile_fields())
    mapped = documents.document_columns(fields, "msg_key")
    return fields.select(*mapped, "log_offset", "deleted")


def export_profile_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The profile changelog upserted into the profile index under the full mapping."""
    folder = folder or run_folder(spark, "export-profile-documents")
    index = KeyedIndex(spark, f"{folder}/index")
    index.upsert(mapped_changes(tables.profile_log(spark, root), folder))
    return with_index_names(index.read()).select("doc_index", "doc_type", *documents.MAPPED_FIELDS)


def summary_docs(log: DataFrame, folder: str | None = None) -> DataFrame:
    """JSON profile records as summary documents; records the mapping rejects are quarantined."""
    fields, reason = documents.summary_from_payload(F.col("payload"))
    objects = log.where(F.col("payload").isNotNull())
    checked = objects.select(
        "*", F.coalesce(documents.is_json_object(F.col("payload")), F.lit(False)).alias("is_object"), *fields)
    checked = checked.withColumn("reason", F.when(~F.col("is_object"), F.lit("not a JSON object")).otherwise(reason))
    if folder:
        quarantine(checked.where(F.col("reason").isNotNull()), F.col("reason"), f"{folder}/quarantine")
    return checked.where(F.col("reason").isNull()).select(
        F.lit(schemas.SUMMARY_INDEX).alias("doc_index"),
        F.concat_ws("+", F.lit(schemas.SUMMARY_ID_PREFIX), F.col("log_partition").cast("string"),
                    F.col("log_offset").cast("string")).alias("doc_id"),
        "user_id", "actions_count", "last_action")


def export_profile_summaries_json(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON profile record appended as a summary document under its log position."""
    folder = run_folder(spark, "export-profile-summaries")
    index = AppendIndex(spark, f"{folder}/index")
    index.append(summary_docs(tables.profile_log(spark, root), folder), 0)
    return index.read().select("doc_index", "doc_id", "user_id", "actions_count", "last_action")


def rebuild_index(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write a complete new profile index from the batch profiles and switch readers to it."""
    index = KeyedIndex(spark, folder)
    docs = documents.map_documents(user_profiles(spark, root), keep_unmapped=False)
    index.replace(docs.withColumn("log_offset", F.lit(0).cast("bigint")))
    return index.read().select(*documents.MAPPED_FIELDS)


def profile_index_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The profile document index rebuilt from all clicks and current users."""
    return rebuild_index(spark, root, f"{run_folder(spark, 'profile-index')}/index")


def avro_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles written as Avro UserProfile records and read back unchanged."""
    path = f"{run_folder(spark, 'avro-roundtrip')}/profiles"
    snapshot = tables.profile_snapshot(spark, root).select(*schemas.PROFILE_COLUMNS)
    fmt = formats.write_avro(snapshot, path, schemas.PROFILE_RECORD, schemas.NAMESPACE)
    return formats.read_avro(spark, path, schemas.PROFILE, schemas.PROFILE_RECORD, schemas.NAMESPACE, fmt)
