"""Keyed records: schema tagging, keys taken from values, and keyed clicks.

An imported row becomes a (key, value) record in three steps: the value is
tagged with a record name and version, the key is made a struct of named
value fields, and the key is unwrapped to one field and written as text.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import epoch_millis, id_text

SCHEMA_NAME_KEY = "schema.name"
SCHEMA_VERSION_KEY = "schema.version"


def tag_schema(df: DataFrame, name: str, version: int = schemas.SCHEMA_VERSION,
               columns: list[str] | None = None) -> DataFrame:
    """Attach a record name and version to the value columns as column metadata.

    The data is unchanged. Spark keeps column metadata in the schema it
    writes to Parquet, so the tag is readable after a write and read back.
    """
    columns = columns or df.columns
    tag = {SCHEMA_NAME_KEY: name, SCHEMA_VERSION_KEY: version}
    return df.select(*[
        F.col(c).alias(c, metadata=tag) if c in columns else F.col(c) for c in df.columns
    ])


def schema_tag(df: DataFrame, column: str) -> tuple[str | None, int | None]:
    """The (name, version) tag of a column, or (None, None) when untagged."""
    meta = df.schema[column].metadata or {}
    return meta.get(SCHEMA_NAME_KEY), meta.get(SCHEMA_VERSION_KEY)


def value_to_key(df: DataFrame, fields: list[str]) -> DataFrame:
    """Put a ``key`` struct of the named value fields in front; the value stays whole."""
    key = F.struct(*[F.col(f) for f in fields]).alias("key")
    return df.select(key, *[F.col(c) for c in df.columns if c != "key"])


def extract_key(df: DataFrame, field: str) -> DataFrame:
    """Replace a struct ``key`` by one of its fields."""
    return df.select(F.col("key").getField(field).alias("key"), *[F.col(c) for c in df.columns if c != "key"])


def keyed(df: DataFrame, key_field: str, record_name: str, version: int = schemas.SCHEMA_VERSION) -> DataFrame:
    """Tag, key by one value field, unwrap it and write the key as text."""
    value_columns = [c for c in df.columns if c != "key"]
    tagged = tag_schema(df, record_name, version, value_columns)
    out = extract_key(value_to_key(tagged, [key_field]), key_field)
    return out.select(id_text("key").alias("key"), *value_columns)


def keyed_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks keyed by user_id exactly as stored, tagged as click records."""
    return keyed(clicks.select(*schemas.CLICK_COLUMNS), "user_id", schemas.CLICK_RECORD)


def keyed_users(users: DataFrame) -> DataFrame:
    """Users keyed by their id as decimal text, tagged as user records."""
    return keyed(users.select(*schemas.USER_COLUMNS), "user_id", schemas.USER_RECORD)


def keyed_listings(listings: DataFrame) -> DataFrame:
    """Listings keyed by their id as decimal text, tagged as listing records."""
    return keyed(listings.select(*schemas.LISTING_COLUMNS), "listing_id", schemas.LISTING_RECORD)


def click_events(clicks: DataFrame) -> DataFrame:
    """Clicks that reach a profile: those with a user key.

    Adds ``key`` (user_id as exact text), ``seq`` (arrival order, the
    event_id) and ``ms`` (event time in epoch milliseconds). A click with no
    user has no profile to fold into, so it is dropped here.
    """
    return (clicks.where(F.col("user_id").isNotNull())
            .withColumns({"key": F.col("user_id"), "seq": F.col("event_id"), "ms": epoch_millis("event_date")}))


def click_json(clicks: DataFrame) -> Column:
    """A click as one schemaless JSON object with every field present.

    Times are integers of epoch milliseconds, null fields are written as JSON
    null, and there is no key or schema envelope.
    """
    record = F.struct(
        F.col("event_id"), F.col("event_type"), epoch_millis("event_date").alias("event_date"),
        F.col("user_id"), F.col("listing_id"), F.col("device"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
