"""Reading the job's tables from a folder of Parquet datasets.

Every table is read with its declared schema, so a scan never infers types
and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas

PROFILE_SNAPSHOT = schemas.PROFILE

DECLARED = {
    "clickstream": schemas.CLICK,
    "site_users": schemas.USER,
    "job_listings": schemas.LISTING,
    "user_log": schemas.USER_LOG,
    "listing_log": schemas.LISTING_LOG,
    "profile_snapshot": PROFILE_SNAPSHOT,
    "profile_log": schemas.PROFILE_LOG,
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Any other failure than a missing path is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clickstream")


def users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_users")


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_listings")


def user_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_log")


def listing_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_log")


def profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_snapshot")


def profile_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_log")
