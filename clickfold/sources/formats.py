"""File formats of logs and snapshots: Avro datasets with named record schemas.

Spark's Avro source is an external module. Where it is deployed it is used
under its short name; otherwise the same file format is reached by its
class name, which this Spark build ships but does not document as an alias.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _avro_type(data_type: T.DataType, name: str, namespace: str, nullable: bool = True):
    if isinstance(data_type, T.StructType):
        record = {"type": "record", "name": name, "namespace": namespace, "fields": [
            {"name": f.name, "type": _avro_type(f.dataType, _record_name(f.name), namespace, f.nullable),
             **({"default": None} if f.nullable else {})}
            for f in data_type.fields]}
        return ["null", record] if nullable else record
    if isinstance(data_type, T.ArrayType):
        arr = {"type": "array", "items": _avro_type(data_type.elementType, name, namespace, data_type.containsNull)}
        return ["null", arr] if nullable else arr
    prim = {T.StringType: "string", T.LongType: "long", T.IntegerType: "int", T.DoubleType: "double",
            T.BooleanType: "boolean", T.FloatType: "float"}[type(data_type)]
    return ["null", prim] if nullable else prim


def _record_name(field: str) -> str:
    return {"device_usage": "DeviceUsage", "job_titles_scores": "ItemWithScore",
            "disciplines_scores": "ItemWithScore", "cities_scores": "ItemWithScore"}.get(field, field.title())


def avro_schema(schema: T.StructType, record_name: str, namespace: str) -> str:
    """An Avro record schema for a Spark schema; nested records get their own names.

    Nested records that share a name are defined once and referred to by name
    afterwards, as Avro requires.
    """
    doc = _avro_type(schema, record_name, namespace, nullable=False)
    seen: set[str] = set()

    def dedupe(node):
        if isinstance(node, list):
            return [dedupe(n) for n in node]
        if isinstance(node, dict):
            if node.get("type") == "record":
                full = f"{node['namespace']}.{node['name']}"
                if full in seen:
                    return full
                seen.add(full)
                return {**node, "fields": [{**f, "type": dedupe(f["type"])} for f in node["fields"]]}
            if node.get("type") == "array":
                return {**node, "items": dedupe(node["items"])}
        return node

    return json.dumps(dedupe(doc))


def write_avro(df: DataFrame, path: str, record_name: str, namespace: str) -> str:
    """Write ``df`` as Avro records named ``namespace.record_name``; returns the format used."""
    schema = avro_schema(df.schema, record_name, namespace)
    last = None
    for fmt in AVRO_FORMATS:
        try:
            (df.write.format(fmt).mode("overwrite").option("avroSchema", schema)
             .option("recordName", record_name).option("recordNamespace", namespace).save(path))
            return fmt
        except Exception as err:
            if "Failed to find data source" not in str(err) and "DATA_SOURCE_NOT_FOUND" not in str(err):
                raise
            last = err
    raise RuntimeError("no Avro data source available") from last


def read_avro(spark: SparkSession, path: str, schema: T.StructType, record_name: str, namespace: str,
              fmt: str = AVRO_FORMATS[0]) -> DataFrame:
    """Read Avro records with the named reader schema."""
    return (spark.read.format(fmt).option("avroSchema", avro_schema(schema, record_name, namespace))
            .schema(schema).load(path))
