"""Lookup, report and import jobs against their reference SQL."""

import json
import os

import pytest
from pyspark.sql import functions as F
from clickfold.operators import records
from clickfold.plans import  reports


def test_approx_listing_count_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = reports.approx_visited_listing_count(spark, root)
    exact = (spark.read.parquet(os.path.join(root, "clickstream.parquet")).where("user_id is not null")
             .groupBy("user_id").agg(F.count_distinct("listing_id").alias("exact")))
    rows = est.join(exact, "user_id", "full_outer").collect()
    assert rows and all(r["listings_estimate"] is not None and r["exact"] is not None for r in rows)
    for r in rows:
        if r["exact"] < 100:
            assert r["listings_estimate"] == r["exact"]
        else:
            assert abs(r["listings_estimate"] - r["exact"]) <= 0.05 * r["exact"]
