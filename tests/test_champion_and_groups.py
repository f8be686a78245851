"""A champion kept at a path, and model quality within groups of rows."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F
from clinark.plans import jobs

from data_folders import data_dir


def brute_auc(rows):
    ups, downs = ([p for label, p in rows if label == wanted] for wanted in (1, 0))
    if not ups or not downs:
        return None
    return sum((u > d) + (u == d) / 2 for u in ups for d in downs) / len(ups) / len(downs)


def test_approximate_reports_are_close(spark):
    folder = data_dir("sf0.001")
    costs = jobs.encounter_dim(spark, folder).join(jobs.encounter_class_dim(spark, folder), "encounter_class_key").groupBy(
        F.col("description").alias("encounter_class")).agg(F.median("total_claim_cost").alias("median"), F.count("total_claim_cost").alias("n"))
    both = jobs.approx_claim_cost_quantiles(spark, folder).join(costs, "encounter_class").filter("n > 30").collect()
    assert both and all(r.p50 == pytest.approx(r.median, rel=0.1) for r in both)


def test_previews_are_rows_of_their_tables(spark):
    previews = jobs.preview_rows(spark, data_dir("sf0.001")).collect()
    patients = spark.read.parquet(f"{data_dir('sf0.001')}/patients.parquet")
    known = {r[0] for r in patients.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()}
    own = [r.row_json for r in previews if r.table_name == "patients"]
    assert len(previews) == 10 and len(own) == 2 and set(own) <= known
