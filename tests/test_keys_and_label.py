"""Dense keys, the readmission label and follow-up pairs against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clinark.models.datasets import stratified_folds
from clinark.operators.dimensions import single_version_rows, split_repeated
from clinark.operators.keys import assign_keys
from clinark.operators.labels import followup_pairs, readmission_label

D = dt.date


@pytest.mark.parametrize("partitions", [1, 3, 7])
@pytest.mark.parametrize("ranges", [None, 1, 9])
def test_keys_equal_global_rank_however_partitioned(spark, partitions, ranges):
    rng = random.Random(partitions)
    ids = [f"id-{rng.randint(0, 10**6):07d}" for _ in range(60)] + ["", " a", "B", "a", "é"]
    ids = sorted(set(ids))
    rng.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "natural_key string").repartition(partitions)
    keyed = assign_keys(df, "natural_key", "k", offset=100, ranges=ranges)
    got = {r.natural_key: r.k for r in keyed.collect()}
    expected = {v: 100 + i + 1 for i, v in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")))}
    expected[None] = 100 + len(ids) + 1
    assert got == expected


def test_rows_of_one_date_are_dealt_to_several_ranges(spark):
    df = spark.range(200).select(F.lit("2020-01-01").alias("day"), "id")
    keyed = assign_keys(df, ["day", "id"], "k", ranges=8)
    rows = keyed.collect()
    assert all(r.k == r.id + 1 for r in rows) and len(rows) == 200
    assert keyed.columns == ["day", "id", "k"]
    assert len(keyed.inputFiles()) > 4


def test_no_rows_get_no_keys(spark):
    assert assign_keys(spark.range(0), "id", "k").collect() == []


def _encounters(spark, rows):
    return spark.createDataFrame(rows, "encounter_key bigint, patient_key bigint, start_date date, end_date date")


def test_label_bounds_and_nulls(spark):
    # Made-up visits: index ends 2017-01-01; the other start is on day 0, 1, 30 or 31.
    rows = []
    for patient, start in enumerate([D(2017, 1, 1), D(2017, 1, 2), D(2017, 1, 31), D(2017, 2, 1)]):
        rows += [(patient * 10 + 1, patient, D(2016, 12, 20), D(2017, 1, 1)),
                 (patient * 10 + 2, patient, start, start)]
    rows += [(101, 50, D(2017, 1, 1), D(2017, 1, 10)), (102, 50, D(2017, 1, 5), D(2017, 1, 6)),
             (103, 50, D(2017, 1, 20), D(2017, 1, 21))]
    rows += [(201, 60, D(2017, 1, 1), None), (202, 60, D(2017, 1, 5), D(2017, 1, 5))]
    rows += [(301, 70, D(2017, 1, 10), D(2017, 1, 1))]
    labels = {r.encounter_key: r.readmitted for r in readmission_label(_encounters(spark, rows)).collect()}
    assert [labels[1], labels[11], labels[21], labels[31]] == [False, True, True, False]
    assert labels[101] is True
    assert labels[201] is False and labels[301] is False


def _brute(rows, days=30):
    label, pairs = {}, set()
    for a in rows:
        label[a[0]] = False
        for b in rows:
            if a[0] != b[0] and a[1] == b[1] and a[3] is not None and b[2] is not None \
                    and a[3] < b[2] <= a[3] + dt.timedelta(days=days):
                label[a[0]] = True
                pairs.add((a[0], b[0], a[1], (b[2] - a[3]).days))
    return label, pairs


def test_label_and_pairs_match_brute_force_on_random_visits(spark):
    rng = random.Random(11)
    rows = []
    for key in range(1, 400):
        patient = 0 if key % 3 == 0 else rng.randint(1, 25)  # patient 0 is a busy one
        start = D(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        end = None if rng.random() < 0.05 else start + dt.timedelta(days=rng.randint(-3, 12))
        rows.append((key, patient, None if rng.random() < 0.02 else start, end))
    df = _encounters(spark, rows)
    want_label, want_pairs = _brute(rows)
    got_label = {r.encounter_key: r.readmitted for r in readmission_label(df).collect()}
    got_pairs = {tuple(r) for r in followup_pairs(df).collect()}
    assert got_label == want_label
    assert got_pairs == want_pairs


def test_label_has_no_cartesian_or_unpartitioned_window(spark):
    df = _encounters(spark, [(1, 1, D(2017, 1, 1), D(2017, 1, 2))])
    plan = readmission_label(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_keys_cost_one_shuffle(spark):
    keyed = assign_keys(spark.range(50).select("id", F.lit("text").alias("note")), "id", "k", ranges=3, keep=["id"])
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_range" not in plan.split("BroadcastExchange")[0] and keyed.columns == ["id", "k"]
    assert all(r.k == r.id + 1 for r in keyed.collect())


def test_only_repeated_ids_are_compared(spark):
    # Made-up rows: an id alone, an exact copy, two versions, and missing ids.
    rows = [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("c", 4), (None, 5), (None, 5)]
    df = spark.createDataFrame(rows, "id string, n int")
    alone, repeated = split_repeated(df, ("id", "n"))
    assert [r.id for r in alone.collect()] == ["a"] and repeated.count() == 6
    assert {tuple(r) for r in single_version_rows(df, ("id", "n")).collect()} == {("a", 1), ("b", 2), (None, 5)}


def test_folds_need_no_shuffle_of_the_rows(spark):
    rng = random.Random(5)
    rows = [(i, D(2015, 1, 1 + rng.randrange(4)), rng.random() < 0.3) for i in rng.sample(range(1000), 203)]
    train = spark.createDataFrame(rows, "encounter_key long, encounter_start date, readmitted boolean").repartition(3).localCheckpoint()
    folds = stratified_folds(train)
    expected = {}
    for label in (True, False):
        own = sorted((day, key) for key, day, value in rows if value == label)
        expected.update({key: (label, rank * 5 // len(own)) for rank, (_, key) in enumerate(own)})
    assert {r.encounter_key: (r.readmitted, r.fold) for r in folds.collect()} == expected
    assert "Exchange" not in folds._jdf.queryExecution().executedPlan().toString()
