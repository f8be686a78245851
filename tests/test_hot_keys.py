"""Keys that hold more rows than a task should, and joins that split them out."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clinark.operators.joins import hot_keys, split_hot_join


def test_all_keys_above_a_task_are_found_and_none_far_below(spark):
    # One key with a third of the rows, some around the share of a task, 20,000 rare ones, and nulls.
    rows = spark.range(60_000).select(F.expr(
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 20 = 1 THEN concat('large', id % 100) WHEN id % 7 = 2 THEN NULL "
        "ELSE concat('rare', id DIV 2) END").alias("key"))
    exact = Counter(r.key for r in rows.collect() if r.key)
    for tasks in (8, 100, 200):
        found = hot_keys(rows.repartition(7), "key", tasks, least=1)
        share = 60_000 / tasks
        assert {k for k, n in exact.items() if n > share} <= set(found)
        assert all(exact[k] > share * 5 / 6 for k in found)
    assert hot_keys(rows, "key", 100) == []
    assert hot_keys(rows.limit(0), "key", 100) == []


def test_split_join_equals_a_plain_join(spark):
    rows = spark.range(3000).select("id", F.expr("CASE WHEN id % 3 = 0 THEN 1 WHEN id % 5 = 0 THEN NULL ELSE id END").alias("key"))
    dim = spark.range(2000).select(F.col("id").alias("number"), (F.col("id") * 7).alias("value"))
    hot = hot_keys(rows, "key", 8, least=1)
    assert hot == [1]
    for how in ("inner", "left"):
        plain = rows.join(dim, F.col("key") == F.col("number"), how)
        split = split_hot_join(rows, dim, "key", "number", hot, how)
        assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
