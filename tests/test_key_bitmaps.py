"""Key checks by bitmaps: repeated and dangling keys are found exactly, and searched for only where they are."""

from __future__ import annotations

from collections import Counter

import pytest

from clinark.operators import key_bitmaps, quality
from clinark.sources.scratch import materialize


@pytest.fixture
def tables(spark):
    # Made-up keys over several buckets, with zero, negative, repeated, missing and dangling ones.
    parents = list(range(0, 100_000)) + [-5, 7, 7, 40_000, 2**40]
    children = [None, None, -5, 0, 99_999, 100_000, 100_000, 2**40, 2**40 + 1] + list(range(500)) * 3
    return {"parent": spark.createDataFrame([(p, str(p % 99_990)) for p in parents], "id bigint, name string"),
            "child": spark.createDataFrame([(c,) for c in children], "parent_id bigint"),
            "clean": spark.range(70_000).selectExpr("cast(id as int) AS parent_id")}


def test_repeated_keys(tables):
    rules = [("parent", "id"), ("parent", "name"), ("clean", "parent_id")]
    got = {(r["table_name"], r["columns"], r["value"]): r["occurrences"] for r in quality.check_unique(tables, rules).collect()}
    names = Counter(r["name"] for r in tables["parent"].collect())
    assert got == ({("parent", "id", "7"): 3, ("parent", "id", "40000"): 2}
                   | {("parent", "name", v): n for v, n in names.items() if n > 1})


def test_dangling_keys(tables):
    rules = [("child", "parent_id", "parent", "id"), ("clean", "parent_id", "parent", "id")]
    assert sorted(map(tuple, quality.check_references(tables, rules).collect())) == [
        ("child", "parent_id", 100_000, 2), ("child", "parent_id", 2**40 + 1, 1)]
    assert quality.check_references(tables, rules[1:]).collect() == []


def test_clean_keys_are_settled_by_bitmaps_alone(tables, monkeypatch):
    columns = [("clean", "parent_id")]
    bitmaps = materialize(key_bitmaps.key_bitmaps(tables, columns), "bitmaps")
    assert bitmaps.count() == 4  # 70,000 keys, zero in a bucket of its own
    assert bitmaps.selectExpr("sum(filled)", "sum(bitmap_count(bits))").first() == (70_000, 70_000)
    monkeypatch.setattr(key_bitmaps, "stack_keys", None)  # values would be read through this
    assert key_bitmaps.repeated_keys(tables, bitmaps, columns) is None
    assert key_bitmaps.dangling_keys(tables, bitmaps, [("clean", "parent_id", "clean", "parent_id")]) is None
