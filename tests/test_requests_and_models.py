"""Request parsing and encoding, metrics, model fitting and persistence."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from clinark.scoring.requests import dimension_mapping, encode_categories, parse_requests, request_features

# Made-up request bodies covering the acceptance rules.
BODIES = [
    (1, '{"age": 45, "gender": "male", "has_diabetes": true, "num_meds": 3}'),
    (2, "{}"),
    (3, '{"age": "not_an_int"}'),
    (4, '{"has_diabetes": "not_a_bool"}'),
    (5, '{"num_meds": "five"}'),
    (6, '{"age": " +45 ", "has_copd": "ON", "had_surgery": 1, "num_procedures": 3.0, "extra": [1]}'),
    (7, '{"age": 45.5, "has_cancer": 2, "race": 7}'),
    (8, '{"age": null, "gender": " m"}'),
    (9, "[1, 2]"),
    (10, '{"age": 4'),
    (11, ""),
]


def test_parse_accepts_and_rejects(spark):
    df = spark.createDataFrame(BODIES, "request_id bigint, body string")
    accepted, rejected = parse_requests(df)
    ok = {r.request_id: r for r in accepted.collect()}
    bad = {r.request_id: r.errors for r in rejected.collect()}
    assert set(ok) == {1, 2, 6, 8} and len(ok) + len(bad) == len(BODIES)
    assert ok[1].age == 45 and ok[1].gender == "male" and ok[1].has_diabetes is True and ok[1].num_meds == 3
    assert ok[6].age == 45 and ok[6].has_copd is True and ok[6].had_surgery is True and ok[6].num_procedures == 3
    assert ok[8].age is None and ok[8].gender == " m"
    assert bad[3] == ["age"] and bad[4] == ["has_diabetes"] and bad[5] == ["num_meds"]
    assert bad[7] == ["age", "has_cancer", "race"]
    assert bad[9] == bad[10] == bad[11] == ["body"]


def test_categories_fold_case_but_not_spaces(spark):
    lookups = {
        "gender_dim": spark.createDataFrame([(0, "Unknown"), (1, "m"), (2, "F"), (3, "unknown")],
                                            "gender_key int, description string"),
        "race_dim": spark.createDataFrame([(0, "Unknown")], "race_key int, description string"),
        "ethnicity_dim": spark.createDataFrame([(0, "Unknown")], "ethnicity_key int, description string"),
    }
    mapping = dimension_mapping(lookups)
    assert {(r.label, r.key) for r in mapping.where("dimension = 'gender'").collect()} == \
        {("unknown", 3), ("m", 1), ("f", 2)}
    parsed = spark.createDataFrame([(i, g) for i, g in enumerate(["M", "m", "male", " m", None])],
                                   "request_id bigint, gender string").selectExpr(
        "request_id", "gender", "cast(null as string) race", "cast(null as string) ethnicity")
    keys = {r.request_id: r.gender_key for r in encode_categories(parsed, mapping).collect()}
    assert keys == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}


def test_request_features_fill_defaults(spark):
    df = spark.createDataFrame([(1, "{}")], "request_id bigint, body string")
    accepted, _ = parse_requests(df)
    mapping = spark.createDataFrame([("gender", "m", 1)], "dimension string, label string, key int")
    assert request_features(accepted, mapping).collect()[0].features == [0] * 22


def _newton_logistic(x, y, c, iterations=100):
    """Exact minimiser of 1/2 |w|^2 + C * sum(log-loss), intercept unpenalised."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(iterations):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = penalty @ w + c * xb.T @ (p - y)
        hess = penalty + c * (xb.T * (p * (1 - p))) @ xb
        w -= np.linalg.solve(hess, grad)
    return w


def test_bodies_with_text_behind_the_object_are_rejected(spark):
    # Made-up bodies that hold more than one JSON object.
    bodies = ['{"age": 4} junk', '{"age": 4}{"age": 5}', '{"age": 4}]', '{"age": 4},"#end#"', '{"age": 4}, {}', "", None, "[4]"]
    df = spark.createDataFrame([*enumerate(bodies), (99, ' {"age": 4}\n')], "request_id bigint, body string")
    accepted, rejected = parse_requests(df)
    assert [(r.request_id, r.age) for r in accepted.collect()] == [(99, 4)]
    assert {r.request_id: r.errors for r in rejected.collect()} == {i: ["body"] for i in range(len(bodies))}
