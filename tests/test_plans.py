"""Physical plans: no cartesian products, nested-loop joins or Python UDFs in the jobs."""

from __future__ import annotations

import pytest

from clinark.plans import jobs, model_jobs

from data_folders import data_dir

JOBS = ["patient_dim", "encounter_dim", "diagnosis_fact", "readmission_label", "followup_pairs",
        "build_encounter_features", "readmission_rate_by_class", "readmission_rate_by_payer",
        "encounter_cost_by_class", "patient_encounter_counts", "star_join_events", "encounters_with_events",
        "check_unique_keys", "check_foreign_keys", "staging_orphans", "approx_distinct_patients_by_code",
        "approx_claim_cost_quantiles", "conform_encounters", "assign_surrogate_keys"]
MODEL_JOBS = ["parse_requests", "request_features", "explain_linear", "feature_importance", "stratified_folds"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", JOBS + MODEL_JOBS)
def test_plan_has_no_forbidden_operators(spark, name):
    module = jobs if name in JOBS else model_jobs
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan[:2000]


def test_scans_read_only_needed_columns(spark):
    df = jobs.readmission_rate_by_year(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "encounter_start" in scan and "readmitted" in scan and "num_meds" not in scan
