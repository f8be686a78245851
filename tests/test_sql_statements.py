"""Every warehouse job equals its plain-SQL statement, on clean and messy data."""

from __future__ import annotations

import pytest

from clinark.plans import jobs, model_jobs
from clinark.plans.statements import statement, statement_names

from compare import assert_same
from data_folders import data_dir


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", statement_names())
def test_job_matches_sql(spark, name, data_set):
    folder = data_dir(data_set)
    job = getattr(jobs, name, None) or getattr(model_jobs, name)
    assert_same(job(spark, folder), folder, statement(name))
