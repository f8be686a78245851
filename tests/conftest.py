"""Shared fixture: one local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from clinark.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="clinark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="clinark-tests-"))
    yield session
    session.stop()
