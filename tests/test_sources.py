"""Extract readers and the staging layer."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from clinark.plans.loads import CSV_OPTIONS
from clinark.sources.extracts import CLINICAL_EXTRACTS, ingest_directory, ingest_staging, read_extract, read_staging
from clinark.sources.store import TableStore

from compare import normalise
from data_folders import data_dir


def test_csv_extracts_keep_text_ids_and_match_headers_in_any_case(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    # Made-up extract rows: a zero-padded code, an upper-case header and a spare column.
    (folder / "conditions.csv").write_text(
        "START,stop,PATIENT,encounter,CODE,description,EXTRA\n"
        "2017-01-01,,007,e1, 0E11,Diabetes,x\n"
        "2017-01-02,2017-01-05,007,e1,0E11,Diabetes,y\n")
    (folder / "payers_list.csv").write_text("Id,NAME,AMOUNT_COVERED\np1,Payer One,12.5\n")
    df = read_extract(spark, str(folder), "conditions", fmt="csv")
    rows = df.collect()
    assert df.columns == ["start", "stop", "patient", "encounter", "code", "description"]
    assert [r.code for r in rows] == [" 0E11", "0E11"] and rows[0].patient == "007"
    assert rows[0].stop is None and str(rows[1].stop) == "2017-01-05"
    store = TableStore(spark, tempfile.mkdtemp(prefix="stage-"))
    counts = {r.table_name: r.row_count for r in ingest_directory(spark, str(folder), store).collect()}
    assert counts == {"conditions": 2, "payers_list": 1}
    again = {r.table_name: r.row_count for r in ingest_directory(spark, str(folder), store).collect()}
    assert again == counts
    assert store.read("staging", "payers_list").columns == ["Id", "NAME", "AMOUNT_COVERED"]
    assert [r.EXTRA for r in store.read("staging", "conditions").collect()] == ["x", "y"]
    assert "EXTRA" not in read_staging(store, ("conditions",))["conditions"].columns


def test_staging_keeps_every_column_and_value(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="stage-"))
    ingest_staging(spark, data_dir("sf0.001"), store)
    for name in CLINICAL_EXTRACTS:
        delivered, staged = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet"), store.read("staging", name)
        assert sorted(staged.columns) == sorted(delivered.columns)
        assert normalise(staged.select(delivered.columns).collect()) == normalise(delivered.collect())


def test_quoted_csv_values_survive(spark):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    # Made-up provider rows with odd text.
    (folder / "providers.csv").write_bytes(b'id,name,speciality,zip\n p1 ,"a ""b"", c","x\r\ny",007\np2,"",,\\N\n')
    rows = read_extract(spark, str(folder), "providers", fmt="csv", keep_rest=True, **CSV_OPTIONS).collect()
    assert [tuple(r) for r in rows] == [(" p1 ", 'a "b", c', "x\r\ny", "007"), ("p2", "", None, "\\N")]


def test_ingest_fails_without_extracts(spark):
    with pytest.raises(FileNotFoundError):
        ingest_directory(spark, tempfile.mkdtemp(prefix="empty-"), TableStore(spark, tempfile.mkdtemp()))
