"""The whole corpus pipeline over a small made-up folder of tables."""

from __future__ import annotations

import sys
from pathlib import Path

from clinark.session import scratch_root

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_pipeline_over_odd_documents(spark, odd_docs):
    folder = f"{scratch_root(spark)}/made-up-corpus"
    docs = (odd_docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).withColumnRenamed("word", "copies")
            .withColumnRenamed("id", "copy").selectExpr("*", "'x' AS source_key"))
    docs.write.parquet(f"{folder}/documents.parquet")
    passage = docs.filter("doc_id = 41").first()["text"]
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i == 7)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = {r["doc_id"] for r in kept.collect()}, stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
        assert {r["doc_id"] for r in kept.collect()} <= before
    left = {r["doc_id"] for r in kept.collect()}
    assert 41 not in left and len(left) > 20
    written = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in written} == left
    assert min(r["start"] for r in written) == 0
