"""The stages hand on whole documents, and every stage's decisions take effect."""

import corpus_pipeline
from starloom.llm.shared import written


def test_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and docs.count() <= left, name
        left = docs.count()
    assert 0 < left
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert batches.count() == left
