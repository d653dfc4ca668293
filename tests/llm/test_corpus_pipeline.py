"""The whole pipeline on regular and odd documents."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_pipeline_narrows_the_corpus(spark, tables, request):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == docs.columns
    assert 0 < got.count() < docs.count() and got.groupBy("doc_id").count().where("count > 1").count() == 0
