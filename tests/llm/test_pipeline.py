"""The corpus pipeline keeps clean documents and takes out what each stage is for."""

import random

from pyspark.sql import Row

import corpus_pipeline
from tests.llm.conftest import prose
from tidepool.llm.texts import table


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder).cache()
        assert after.count() > 0.3 * docs.count(), name
        if name != "source_mixture":
            assert after.dtypes == docs.dtypes, name
        docs = after


def test_odd_documents_pass(spark, odd_documents, data_root):
    docs = odd_documents
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001").cache()
        assert docs.count() > 0, name


def test_rows_with_one_id_or_none_are_judged_by_themselves(spark, data_root, tmp_path):
    draw = random.Random(5)
    copy, own, other = (prose(draw, "xa", 60) for _ in range(3))
    leak = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").first().text
    rows = [(1, copy), (2, copy), (2, own), (None, copy), (None, other), (3, f"{own} {leak}"), (None, f"{other} {leak}"), (3, prose(draw, "yo", 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(str, single)) == sorted(str(Row(doc_id=i, text=t)) for i, t in rows if t != copy or i == 1)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, f"{data_root}/sf0.001").collect()
    assert sorted(map(str, clean)) == sorted(str(Row(doc_id=i, text=t)) for i, t in rows if leak not in t)
