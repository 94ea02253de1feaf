import os

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.helpers import no_documents, odd_documents


def test_stages_take_effect_and_keep_columns(spark, scratch_dir):
    benchmark = os.path.join(data_root(), "sf0.001")
    docs = odd_documents(spark)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, benchmark)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        assert stage(spark, no_documents(spark), benchmark).count() == 0
        path = os.path.join(scratch_dir, str(number))
        out.write.parquet(path)
        docs = spark.read.parquet(path)
    kept = {r.doc_id for r in docs.collect()}
    assert kept and not kept & {2, 4, 5, 6}


def test_run(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    mixed = corpus_pipeline.run(spark, data_dir)
    n = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).count()
    assert 0 < mixed.count() < n
    assert mixed.where("copies < 1 or copies > 2").count() == 0
