import os

import corpus_pipeline
from stratum.llm.shared import written


def test_stages_keep_the_columns_and_drop_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    text = " ".join(f"word{i}" for i in range(40))
    more = spark.createDataFrame([(None, text, None, None, None), (9_000_001, text, "en", "s", 1), (9_000_001, text, "en", "s", 1), (5, None, None, None, None)], first.schema)
    docs = first.unionByName(more)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = written(stage(spark, docs, folder), "test")
        assert left.columns == first.columns and 0.5 * docs.count() < left.count() <= docs.count(), name
        docs = left
    assert docs.where("text is null").count() == 0
    assert [r.doc_id for r in docs.where(docs.text == text).collect()] == [9_000_001]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
