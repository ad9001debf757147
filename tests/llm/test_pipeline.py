import os

import corpus_pipeline


def test_stages_keep_the_columns(spark):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, base_dir)
        assert after.columns == docs.columns
        docs = corpus_pipeline.stored(after, "test")
        sizes.append(docs.count())
    assert 1000 > sizes[0] > sizes[1] > sizes[2] > 0
    assert corpus_pipeline.tokenize(spark, docs, base_dir).count() == sizes[3]
    assert corpus_pipeline.near_copies(spark, docs.limit(0), base_dir).count() == 0
