import os

import corpus_pipeline


def test_stages_keep_the_columns_and_rows_only_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        assert docs.columns[:len(columns)] == columns and 0.5 * n < docs.count() <= n, name
        n = docs.count()
    assert docs.where("NOT round_trips").isEmpty()
