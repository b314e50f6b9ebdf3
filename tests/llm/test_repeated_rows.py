"""Tables with repeated rows, made up for the tests."""

import corpus_pipeline


def test_a_repeated_document_stays_once_and_whole(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(90))
    rows = [(1, text("a")), (1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("c")), (7, text("c")), (8, text("c") + " end"),
            (9, text("d")), (9, text("e")), (10, text("d")), (11, text("f")), (None, None), (None, None), (12, ""), (12, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id bigint, text string, n_chars bigint").repartition(4)
    kept = corpus_pipeline.stored(corpus_pipeline.drop_near_copies(spark, docs, ""))
    cut = corpus_pipeline.cut_repeats(spark, kept, "")
    expected = [(1, text("a")), (None, text("b")), (7, text("c")), (9, text("d")), (9, text("e")), (11, text("f")), (None, None), (None, None), (12, ""), (12, "")]
    for found in (kept, cut):
        assert found.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
