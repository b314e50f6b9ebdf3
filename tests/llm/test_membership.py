"""Rows picked by a set of ids."""

from capsheet.llm.membership import rows_among


def test_the_join_itself_deals_picked_rows_out(spark):
    texts = spark.range(400).selectExpr("id", "concat('text ', id) AS text")
    labels = spark.range(0, 600, 3).selectExpr("id", "id % 2 AS label")
    dealt = rows_among(texts, labels, 3)
    assert sorted(map(tuple, dealt.collect())) == [(k, f"text {k}", k % 2) for k in range(0, 400, 3)]
    assert dealt.rdd.getNumPartitions() == 3
    initial = dealt._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert initial.count("Exchange hashpartitioning") == 2  # texts once, labels once
