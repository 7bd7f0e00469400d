from stockwave.session import cut_lineage


def test_partitioned_checkpoints_join_without_a_shuffle(spark):
    big = spark.range(2000).selectExpr("id % 70 a", "id b")
    cut = cut_lineage(big.repartition(4, "a").sortWithinPartitions("a"), partitioned=True)
    keys = spark.range(70).selectExpr("id a").repartition(4, "a").sortWithinPartitions("a")
    found = cut.join(cut_lineage(keys, partitioned=True).hint("merge"), "a")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
    assert found.count() == 2000
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
