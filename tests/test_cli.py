from stockwave import cli


def test_every_report_is_reachable():
    names = cli.available_reports()
    for expected in ("current_amounts", "cascade_waves", "landing_file_report",
                     "influence_pagerank", "daily_stock_movement"):
        assert expected in names
    assert "read_table" not in names


def test_report_command_writes_output(spark, small_dir, scratch):
    cli.main(["report", "warehouse_product_stats", "--tables", small_dir, "--out",
              f"{scratch}/stats"])
    from stockwave.plans.inventory_reports import warehouse_product_stats
    assert spark.read.parquet(f"{scratch}/stats").count() == \
        warehouse_product_stats(spark, small_dir).count()
