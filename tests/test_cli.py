from coview.__main__ import jobs, main


def test_cli_lists_runnable_jobs():
    names = jobs()
    assert {"also_viewed", "related_items", "hot_items", "click_log_ingest"} <= set(names)
    assert "append_click_days" not in names


def test_cli_runs_a_job_and_writes_its_result(spark, sf001, scratch):
    out = f"{scratch}/norms"
    assert main(["item_norms", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_skips_missing_days_and_reports_drops(spark, scratch, capfd):
    """The click lines are made up for the test."""
    import logging

    import pytest

    from coview.session import LOG

    line = "2024-04-01 10:00:00@c@uid=1&ts_id=aa&v=3@GET@200@/item/show?"
    spark.createDataFrame([(f"{line}{i}",) for i in (1, 2)] + [("broken",)], "line string").write.text(f"{scratch}/20240401")
    days = ["also_viewed_from_day_folders", scratch, "--start", "2024-04-01", "--end", "2024-04-02", "--store", f"{scratch}/store"]
    with pytest.raises(Exception, match="2024-04-02"):
        main(days)
    # Earlier runs of the command line may hold on to another stream.
    LOG.handlers.clear()
    assert main([*days, "--skip-missing"]) == 0
    said = capfd.readouterr()
    assert "2 rows" in said.out and "2024-04-02" in said.err and "'field_count': 1" in said.err
    assert LOG.level == logging.INFO
