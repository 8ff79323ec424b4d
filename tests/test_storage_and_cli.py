"""Stored layers, catalog registration and the command-line entry point."""

from __future__ import annotations

import tempfile
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from trialworks.__main__ import available_jobs, main
from trialworks.sources.storage import is_committed, read_layer, register_table, write_organised, write_table


def test_tables_are_replaced_without_deleting(spark):
    root = tempfile.mkdtemp(prefix="store-")
    first = write_table(spark, spark.range(3), root, "store_check", "numbers")
    first_files = first.inputFiles()
    second = write_table(spark, spark.range(5), root, "store_check", "numbers")
    assert spark.table("store_check.numbers").count() == 5
    assert second.count() == 5
    # The first run's folder is still there and still complete.
    assert spark.read.parquet(*first_files).count() == 3


def test_readers_always_find_a_whole_table_while_it_is_replaced(spark):
    """One thread keeps reading while the table is replaced by others with other columns."""
    root, sizes, stop = tempfile.mkdtemp(prefix="store-"), {3, 5}, threading.Event()
    write_table(spark, spark.range(3), root, "store_check", "polled")

    def read() -> list[int]:
        seen = []
        while not stop.is_set():
            seen.append(spark.table("store_check.polled").count())
        return seen

    with ThreadPoolExecutor(1) as pool:
        reader = pool.submit(read)
        for n in (5, 3, 5, 3, 5):
            write_table(spark, spark.range(n).toDF(f"column_{n}"), root, "store_check", "polled")
        stop.set()
        seen = reader.result()
    assert seen and set(seen) <= sizes
    assert spark.table("store_check.polled").columns == ["column_5"]


def test_managed_tables_are_not_replaced(spark):
    name = f"managed_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS store_check")
    spark.range(2).write.saveAsTable(f"store_check.{name}")
    with pytest.raises(RuntimeError):
        register_table(spark, "store_check", name, tempfile.mkdtemp())
    assert spark.table(f"store_check.{name}").count() == 2


def test_unfinished_layers_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="layer-")
    assert not is_committed(spark, folder)
    with pytest.raises(RuntimeError):
        read_layer(spark, folder)


def test_cli_lists_and_runs_jobs(spark, tables, capsys):
    jobs = available_jobs()
    assert "build_ab_test_results" in jobs and "segment_lift_by_tier" in jobs
    main(["--list"])
    assert "guardrail_delta" in capsys.readouterr().out
    out = f"{tempfile.mkdtemp(prefix='cli-')}/result"
    main(["guardrail_delta", f"{tables}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 1


def test_tables_organised_by_a_key_join_without_rearranging(spark):
    root = tempfile.mkdtemp(prefix="store-")
    ids = F.when(F.col("id") % 3 > 0, (F.col("id") % 50).cast("string")).alias("borrower_id")
    tables = [write_organised(spark, spark.range(n).select(ids, "id"), root, "store_check", f"organised_{n}", "borrower_id", 4) for n in (300, 200)]
    assert [t.count() for t in tables] == [300, 200] and spark.table("store_check.organised_300").where("borrower_id is null").count() == 100
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = tables[0].groupBy("borrower_id").count().join(tables[1], "borrower_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
