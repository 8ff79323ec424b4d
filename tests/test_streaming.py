"""Streaming jobs: a restart after a stop neither loses nor doubles rows, and the result equals batch."""

from __future__ import annotations

import contextlib
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_result
from trialworks.plans import experiment
from trialworks.plans.reference_sql import reference_sql
from trialworks.streaming import jobs


def land(df, landing, piece_col, pieces):
    for p in pieces:
        df.where(piece_col == p).coalesce(1).write.mode("append").parquet(landing)


def test_stage_stream_survives_restart(spark, tables):
    path = f"{tables}/odd"
    raw = spark.read.parquet(f"{path}/experiment_events.parquet")
    piece = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(4))
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    land(raw, landing, piece, [0, 1])
    first = jobs.stream_stage_events(spark, landing, f"{root}/state").count()
    # The job stops; two more files arrive; the job restarts from its checkpoint.
    land(raw, landing, piece, [2, 3])
    result = jobs.stream_stage_events(spark, landing, f"{root}/state")
    assert_same_rows(result, duck_result(path, "SELECT * FROM staged", spark))
    assert first > 0
    # A restart with nothing new changes nothing.
    again = jobs.stream_stage_events(spark, landing, f"{root}/state")
    assert again.exceptAll(result).count() == 0 and result.exceptAll(again).count() == 0


def test_merging_a_batch_again_changes_nothing(spark, tables):
    raw = spark.read.parquet(f"{tables}/odd/experiment_events.parquet")
    path = f"{tempfile.mkdtemp(prefix='state-')}/rows"
    jobs.add_latest_rows(path, raw, 0)
    before = jobs.latest_rows(spark, path).collect()
    jobs.add_latest_rows(path, raw.limit(10), 0)
    assert sorted(map(tuple, jobs.latest_rows(spark, path).collect()), key=str) == sorted(map(tuple, before), key=str)


def test_upsert_stream_keeps_latest_version(spark, tables):
    path = f"{tables}/odd"
    events = spark.read.parquet(f"{path}/servicing_events.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    # Arrival order is reversed on purpose: later versions land first.
    piece = F.month("ingest_time")
    months = sorted((r[0] for r in events.select(piece).distinct().collect()), reverse=True)
    land(events, f"{root}/landing", piece, months)
    result = jobs.stream_upsert_servicing_events(spark, f"{root}/landing", f"{root}/state")
    assert_same_rows(result, duck_result(path, reference_sql("servicing_event_table")))


def test_outcome_flags_stream_records_late_rows(spark, tables):
    path = f"{tables}/sf0.01"
    events = spark.read.parquet(f"{path}/servicing_events.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    piece = F.pmod(F.xxhash64("event_id", "ingest_time"), F.lit(3))
    land(events, f"{root}/landing", piece, [0, 1, 2])
    flags = jobs.stream_outcome_flags(spark, f"{root}/landing", f"{root}/state")
    assert_same_rows(flags, duck_result(path, reference_sql("on_time_outcome_flags")))
    late = spark.read.parquet(f"{root}/state/late_rows")
    too_late = events.where(
        F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingest_time")) > 7 * 86400 * 1_000_000
    ).count()
    assert late.agg(F.sum("late_rows")).first()[0] == too_late


SIDE_TABLES = {
    jobs.stream_running_readout: ["readout_stats"],
    jobs.stream_outcome_flags: ["late_rows", "final_flags"],
    jobs.stream_daily_payment_totals: ["clock", "closed_days"],
    jobs.stream_contact_responses: ["clock", "responses"],
}


@pytest.mark.parametrize("job", SIDE_TABLES, ids=lambda job: job.__name__)
def test_a_stop_between_two_writes_loses_and_doubles_nothing(spark, tables, monkeypatch, job):
    """A stream that stops after each of its writes in turn ends with the same tables as one that never stops."""
    source = "experiment_events" if job is jobs.stream_running_readout else "servicing_events"
    rows = spark.read.parquet(f"{tables}/odd/{source}.parquet")
    landing = f"{tempfile.mkdtemp(prefix='stream-')}/landing"
    if source == "servicing_events":
        months = F.date_trunc("month", "ingest_time")
        land(rows, landing, months, sorted(r[0] for r in rows.select(months).distinct().collect()))
    else:
        land(rows, landing, F.pmod(F.xxhash64(*rows.columns), F.lit(3)), [0, 1, 2])
    whole, stopped = (tempfile.mkdtemp(prefix="state-") for _ in range(2))
    expected, append, left = job(spark, landing, whole).collect(), jobs.append_rows, iter([2, 1, 3, 4])

    def stopping(df, path):
        append(df, path)
        stopping.left -= 1
        if stopping.left == 0:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(jobs, "append_rows", stopping)
    for stopping.left in left:
        with contextlib.suppress(StreamingQueryException):
            job(spark, landing, stopped)
    monkeypatch.setattr(jobs, "append_rows", append)
    assert sorted(map(str, job(spark, landing, stopped).collect())) == sorted(map(str, expected))
    for name in SIDE_TABLES[job]:
        once, again = ({str(r) for r in spark.read.parquet(f"{root}/{name}").collect()} for root in (whole, stopped))
        assert once == again and once


def test_each_contact_is_answered_once(spark, tables):
    """The contacts whose time has passed are written once, with the answers that the batch job gives."""
    path = f"{tables}/sf0.01"
    events = spark.read.parquet(f"{path}/servicing_events.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    months = F.date_trunc("month", "ingest_time")
    land(events, f"{root}/landing", months, sorted(r[0] for r in events.select(months).distinct().collect()))
    result = jobs.stream_contact_responses(spark, f"{root}/landing", f"{root}/state")
    assert_same_rows(result, duck_result(path, reference_sql("contact_responses")))
    written = spark.read.parquet(f"{root}/state/responses").drop("batch_id")
    assert written.count() == written.select("contact_event_id").distinct().count() > 0
    assert written.exceptAll(result).count() == 0
    assert written.where("paid_at is not null").count() > 0


def test_running_readout_updates_from_deltas_across_restarts(spark, tables):
    path = f"{tables}/odd"
    raw = spark.read.parquet(f"{path}/experiment_events.parquet")
    # Newer rows of a borrower land before older ones for some borrowers: cut by a row hash.
    piece = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(4))
    root = tempfile.mkdtemp(prefix="stream-")
    land(raw, f"{root}/landing", piece, [3, 1])
    jobs.stream_running_readout(spark, f"{root}/landing", f"{root}/state").collect()
    land(raw, f"{root}/landing", piece, [0, 2])
    result = jobs.stream_running_readout(spark, f"{root}/landing", f"{root}/state")
    whole = experiment.build_ab_test_results(spark, path)
    assert result.columns == whole.columns and result.collect() == whole.collect()
    per_batch = spark.read.parquet(f"{root}/state/readout_stats")
    assert sorted(r.batch_id for r in per_batch.collect()) == [0, 1, 2, 3]


def test_views_and_readouts_follow_a_running_stream(spark, tables):
    path = f"{tables}/odd"
    raw = spark.read.parquet(f"{path}/experiment_events.parquet")
    root = tempfile.mkdtemp(prefix="stream-")
    land(raw, f"{root}/landing", F.lit(0), [0])
    query = jobs.stream_stage_events(spark, f"{root}/landing", f"{root}/staged", until_caught_up=False)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_same_rows(spark.table(jobs.STAGED_VIEW), duck_result(path, "SELECT * FROM staged", spark))
    finally:
        query.stop()
    readout = jobs.stream_running_readout(spark, f"{root}/landing", f"{root}/state")
    assert spark.table(jobs.READOUT_VIEW).collect() == readout.collect() == experiment.build_ab_test_results(spark, path).collect()
