"""Structured Streaming jobs: keep staged experiment rows, readouts and servicing tables current.

Every job reads an append-only stream of files.  Each micro-batch is reduced to its own winners
per key (the latest row per borrower, or the latest version per event id), which are added to a
growing table together with the batch's number.  The current table is the same reduction over all
of them, done when it is read.

Spark's checkpoint records which files each micro-batch held, and repeats the last one after a
stop.  A repeated micro-batch adds the same rows under the same number again.  The reductions
ignore arrival order and repeated rows, and everything else is read as one row per number, so a
restart neither loses nor doubles anything, and the result equals the batch job over everything
received, however the stream is cut.

Every job takes ``files_per_batch`` and ``until_caught_up``.  With ``until_caught_up`` it
processes what has arrived, stops and returns the table; otherwise it returns the running
query, which the caller manages, and readers follow the published views and stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trialworks.operators.clean import conform_staged, dedupe_events, latest_order, valid_event
from trialworks.operators.features import enrich_events
from trialworks.operators.readout import STAT_FIELDS, arm_sufficient_stats, readout_columns
from trialworks.operators.servicing import WINDOW_END, contact_responses, lateness_micros, normalise_event_type, outcome_flags
from trialworks.schemas import RAW_EVENT_SCHEMA, SERVICING_EVENT_SCHEMA
from trialworks.sources.storage import append_rows, appended_rows, publish_view

Fold = Callable[[DataFrame, int], None]

# Views that are pointed at the current table, one row per key, after each micro-batch.
STAGED_VIEW = "streamed_staged_borrowers"
EVENTS_VIEW = "streamed_servicing_events"
READOUT_VIEW = "streamed_readout"

NUMBER = T.StructField("batch_id", T.LongType())


def numbered(schema: T.StructType) -> T.StructType:
    """``schema`` with the number of the micro-batch that added a row."""
    return T.StructType([*schema.fields, NUMBER])


def one_per_batch(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of a table with one row per micro-batch, up to the one ``before``."""
    rows = appended_rows(spark, path, numbered(schema)).dropDuplicates(["batch_id"])
    return rows if before is None else rows.where(F.col("batch_id") < before)


def file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_stream(stream: DataFrame, fold: Fold, checkpoint: str, until_caught_up: bool = True, name: str | None = None):
    """Run ``fold`` on every micro-batch.  With ``until_caught_up`` the query processes
    everything available now and stops (``availableNow``); otherwise it keeps running
    and the caller manages the returned query."""
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# Staged experiment rows ----------------------------------------------------------------


def add_latest_rows(path: str, batch: DataFrame, batch_id: int) -> None:
    """Add a batch's latest raw row per borrower to the table at ``path``."""
    append_rows(dedupe_events(batch.select(*RAW_EVENT_SCHEMA.names)).withColumn("batch_id", F.lit(batch_id).cast("long")), path)


def latest_rows(spark: SparkSession, path: str) -> DataFrame:
    """The latest raw row per borrower over all batches (not yet validated)."""
    return dedupe_events(appended_rows(spark, path, RAW_EVENT_SCHEMA))


def staged_from_latest(latest: DataFrame) -> DataFrame:
    """Staging's validation and cleaning applied to the latest row per borrower."""
    return conform_staged(latest.where(valid_event()))


def stream_stage_events(spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, files_per_batch: int = 1) -> DataFrame | StreamingQuery:
    """Keep the staged experiment table current while raw rows land in ``landing``.

    A late older row never replaces a newer one, and a newer invalid row removes a borrower.
    """
    path = f"{root}/latest_rows"

    def fold(batch: DataFrame, batch_id: int) -> None:
        add_latest_rows(path, batch, batch_id)
        publish_view(staged_from_latest(latest_rows(spark, path)), STAGED_VIEW)

    query = run_stream(file_stream(spark, landing, RAW_EVENT_SCHEMA, files_per_batch), fold, f"{root}/_checkpoint", until_caught_up)
    return staged_from_latest(latest_rows(spark, path)) if until_caught_up else query


# The additive per-arm statistics of the readout: counts, and sums of money as exact decimals.
STATS_SCHEMA = T.StructType([T.StructField(f"{f}_{i}", T.DecimalType(38, 6) if f == "v" else T.LongType()) for i in (0, 1) for f in STAT_FIELDS])


def statistics_change(rows: DataFrame, batch_id: int) -> DataFrame:
    """What micro-batch ``batch_id`` adds to the readout's statistics, and takes away, as a few signed rows.

    ``rows`` are the latest rows of this and earlier micro-batches.  Only the borrowers of this one
    are looked at: their latest row now counts, and the one that was their latest before doesn't.
    """
    keys = rows.where(F.col("batch_id") == batch_id).select(F.col("borrower_id").alias("_key")).distinct()
    touched = rows.join(keys, F.col("borrower_id").eqNullSafe(F.col("_key")), "left_semi").withColumn("_earlier", F.col("batch_id") < batch_id)
    first = lambda *by: F.row_number().over(Window.partitionBy("borrower_id", *by).orderBy(*latest_order())) == 1
    touched = touched.withColumns({"_now": first(), "_before": F.col("_earlier") & first("_earlier")})
    changes = []
    for sign, which in ((1, "_now"), (-1, "_before")):
        stats = arm_sufficient_stats(enrich_events(staged_from_latest(touched.where(which))))
        changes.append(stats.select(*((sign * F.col(f.name)).cast(f.dataType).alias(f.name) for f in STATS_SCHEMA.fields)))
    return changes[0].unionByName(changes[1])


def running_readout(spark: SparkSession, path: str) -> DataFrame:
    """The readout over all rows received so far, from the stored statistics of the last micro-batch."""
    last = one_per_batch(spark, path, STATS_SCHEMA).orderBy(F.desc("batch_id")).limit(1).select(*STATS_SCHEMA.names)
    total = last.agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in STATS_SCHEMA.names))  # one row also before the first
    return total.withColumns({c: F.col(c).cast("double") for c in ("v_0", "v_1")}).select(*readout_columns())


def stream_running_readout(spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, files_per_batch: int = 1) -> DataFrame | StreamingQuery:
    """Keep the experiment readout current as raw experiment rows stream in.

    The readout is arithmetic on additive per-arm statistics, and each micro-batch only adds its
    change to them (a borrower's newer row replaces the older one, so counts can fall).  They are
    stored per micro-batch in ``readout_stats``, and the view ``streamed_readout`` follows them; it
    equals the batch readout over all rows received.
    """
    path, stats = f"{root}/latest_rows", f"{root}/readout_stats"

    def fold(batch: DataFrame, batch_id: int) -> None:
        add_latest_rows(path, batch, batch_id)
        rows = appended_rows(spark, path, numbered(RAW_EVENT_SCHEMA)).where(F.col("batch_id") <= batch_id)
        before = one_per_batch(spark, stats, STATS_SCHEMA, batch_id).orderBy(F.desc("batch_id")).limit(1).select(*STATS_SCHEMA.names)
        total = before.unionByName(statistics_change(rows, batch_id)).agg(*(F.sum(f.name).cast(f.dataType).alias(f.name) for f in STATS_SCHEMA.fields))
        append_rows(total.withColumn("batch_id", F.lit(batch_id).cast("long")), stats)
        publish_view(running_readout(spark, stats), READOUT_VIEW)

    query = run_stream(file_stream(spark, landing, RAW_EVENT_SCHEMA, files_per_batch), fold, f"{root}/_checkpoint", until_caught_up)
    return running_readout(spark, stats) if until_caught_up else query


# Servicing events -------------------------------------------------------------------------


def latest_by_ingest(rows: DataFrame) -> DataFrame:
    """One row per event id: the one with the latest ingest time (equal ones are copies)."""
    w = Window.partitionBy("event_id").orderBy(F.col("ingest_time").desc())
    return rows.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def add_latest_events(path: str, batch: DataFrame) -> None:
    """Add a batch's latest version per event id to the table at ``path``."""
    append_rows(latest_by_ingest(batch.select(*SERVICING_EVENT_SCHEMA.names)), path)


def latest_events(spark: SparkSession, path: str) -> DataFrame:
    """The latest version per event id over all batches."""
    return latest_by_ingest(appended_rows(spark, path, SERVICING_EVENT_SCHEMA))


def stream_upsert_servicing_events(spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, files_per_batch: int = 1) -> DataFrame | StreamingQuery:
    """Land servicing events into a table keyed by event id, exactly once.

    A row replaces the stored row of its event id only if it arrived later;
    redelivered copies and older restatements change nothing.  No row is
    dropped for lateness.
    """
    path = f"{root}/events"

    def fold(batch: DataFrame, batch_id: int) -> None:
        add_latest_events(path, batch)
        publish_view(latest_events(spark, path), EVENTS_VIEW)

    query = run_stream(file_stream(spark, landing, SERVICING_EVENT_SCHEMA, files_per_batch), fold, f"{root}/_checkpoint", until_caught_up)
    return latest_events(spark, path) if until_caught_up else query


CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampNTZType()), T.StructField("late_rows", T.LongType())])


def move_clock(path: str, batch: DataFrame, batch_id: int, counted: Column) -> tuple[datetime | None, datetime | None]:
    """The stream's clock, the latest ingest time seen, before and after a micro-batch.

    The table at ``path`` gets the latest ingest time of each micro-batch and how many of its rows
    are too late to be ``counted``.
    """
    spark = batch.sparkSession
    side = batch.agg(F.max("ingest_time").alias("clock"), F.count_if(~counted).alias("late_rows"))
    append_rows(side.withColumn("batch_id", F.lit(batch_id).cast("long")), path)
    seen = one_per_batch(spark, path, CLOCK_SCHEMA, batch_id + 1)
    return tuple(seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max("clock")).first())


def on_time(max_lateness_days: int = 7) -> Column:
    """Whether a row's ingest time is at most ``max_lateness_days`` after its event time."""
    return lateness_micros() <= F.lit(int(max_lateness_days) * 86_400 * 1_000_000)


def stream_outcome_flags(
    spark: SparkSession, landing: str, root: str, max_lateness_days: int = 7, until_caught_up: bool = True, files_per_batch: int = 1
) -> DataFrame | StreamingQuery:
    """Per-loan outcome flags from the servicing stream, ignoring rows that arrive too late.

    How many rows were too late is kept in ``late_rows``, per micro-batch.  Once the stream's clock
    passes the end of the observation window plus the allowed lateness, no later row can change a
    flag, and the flags are written to ``final_flags``.  The result is the flags of everything read
    so far.
    """
    events, late, final = (f"{root}/{name}" for name in ("events", "late_rows", "final_flags"))
    closes = datetime.fromisoformat(WINDOW_END) + timedelta(days=int(max_lateness_days))

    def flags() -> DataFrame:
        return outcome_flags(normalise_event_type(latest_events(spark, events)))

    def fold(batch: DataFrame, batch_id: int) -> None:
        before, now = move_clock(late, batch, batch_id, on_time(max_lateness_days))
        add_latest_events(events, batch.where(on_time(max_lateness_days)))
        if now and now >= closes and not (before and before >= closes):
            append_rows(flags(), final)

    query = run_stream(file_stream(spark, landing, SERVICING_EVENT_SCHEMA, files_per_batch), fold, f"{root}/_checkpoint", until_caught_up)
    return flags() if until_caught_up else query


def daily_totals(payments: DataFrame) -> DataFrame:
    """Payments, amount and distinct paying loans per UTC calendar day of event time."""
    return payments.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount_total"),
        F.countDistinct("loan_id").alias("loans"),
    )


def closed_between(deadline: Column, before: datetime | None, now: datetime | None) -> Column:
    """Whether the clock passed a deadline when it moved from ``before`` to ``now``."""
    moment = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    passed = deadline <= moment(now) if now else F.lit(False)
    return passed & (deadline > moment(before)) if before else passed


def stream_daily_payment_totals(spark: SparkSession, landing: str, root: str, until_caught_up: bool = True, files_per_batch: int = 1) -> DataFrame | StreamingQuery:
    """Daily payment counts, amounts and paying loans from the servicing stream.

    Payments count only if they arrive before their day's end plus 3 days, and
    only their latest counted version counts.  A day is closed once the
    stream's clock passes that limit: no later row can change it, so each
    micro-batch adds the days it closes to ``closed_days``.  The result is the
    day table of everything read so far.
    """
    payments, clock, closed = (f"{root}/{name}" for name in ("payments", "clock", "closed_days"))
    deadline = lambda day: day.cast("timestamp_ntz") + F.make_interval(days=F.lit(4))
    in_time = F.col("ingest_time") < deadline(F.to_date("event_time"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        before, now = move_clock(clock, batch, batch_id, in_time)
        add_latest_events(payments, normalise_event_type(batch).where(in_time & (F.col("event_type") == "payment")))
        days = daily_totals(latest_events(spark, payments)).where(closed_between(deadline(F.col("day")), before, now))
        append_rows(days.withColumn("batch_id", F.lit(batch_id).cast("long")), closed)

    query = run_stream(file_stream(spark, landing, SERVICING_EVENT_SCHEMA, files_per_batch), fold, f"{root}/_checkpoint", until_caught_up)
    return daily_totals(latest_events(spark, payments)) if until_caught_up else query


def stream_contact_responses(
    spark: SparkSession, landing: str, root: str, response_days: int = 14, max_lateness_days: int = 7, until_caught_up: bool = True, files_per_batch: int = 1
) -> DataFrame | StreamingQuery:
    """Each contact with the payment that followed it within ``response_days``, from the servicing stream.

    Once the stream's clock passes a contact's response period plus the allowed lateness, no later
    row can change its answer, and the micro-batch adds it to ``responses``.  The result is every
    contact of everything read so far.
    """
    events, clock, closed = (f"{root}/{name}" for name in ("events", "clock", "responses"))
    deadline = F.col("contacted_at") + F.make_dt_interval(F.lit(response_days + max_lateness_days))

    def answers() -> DataFrame:
        return contact_responses(normalise_event_type(latest_events(spark, events)), response_days)

    def fold(batch: DataFrame, batch_id: int) -> None:
        before, now = move_clock(clock, batch, batch_id, on_time(max_lateness_days))
        add_latest_events(events, batch.where(on_time(max_lateness_days)))
        append_rows(answers().where(closed_between(deadline, before, now)).withColumn("batch_id", F.lit(batch_id).cast("long")), closed)

    query = run_stream(file_stream(spark, landing, SERVICING_EVENT_SCHEMA, files_per_batch), fold, f"{root}/_checkpoint", until_caught_up)
    return answers() if until_caught_up else query
