"""Servicing-event operators: restatement handling, outcomes, roll rates, cures, lateness.

Events may be redelivered (exact copies) or restated (same ``event_id`` with a
later ``ingest_time``); only the latest version of an event counts.  The
latest version is a top-1 per event id, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.schemas import SEVERE_DPD, WINDOW_END, WINDOW_START


def ts(text: str) -> Column:
    """A timestamp literal without time zone (event times carry none)."""
    return F.lit(text).cast("timestamp_ntz")


def normalise_event_type(df: DataFrame, column: str = "event_type") -> DataFrame:
    """Event types compared after trimming spaces and lower-casing."""
    return df.withColumn(column, F.trim(F.lower(F.col(column)), F.lit(" ")))


def latest_versions(events: DataFrame) -> DataFrame:
    """One row per event id: the version with the latest ingest time, type normalised.

    Rows equal in (event_id, ingest_time) are identical copies, so the choice
    among them does not matter.
    """
    w = Window.partitionBy("event_id").orderBy(F.col("ingest_time").desc())
    top = events.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")
    return normalise_event_type(top)


def in_window(column: str = "event_time", start: str = WINDOW_START, end: str = WINDOW_END) -> Column:
    """True for event times inside the observation window [start, end)."""
    return (F.col(column) >= ts(start)) & (F.col(column) < ts(end))


def outcome_flags(latest: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END, severe_dpd: int = SEVERE_DPD) -> DataFrame:
    """Per loan with any event: paid in the window, rolled to severe, amount paid, contacts."""
    win = in_window("event_time", start, end)
    etype = F.col("event_type")
    payment = win & (etype == "payment")
    return latest.groupBy("loan_id").agg(
        F.max(F.when(payment & (F.col("amount") > 0), F.lit(1)).otherwise(F.lit(0))).cast("int").alias("payment_made_flag"),
        F.max(
            F.when(win & (etype == "dpd_update") & (F.col("days_past_due") >= severe_dpd), F.lit(1)).otherwise(F.lit(0))
        )
        .cast("int")
        .alias("rolled_to_severe"),
        F.coalesce(F.sum(F.when(payment, F.col("amount"))), F.lit(0.0)).alias("total_paid"),
        F.count_if(win & (etype == "contact")).alias("contacts"),
    )


# Days-past-due buckets of the roll-rate matrix (lower bound, label).
DPD_BUCKETS = ((90, "90+"), (60, "60-89"), (30, "30-59"))
DPD_BUCKET_DEFAULT = "0-29"


def dpd_bucket(dpd: Column) -> Column:
    """Days-past-due bucket label: '0-29', '30-59', '60-89' or '90+'."""
    expr = None
    for lo, label in DPD_BUCKETS:
        expr = F.when(dpd >= lo, F.lit(label)) if expr is None else expr.when(dpd >= lo, F.lit(label))
    return expr.otherwise(F.lit(DPD_BUCKET_DEFAULT))


def roll_rate_matrix(latest: DataFrame) -> DataFrame:
    """Transitions between days-past-due buckets of consecutive updates of a loan.

    Updates are ordered by (event_time, event_id).  To keep one loan with a
    huge history from landing in one task, consecutive pairs are found inside
    (loan, day) pieces, and the pairs that cross from one day to a later day
    are stitched from a small table holding each piece's first and last update.
    """
    updates = latest.where((F.col("event_type") == "dpd_update") & F.col("days_past_due").isNotNull()).select(
        "loan_id",
        F.to_date("event_time").alias("_day"),
        "event_time",
        "event_id",
        dpd_bucket(F.col("days_past_due")).alias("_bucket"),
    )
    piece = Window.partitionBy("loan_id", "_day").orderBy("event_time", "event_id")
    inside = (
        updates.withColumn("_next", F.lead("_bucket").over(piece))
        .where(F.col("_next").isNotNull())
        .select(F.col("_bucket").alias("from_bucket"), F.col("_next").alias("to_bucket"))
    )
    ends = updates.groupBy("loan_id", "_day").agg(
        F.min_by("_bucket", F.struct("event_time", "event_id")).alias("_first"),
        F.max_by("_bucket", F.struct("event_time", "event_id")).alias("_last"),
    )
    days = Window.partitionBy("loan_id").orderBy("_day")
    across = (
        ends.withColumn("_next_first", F.lead("_first").over(days))
        .where(F.col("_next_first").isNotNull())
        .select(F.col("_last").alias("from_bucket"), F.col("_next_first").alias("to_bucket"))
    )
    counts = inside.unionByName(across).groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = Window.partitionBy("from_bucket")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(leaving))


def delinquency_episodes(latest: DataFrame, severe_dpd: int = SEVERE_DPD) -> DataFrame:
    """Unbroken runs of a loan's updates with days past due, with their start, peak and cure.

    Updates are ordered by (event_time, event_id).  As in ``roll_rate_matrix``, each loan's day is
    worked through on its own, and one row per loan and day carries over whether the loan was
    behind before and how many episodes it had, so a loan with a huge history is spread out.
    ``cured_at`` is the time of the update that ended the run.
    """
    updates = latest.where((F.col("event_type") == "dpd_update") & F.col("days_past_due").isNotNull())
    updates = updates.select("loan_id", F.to_date("event_time").alias("_day"), "event_time", "event_id", "days_past_due", (F.col("days_past_due") > 0).alias("_behind"))
    day = Window.partitionBy("loan_id", "_day").orderBy("event_time", "event_id")
    updates = updates.withColumn("_before", F.lag("_behind").over(day))

    order = F.struct("event_time", "event_id")
    days = updates.groupBy("loan_id", "_day").agg(
        F.min_by("_behind", order).alias("_opens"),
        F.max_by("_behind", order).alias("_closes"),
        F.count_if(F.col("_behind") & ~F.col("_before")).alias("_starts"),
    )
    by_day = Window.partitionBy("loan_id").orderBy("_day")
    days = days.withColumn("_carried", F.coalesce(F.lag("_closes").over(by_day), F.lit(False)))
    started = F.col("_starts") + (F.col("_opens") & ~F.col("_carried")).cast("int")
    days = days.withColumn("_earlier", F.sum(started).over(by_day) - started).select("loan_id", "_day", "_carried", "_earlier")

    rows = updates.join(days, ["loan_id", "_day"]).withColumn("_before", F.coalesce("_before", "_carried"))
    rows = rows.withColumn("episode", F.col("_earlier") + F.count_if(F.col("_behind") & ~F.col("_before")).over(day))
    during = lambda c: F.when(F.col("_behind"), F.col(c))
    episodes = rows.where(F.col("_behind") | F.col("_before")).groupBy("loan_id", "episode").agg(
        F.min(during("event_time")).alias("started_at"),
        F.max(during("event_time")).alias("last_seen_at"),
        F.count_if("_behind").alias("updates"),
        F.max("days_past_due").alias("peak_days_past_due"),
        F.max(F.when(~F.col("_behind"), F.col("event_time"))).alias("cured_at"),
    )
    severe = (F.col("peak_days_past_due") >= severe_dpd).alias("reached_severe")
    return episodes.select("loan_id", F.col("episode").cast("int"), "started_at", "last_seen_at", "updates", "peak_days_past_due", severe, "cured_at")


def first_responses(latest: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Per loan with a contact in the window: its first contact and its first payment at or after that.

    ``paid_at`` is NULL if no payment with a positive amount came before the window closed.
    """
    events = latest.where(in_window("event_time", start, end))
    contacted = events.where(F.col("event_type") == "contact").groupBy("loan_id").agg(F.min("event_time").alias("contacted_at"))
    payments = events.where((F.col("event_type") == "payment") & (F.col("amount") > 0)).select("loan_id", "event_time")
    in_time = F.when(F.col("event_time") >= F.col("contacted_at"), F.col("event_time"))
    return contacted.join(payments, "loan_id", "left").groupBy("loan_id").agg(F.first("contacted_at").alias("contacted_at"), F.min(in_time).alias("paid_at"))


def first_payments(latest: DataFrame, start: str = WINDOW_START) -> DataFrame:
    """Each loan's earliest payment with a positive amount at or after ``start``."""
    return (
        latest.where((F.col("event_type") == "payment") & (F.col("amount") > 0) & (F.col("event_time") >= ts(start)))
        .groupBy("loan_id")
        .agg(F.min("event_time").alias("first_payment"))
    )


def cure_curve(loans: DataFrame, firsts: DataFrame, weeks: int = 13, start: str = WINDOW_START) -> DataFrame:
    """Weekly cumulative share of loans cured (first payment before start + 7 x week days).

    ``loans`` holds (loan_id, loan_status), one row per loan.  One aggregation
    counts, per status, the loans cured by each week; no window or self-join.
    """
    joined = loans.join(firsts, "loan_id", "left")
    origin = ts(start)
    cured_by = [
        F.count_if(F.col("first_payment") < origin + F.make_interval(days=F.lit(7 * w))).alias(f"_w{w}")
        for w in range(1, weeks + 1)
    ]
    per_status = joined.groupBy("loan_status").agg(F.count(F.lit(1)).alias("loans"), *cured_by)
    rows = F.array(*[F.struct(F.lit(w).alias("week"), F.col(f"_w{w}").alias("cured")) for w in range(1, weeks + 1)])
    return per_status.select("loan_status", "loans", F.inline(rows)).select(
        "loan_status",
        "week",
        "loans",
        "cured",
        (F.col("cured") / F.col("loans")).alias("cure_share"),
    )


def contact_exposure(latest: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Per loan: window contacts and window SMS contacts."""
    contact = (F.col("event_type") == "contact") & in_window("event_time", start, end)
    return latest.where(contact).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("channel") == "sms").alias("sms_contacts"),
    )


def delivery_by_arm(cohort: DataFrame, exposure: DataFrame, arm: str = "experiment_group") -> DataFrame:
    """Contact coverage and intensity per arm: units, contacted, SMS-reached, contacts per unit."""
    joined = cohort.select("loan_id", arm).join(exposure, "loan_id", "left")
    return joined.groupBy(arm).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("contacts") > 0).alias("contacted_units"),
        F.count_if(F.col("sms_contacts") > 0).alias("sms_units"),
        (F.coalesce(F.sum("contacts"), F.lit(0)) / F.count(F.lit(1))).alias("contacts_per_unit"),
    )


def clean_text(column: str) -> Column:
    """Lower-cased, with spaces trimmed at both ends."""
    return F.trim(F.lower(F.col(column)), F.lit(" "))


def loan_history(latest: DataFrame, until: str = WINDOW_END) -> DataFrame:
    """Per loan, from its events before ``until``: days past due, last payment, contacts, and whether it paid in the window."""
    newest = F.struct("event_time", "event_id")
    payment = (F.col("event_type") == "payment") & (F.col("amount") > 0)
    contact = F.col("event_type") == "contact"
    overdue = (F.col("event_type") == "dpd_update") & F.col("days_past_due").isNotNull()
    return latest.where(F.col("event_time") < ts(until)).groupBy("loan_id").agg(
        F.max_by("days_past_due", F.when(overdue, newest)).alias("days_past_due"),
        F.max(F.when(payment, F.col("event_time"))).alias("last_payment_at"),
        F.count_if(contact).alias("contacts"),
        F.max(F.when(contact, F.col("event_time"))).alias("last_contact_at"),
        F.max_by(clean_text("channel"), F.when(contact, newest)).alias("last_channel"),
        (F.count_if(payment & in_window()) > 0).alias("paid_in_window"),
    )


def payment_attribution(latest: DataFrame) -> DataFrame:
    """Payments credited to the channel of the loan's last contact before them (NULL: none).

    As in the roll rates, one loan's long history is split: the last contact is looked for
    within the payment's day first, and otherwise taken from the loan's earlier days, of
    which only the last contact of each is kept.
    """
    contact = (F.col("event_type") == "contact") & F.col("channel").isNotNull()
    payment = (F.col("event_type") == "payment") & (F.col("amount") > 0)
    events = latest.where(contact | payment).select(
        "loan_id",
        F.to_date("event_time").alias("_day"),
        "event_time",
        "event_id",
        "amount",
        F.when(contact, F.struct(F.col("event_time").alias("at"), clean_text("channel").alias("channel"))).alias("_contact"),
    )
    is_contact = F.col("_contact").isNotNull()
    # At the same instant payments sort first, so that only earlier contacts count.
    day = Window.partitionBy("loan_id", "_day").orderBy("event_time", is_contact, "event_id")
    payments = events.withColumn("_same_day", F.last("_contact", ignorenulls=True).over(day)).where(~is_contact)
    last_of_day = events.groupBy("loan_id", "_day").agg(F.max_by("_contact", F.when(is_contact, F.struct("event_time", "event_id"))).alias("_last"))
    days_before = Window.partitionBy("loan_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last_of_day.select("loan_id", "_day", F.last("_last", ignorenulls=True).over(days_before).alias("_earlier"))
    credited = payments.join(earlier, ["loan_id", "_day"], "left").withColumn("_contact", F.coalesce("_same_day", "_earlier"))
    waited = F.timestamp_diff("MICROSECOND", F.col("_contact.at"), F.col("event_time"))
    return credited.groupBy(F.col("_contact.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("loan_id").alias("loans"),
        F.sum("amount").alias("amount_total"),
        (F.avg(waited) / F.lit(86_400e6)).alias("avg_days"),
    )


def contact_responses(latest: DataFrame, days: int = 14) -> DataFrame:
    """Every contact with the loan's earliest payment after it, if one came within ``days``.

    Found as in ``payment_attribution``, backwards in time: the next payment is looked for within
    the contact's day first, and otherwise taken from the loan's later days.
    """
    contact = F.col("event_type") == "contact"
    payment = (F.col("event_type") == "payment") & (F.col("amount") > 0)
    paid = F.when(payment, F.struct(F.col("event_time").alias("at"), F.col("event_id").alias("id"), "amount"))
    events = latest.where(contact | payment).select("event_id", "loan_id", clean_text("channel").alias("channel"), "event_time", F.to_date("event_time").alias("_day"), contact.alias("_contact"), paid.alias("_paid"))
    # At the same instant contacts sort first, so that only later payments count.
    day = Window.partitionBy("loan_id", "_day").orderBy(F.desc("event_time"), F.desc("_contact"), F.desc("event_id"))
    contacts = events.withColumn("_same_day", F.last("_paid", ignorenulls=True).over(day)).where("_contact")
    first_of_day = events.groupBy("loan_id", "_day").agg(F.min("_paid").alias("_first"))
    days_after = Window.partitionBy("loan_id").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    later = first_of_day.select("loan_id", "_day", F.last("_first", ignorenulls=True).over(days_after).alias("_later"))
    rows = contacts.join(later, ["loan_id", "_day"], "left").withColumn("_next", F.coalesce("_same_day", "_later"))
    answer = F.when(F.col("_next.at") <= F.col("event_time") + F.make_dt_interval(F.lit(days)), F.col("_next"))
    rows = rows.withColumn("_answer", answer)
    return rows.select(
        F.col("event_id").alias("contact_event_id"), "loan_id", "channel", F.col("event_time").alias("contacted_at"), F.col("_answer.at").alias("paid_at"), F.col("_answer.amount").alias("paid_amount")
    )


# Arrival-lateness bands: (label, lower bound in seconds, upper bound in seconds), upper excluded.
LATENESS_BANDS = (
    ("negative", None, 0),
    ("0-1h", 0, 3600),
    ("1h-1d", 3600, 86400),
    ("1d-3d", 86400, 3 * 86400),
    ("3d-7d", 3 * 86400, 7 * 86400),
    ("7d-30d", 7 * 86400, 30 * 86400),
    ("30d+", 30 * 86400, None),
)


def lateness_micros(event_time: str = "event_time", ingest_time: str = "ingest_time") -> Column:
    """Arrival lateness (ingest minus event time) in microseconds, time-zone free."""
    return F.timestamp_diff("MICROSECOND", F.col(event_time), F.col(ingest_time))


def lateness_audit(events: DataFrame) -> DataFrame:
    """How late events arrive: rows, share and the largest lateness per band."""
    late_us = lateness_micros()
    band = None
    for label, lo, hi in LATENESS_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (late_us >= lo * 1_000_000)
        if hi is not None:
            cond = cond & (late_us < hi * 1_000_000)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    per_band = events.select(band.alias("band"), late_us.alias("_us")).groupBy("band").agg(
        F.count(F.lit(1)).alias("events"), F.max("_us").alias("_max_us")
    )
    total = Window.partitionBy(F.lit(1))
    return per_band.select(
        "band",
        "events",
        (F.col("events") / F.sum("events").over(total)).alias("share"),
        F.floor(F.col("_max_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"),
    )
