"""Outreach readouts, borrower histories, lift consistency and whole runs, from their definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from trialworks.functions.columns import chi_square_p
from trialworks.operators.clean import dedupe_events
from trialworks.operators.data_tests import run_data_tests
from trialworks.operators.inference import lift_consistency
from trialworks.operators.outreach import lift_by_channel
from trialworks.operators.servicing import payment_attribution
from trialworks.plans import experiment, reporting


def test_chi_square_tail(spark):
    # Upper 5 % points of the distribution from printed tables.
    points = [(1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729), (7, 14.067140), (10, 18.307038)]
    found = spark.createDataFrame(points, "df int, x double").select(chi_square_p("x", "df").alias("p")).collect()
    assert all(abs(r.p - 0.05) < 1e-6 for r in found)


def outcomes(spark, cells):
    """One row per borrower from (tier, arm, payers, others)."""
    rows = [(t, a, int(i < paid)) for t, a, paid, others in cells for i in range(paid + others)]
    return spark.createDataFrame(
        [(*r, 0, 0.0) for r in rows], "fico_tier string, experiment_group string, payment_made_flag int, rolled_to_severe int, effective_recovery double"
    )


def test_lift_consistency_by_hand(spark):
    cells = [("a", "control", 40, 60), ("a", "treatment", 50, 50), ("b", "control", 20, 180), ("b", "treatment", 70, 130), ("c", "control", 5, 5), ("d", "control", 3, 0), ("d", "treatment", 2, 0)]
    row = lift_consistency(outcomes(spark, cells)).first()
    lifts, variances = (0.1, 0.25), (0.24 / 100 + 0.25 / 100, 0.09 / 200 + 0.2275 / 200)
    combined = sum(d / v for d, v in zip(lifts, variances)) / sum(1 / v for v in variances)
    q = sum((d - combined) ** 2 / v for d, v in zip(lifts, variances))
    assert row.tiers == 2 and row.min_lift == pytest.approx(0.1) and row.max_lift == pytest.approx(0.25)
    assert (row.combined_lift, row.q_statistic) == pytest.approx((combined, q))
    assert row.p_value == pytest.approx(math.erfc(math.sqrt(q / 2)), abs=1e-6) and row.consistent == (row.p_value >= 0.05)
    one = lift_consistency(outcomes(spark, cells[:2])).first()
    assert one.combined_lift == pytest.approx(0.1) and one.p_value is None and one.consistent is None
    assert list(lift_consistency(outcomes(spark, cells[4:5])).first()) == [0] + [None] * 7


def test_channels_that_reached_nobody_keep_their_row(spark):
    enriched = outcomes(spark, [("a", "control", 1, 1)]).withColumn("borrower_id", F.lit("1"))
    contacts = spark.createDataFrame([("1", "sms", "failed")], "borrower_id string, channel string, delivery_status string")
    found = {r.channel: (r.n_ctrl, r.n_trt) for r in lift_by_channel(enriched, contacts).collect()}
    assert found == {"email": (None, None), "sms": (None, None), "call": (None, None), "none": (2, None)}


def test_payments_at_the_instant_of_a_contact_are_not_its_own(spark):
    events = [
        (1, "x", "contact", "2019-01-01 10:00:00", None, "email"),
        (2, "x", "contact", "2019-01-03 10:00:00", None, " SMS"),
        (3, "x", "payment", "2019-01-03 10:00:00", 5.0, None),
        (4, "x", "payment", "2019-01-03 22:00:00", 7.0, None),
        (5, "y", "payment", "2019-01-03 22:00:00", 9.0, None),
    ]
    table = spark.createDataFrame(events, "event_id long, loan_id string, event_type string, event_time string, amount double, channel string")
    found = payment_attribution(table.withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))).collect()
    assert {tuple(r) for r in found} == {("email", 1, 1, 5.0, 2.0), ("sms", 1, 1, 7.0, 0.5), (None, 1, 1, 9.0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_cover_every_day_once_and_end_with_the_staged_choice(spark, tables, folder):
    path = f"{tables}/{folder}"
    versions = experiment.borrower_version_history(spark, path).collect()
    by_borrower: dict[str, list] = {}
    for v in versions:
        by_borrower.setdefault(v.borrower_id, []).append(v)
    for rows in by_borrower.values():
        rows.sort(key=lambda v: v.valid_from)
        assert [v.valid_to for v in rows] == [v.valid_from for v in rows[1:]] + [None]
        assert [v.is_current for v in rows] == [False] * (len(rows) - 1) + [True]
    chosen = {r.borrower_id: tuple(r) for r in dedupe_events(experiment.raw_events(spark, path)).collect()}
    assert all(tuple(rows[-1])[:14] == chosen[b] for b, rows in by_borrower.items())
    assert len(by_borrower) == experiment.raw_events(spark, path).where("try_to_date(cohort_date, 'MMM-yyyy') is not null").agg(F.countDistinct("borrower_id")).first()[0]


def test_reports_agree_with_the_stored_readout(spark, tables):
    path = f"{tables}/odd"
    found = {(r.report, r.row_label, r.measure): r.value if r.text_value is None else r.text_value for r in reporting.publish_stored_reports(spark, path).collect()}
    readout = spark.table(f"marts.{experiment.READOUT}").first()
    assert found[1, "CONTROL", "sample_size"] == readout.n_ctrl and found[2, "all", "verdict"] == readout.verdict
    assert found[3, "all", "incremental_dollars_recovered"] == readout.total_recovery_trt - readout.total_recovery_ctrl
    for r in experiment.report_fico_segment_breakdown(spark, path).collect():
        assert found[4, f"{r.fico_tier} / {r.experiment_group}", "payment_rate"] == r.payment_rate
    assert len(found) == 8 + 7 + 2 + 3 * experiment.report_fico_segment_breakdown(spark, path).count()


def test_no_declared_tests_give_no_rows(spark):
    assert run_data_tests(spark, [], lambda table: spark.range(1)).count() == 0
