"""What follows outreach: payments over time, episodes, repairs, ranges of days, matches and adjusted lifts."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import base, duck_result, raw_rows
from trialworks.operators.matching import with_nearest
from trialworks.operators.models import cross_fitted_effects
from trialworks.operators.repair import label_repairs, with_repaired_labels
from trialworks.operators.servicing import delinquency_episodes, first_responses, latest_versions
from trialworks.operators.summaries import daily_summaries, readout_for_ranges
from trialworks.operators.survival import survival_by_group, whole_days
from trialworks.plans import analysis, corrections, experiment, loans, quality

EVENTS = "event_id long, loan_id string, event_type string, event_time timestamp_ntz, ingest_time timestamp_ntz, amount double, days_past_due int"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2019-{text}")


def _expected_survival(units, days):
    """The product-limit estimate and the log-rank test, step by step."""
    rows, gap, variance, shares = {}, 0.0, 0.0, {"control": 1.0, "treatment": 1.0}
    for day in range(days + 1):
        risk = {g: sum(u[0] == g and u[1] >= day for u in units) for g in shares}
        paid = {g: sum(u == (g, day, True) for u in units) for g in shares}
        n, d = sum(risk.values()), sum(paid.values())
        for g in shares:
            shares[g] *= 1 - paid[g] / risk[g] if risk[g] else 1
            rows[g, day] = (risk[g], paid[g], sum(u == (g, day, False) for u in units), shares[g])
        if n:
            gap += paid["control"] - d * risk["control"] / n
        if n > 1:
            variance += risk["control"] * risk["treatment"] * d * (n - d) / (n * n * (n - 1))
    return rows, math.erfc(math.sqrt(gap * gap / variance / 2)) if variance else None


def test_survival_by_hand(spark):
    draw = np.random.default_rng(4)
    units = [(g, int(d), bool(e)) for g, d, e in zip(draw.choice(["control", "treatment"], 80), draw.integers(0, 12, 80), draw.random(80) < 0.6)]
    units += [("treatment", int(d), True) for d in draw.integers(0, 5, 15)]
    for sample in (units, units[:1], []):
        rows, p = _expected_survival(sample, 14)
        found = survival_by_group(spark.createDataFrame(sample, "experiment_group string, day int, ended boolean"), 14).collect()
        assert len(found) == 30
        for r in found:
            assert (r.at_risk, r.payments, r.censored) == rows[r.experiment_group, r.day][:3]
            assert r.unpaid_share == pytest.approx(rows[r.experiment_group, r.day][3])
            assert r.log_rank_p is None if p is None else r.log_rank_p == pytest.approx(p, abs=1e-6)


def test_first_payment_after_the_first_contact(spark):
    """Made-up events: a payment at the instant of the contact counts, earlier, empty and late ones don't."""
    rows = [
        (1, "a", "contact", at("01-05T10:00"), None), (2, "a", "payment", at("01-04T10:00"), 5.0), (3, "a", "payment", at("01-07T09:59"), 5.0),
        (4, "b", "contact", at("01-05T10:00"), None), (5, "b", "payment", at("01-05T10:00"), 5.0),
        (6, "c", "contact", at("03-31T10:00"), None), (7, "c", "payment", at("04-01T00:00"), 5.0), (8, "c", "payment", at("03-31T11:00"), 0.0),
        (9, "d", "payment", at("02-01T00:00"), 5.0), (10, "e", "contact", dt.datetime(2018, 12, 31), None),
    ]
    events = spark.createDataFrame([(i, loan, kind, t, t, amount, None) for i, loan, kind, t, amount in rows], EVENTS)
    found = first_responses(events).withColumn("days", whole_days("contacted_at", "paid_at")).collect()
    assert {r.loan_id: r.days for r in found} == {"a": 1, "b": 0, "c": None}


def test_time_to_first_payment_adds_up(spark, tables):
    rows = loans.time_to_first_payment_by_arm(spark, f"{tables}/sf0.01").collect()
    assert len(rows) == 182 and len({r.log_rank_p for r in rows}) == 1
    for arm in ("control", "treatment"):
        of_arm = [r for r in rows if r.experiment_group == arm]
        assert sum(r.payments + r.censored for r in of_arm) == next(r.at_risk for r in of_arm if r.day == 0) > 0


def test_episodes_reach_across_days(spark):
    """Made-up updates around midnight, one of them delivered twice and restated."""
    updates = [(1, "a", "01-01T23:00", 0), (2, "a", "01-01T23:30", 5), (3, "a", "01-02T00:10", 61), (4, "a", "01-02T09:00", 0), (5, "a", "01-05T09:00", 3), (6, "b", "01-01T01:00", 0)]
    rows = [(i, loan, " DPD_update", at(t), at(t), None, d) for i, loan, t, d in updates]
    rows += [rows[2], (5, "a", "dpd_update", at("01-05T09:00"), at("01-06T09:00"), None, 4)]
    found = delinquency_episodes(latest_versions(spark.createDataFrame(rows, EVENTS))).orderBy("episode").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, at("01-01T23:30"), at("01-02T00:10"), 2, 61, True, at("01-02T09:00")),
        ("a", 2, at("01-05T09:00"), at("01-05T09:00"), 1, 4, False, None),
    ]


def test_label_repairs(spark):
    """Made-up labels: typing errors are repaired, other words stay open."""
    labels = ["ctrl", "treat", "controI", "treatment\t", "tréatment", "test", "holdout", "", None, " Control ", "ctrl"]
    raw = raw_rows(spark, [base(borrower_id=str(i), experiment_group=label) for i, label in enumerate(labels)])
    raw = raw.union(raw_rows(spark, [base(borrower_id="x", experiment_group="treat", loan_balance=None)]))
    found = {r.raw_label: tuple(r)[1:] for r in label_repairs(raw).collect()}
    assert found.pop("ctrl") == (2, "control", 3, 2)
    assert found.pop("treat") == (2, "treatment", 4, 1)
    assert found.pop(None) == (1, None, None, 0)
    assert {k: v[1] for k, v in found.items()} == {"controI": "control", "treatment\t": "treatment", "tréatment": "treatment", "test": None, "holdout": None, "": None}
    repaired = [r.experiment_group for r in with_repaired_labels(raw).orderBy(F.col("borrower_id").try_cast("int").asc_nulls_last()).collect()]
    assert repaired == ["control", "treatment", "control", "treatment", "treatment", "test", "holdout", "", None, " Control ", "control", "treatment"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_under_repairs(spark, tables, folder):
    path = f"{tables}/{folder}"
    rows = {r.scenario: tuple(r)[1:] for r in corrections.verdict_under_data_repairs(spark, path).collect()}
    assert rows["as_loaded"] == tuple(experiment.build_ab_test_results(spark, path).first())
    gained = sum(rows["labels_repaired"][:2]) - sum(rows["as_loaded"][:2])
    assert gained == sum(r.borrowers_regained for r in quality.arm_label_repair_suggestions(spark, path).collect()) > 0


def test_ranges_of_days_from_summaries(spark, tables):
    """Estimates against exact values, also when samples are smaller than the number of borrowers."""
    path = f"{tables}/sf0.01"
    enriched, contacts = experiment.enriched_events(spark, path).cache(), spark.read.parquet(f"{path}/outreach_contacts.parquet")
    ranges = [(dt.date(2019, 1, 10), dt.date(2019, 2, 20)), (dt.date(2019, 1, 1), dt.date(2019, 3, 31)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    sent = contacts.distinct().join(enriched, "borrower_id").select("borrower_id", "experiment_group", F.to_date("sent_at").alias("day"), "payment_made_flag", "effective_recovery").toPandas()
    for sample in (4096, 300):
        rows = readout_for_ranges(daily_summaries(enriched, contacts, sample), ranges, sample).collect()
        assert len(rows) == 6
        for r in rows:
            part = sent[(sent.experiment_group == r.experiment_group) & (sent.day >= r.range_start) & (sent.day <= r.range_end)]
            people = part.drop_duplicates("borrower_id")
            assert r.contacts == len(part)
            if not len(part):
                assert (r.borrowers, r.payers, r.payment_rate, r.p90_recovery) == (0, 0, None, None)
                continue
            assert r.borrowers == pytest.approx(len(people), rel=0.03)
            assert r.payers == pytest.approx((people.payment_made_flag == 1).sum(), rel=0.03)
            low, high = (people.effective_recovery < r.p90_recovery).mean(), (people.effective_recovery <= r.p90_recovery).mean()
            assert low - 0.06 <= 0.9 <= high + 0.06


@pytest.mark.parametrize("pieces", [1, 7])
def test_nearest_unit_equals_a_full_comparison(spark, pieces):
    draw = np.random.default_rng(pieces)
    units = [(str(i), str(draw.integers(3)), float(draw.integers(60)), bool(draw.random() < 0.2)) for i in range(400)] + [("lone", "9", 1.0, False)]
    table = spark.createDataFrame(units, "id string, arm string, score double, reached boolean")
    spark.conf.set("spark.sql.shuffle.partitions", str(pieces))
    try:
        rows = with_nearest(table, "arm", "score", "id", F.col("reached"), F.struct("score", "id")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(rows) == len(units)
    scores = defaultdict(list)
    for _, arm, score, reached in units:
        if reached:
            scores[arm].append(score)
    for r in rows:
        gap = min((abs(s - r.score) for s in scores[r.arm]), default=None)
        assert (r.nearest and abs(r.nearest.score - r.score)) == gap


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_of_unreached_borrowers(spark, tables, folder):
    rows = {r.borrower_id: r for r in analysis.matched_reach_comparison(spark, f"{tables}/{folder}").collect()}
    assert len(rows) == experiment.enriched_events(spark, f"{tables}/{folder}").count()
    limit = 0.2 * np.std([r.reach_score for r in rows.values()], ddof=1)
    for r in rows.values():
        near = [abs(o.reach_score - r.reach_score) for o in rows.values() if o.reached and o.experiment_group == r.experiment_group] if not r.reached else []
        if near and min(near) <= limit:
            assert abs(rows[r.match_id].reach_score - r.reach_score) == min(near) and rows[r.match_id].reached
        else:
            assert r.match_id is None


def test_adjusted_lift(spark, tables):
    enriched = experiment.enriched_events(spark, f"{tables}/sf0.01").cache()
    before = {r.borrower_id: r for r in cross_fitted_effects(enriched).collect()}
    plain = duck_result(f"{tables}/sf0.01", "SELECT avg(payment_made_flag) FILTER (experiment_group = 'treatment') - avg(payment_made_flag) FILTER (experiment_group = 'control') FROM enriched", spark).iloc[0, 0]
    assert np.mean([r.contribution for r in before.values()]) == pytest.approx(plain, abs=0.02)

    one = next(r for r in before.values() if r.fold == 3)
    flipped = F.when(F.col("borrower_id") == one.borrower_id, 1 - F.col("payment_made_flag")).otherwise(F.col("payment_made_flag"))
    after = {r.borrower_id: r for r in cross_fitted_effects(enriched.withColumn("payment_made_flag", flipped)).collect()}
    changed = {r.fold for r in before.values() if abs(r.p_control - after[r.borrower_id].p_control) + abs(r.p_treatment - after[r.borrower_id].p_treatment) > 1e-9}
    assert changed == {1, 2, 4, 5}

    assert cross_fitted_effects(enriched.where("experiment_group = 'control'")).count() == 0
    few = cross_fitted_effects(enriched.limit(3)).collect()
    assert all(0 <= r.p_control <= 1 for r in few)
