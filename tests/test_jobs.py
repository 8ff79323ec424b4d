"""Jobs whose result has no single SQL answer: estimates, models, assignments, incremental merges."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import duck_result
from trialworks.plans import analysis, incremental, loans
from trialworks.plans.experiment import enriched_events, raw_events


def test_approx_distinct_within_tolerance(spark, tables):
    for folder in ("sf0.01", "odd"):
        path = f"{tables}/{folder}"
        est = {r.state: r.approx_borrowers for r in analysis.approx_distinct_borrowers_by_state(spark, path).collect()}
        exact = raw_events(spark, path).groupBy("state").agg(F.countDistinct("borrower_id").alias("n")).collect()
        assert len(est) == len(exact)
        for r in exact:
            tol = 3 if r.n < 50 else 0.06 * r.n
            assert abs(est[r.state] - r.n) <= tol


def test_approx_quantiles_rank_error(spark, tables):
    path = f"{tables}/sf0.01"
    approx = analysis.approx_recovery_quantiles_by_arm(spark, path).collect()
    values = {
        r.experiment_group: sorted(r.v)
        for r in enriched_events(spark, path).groupBy("experiment_group").agg(F.collect_list("effective_recovery").alias("v")).collect()
    }
    assert len(approx) == 2 * 5
    for r in approx:
        vs = values[r.experiment_group]
        n = len(vs)
        assert r.value in vs
        lo = vs.index(r.value) + 1
        hi = n - vs[::-1].index(r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_exact_percentiles_satisfy_nearest_rank(spark, tables):
    path = f"{tables}/odd"
    exact = analysis.recovery_percentiles_by_arm(spark, path).collect()
    values = {
        r.experiment_group: sorted(r.v)
        for r in enriched_events(spark, path).groupBy("experiment_group").agg(F.collect_list("effective_recovery").alias("v")).collect()
    }
    for r in exact:
        vs = values[r.experiment_group]
        assert r.value == vs[math.ceil(round(r.q * len(vs), 9)) - 1]


def test_propensity_model_quality_and_repeatability(spark, tables):
    path = f"{tables}/sf0.1"
    scored = analysis.payment_propensity_model(spark, path)
    labels = enriched_events(spark, path).select("borrower_id", "payment_made_flag")
    held = scored.join(labels, "borrower_id").where("held_out AND payment_made_flag IS NOT NULL")
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        held.withColumn("label", F.col("payment_made_flag").cast("double"))
    )
    stats = held.agg(F.avg("probability").alias("p"), F.avg("payment_made_flag").alias("y"), F.count("*").alias("n")).first()
    assert auc >= 0.52
    assert abs(stats.p - stats.y) <= 0.03
    assert scored.count() == labels.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    again = analysis.payment_propensity_model(spark, path)
    assert scored.exceptAll(again).count() == 0


def test_uplift_is_difference_of_arm_models(spark, tables):
    out = analysis.uplift_model_by_borrower(spark, f"{tables}/sf0.01")
    bad = out.where(F.abs(F.col("uplift") - (F.col("p_treatment") - F.col("p_control"))) > 1e-12)
    assert bad.count() == 0
    # The treatment raises payment by about 8 points on average in these tables.
    assert 0.0 < out.agg(F.avg("uplift")).first()[0] < 0.2


def test_bootstrap_interval_brackets_observed_difference(spark, tables):
    r = analysis.bootstrap_recovery_lift_interval(spark, f"{tables}/sf0.01").first()
    assert r.replicates == 200
    assert r.ci_lower < r.diff < r.ci_upper
    welch = analysis.recovery_welch_test(spark, f"{tables}/sf0.01").first()
    assert r.diff == pytest.approx(welch.diff)
    assert r.boot_se == pytest.approx(welch.se, rel=0.3)


def test_multi_strata_assignment_is_exact(spark, tables):
    out = loans.stratified_assignment_multi_strata(spark, f"{tables}/odd")
    per = out.groupBy("fico_bucket", "addr_state").agg(
        F.count("*").alias("n"), F.count_if(F.col("experiment_group") == "control").alias("c")
    )
    assert per.where(F.col("c") != F.floor(F.col("n") / 2)).count() == 0
    assert out.select("loan_id").distinct().count() == out.count()


def test_extended_assignment_keeps_first_wave(spark, tables):
    path = f"{tables}/sf0.01"
    both = loans.extend_assignment_for_new_units(spark, path)
    per = both.groupBy("wave", "fico_bucket").agg(
        F.count("*").alias("n"), F.count_if(F.col("experiment_group") == "control").alias("c")
    )
    assert per.where(F.col("c") != F.floor(F.col("n") / 2)).count() == 0
    # Wave 1 alone, assigned without wave 2 present, gets the same arms.
    from trialworks.operators.assign import assign_stratified

    pop = loans.population_with_buckets(spark, path).withColumn("wave", loans.wave_of())
    alone = assign_stratified(pop.where("wave = 1"), "id", ["wave", "fico_bucket"], seed=42).select(
        F.col("id").alias("loan_id"), "experiment_group"
    )
    stored = both.where("wave = 1").select("loan_id", "experiment_group")
    assert alone.exceptAll(stored).count() == 0 and stored.exceptAll(alone).count() == 0


def test_cohort_units_follow_the_split(spark, tables):
    path = f"{tables}/sf0.01"
    delivery = {r.experiment_group: r for r in loans.treatment_delivery_check(spark, path).collect()}
    sizes = loans.stratum_sizes(spark, path).agg(F.sum("n_control"), F.sum("n_treatment")).first()
    assert delivery["control"].units == sizes[0] and delivery["treatment"].units == sizes[1]


def test_prepared_cohort_has_raw_schema_and_exact_split(spark, tables):
    from trialworks.functions.columns import fico_bucket
    from trialworks.schemas import RAW_EVENT_COLUMNS

    raw = loans.prepare_experiment_cohort(spark, f"{tables}/sf0.01")
    assert raw.columns == RAW_EVENT_COLUMNS
    assert raw.select("borrower_id").distinct().count() == raw.count()
    per = raw.groupBy(fico_bucket("credit_score").alias("b")).agg(
        F.count("*").alias("n"), F.count_if(F.col("experiment_group") == "control").alias("c")
    )
    assert per.where(F.col("c") != F.floor(F.col("n") / 2)).count() == 0


def test_incremental_merge_ignores_cuts_order_and_repeats(spark, tables):
    path = f"{tables}/odd"
    raw = raw_events(spark, path)
    expected = duck_result(path, "SELECT * FROM staged", spark)
    root = tempfile.mkdtemp(prefix="merge-")
    number = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    # Batches in reverse order, the middle one delivered twice.
    for version, b in enumerate([2, 1, 1, 0]):
        incremental.merge_batch(spark, root, raw.where(number == b), version)
    merged = incremental.staged_table(spark, root)
    assert merged.count() == len(expected)
    batch = incremental.merge_in_batches(spark, raw, tempfile.mkdtemp(prefix="merge-"), batches=5)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
    # A rerun over committed versions changes nothing.
    incremental.merge_batch(spark, root, raw.where(number == 0), 3)
    assert incremental.staged_table(spark, root).exceptAll(merged).count() == 0


def test_roll_rate_shares_sum_to_one(spark, tables):
    out = loans.dpd_roll_rate_matrix(spark, f"{tables}/sf0.01")
    sums = out.groupBy("from_bucket").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_cure_curve_never_falls(spark, tables):
    out = loans.cure_curve_by_status(spark, f"{tables}/sf0.01")
    w = Window.partitionBy("loan_status").orderBy("week")
    falls = out.withColumn("prev", F.lag("cured").over(w)).where(F.col("cured") < F.col("prev"))
    assert falls.count() == 0


def test_power_curve_matches_normal_computation(spark, tables):
    from statistics import NormalDist

    rows = analysis.power_curve_by_tier(spark, f"{tables}/sf0.01").where("segment = 'all'").orderBy("effect").collect()
    assert len(rows) == 15
    phi = NormalDist().cdf
    for r in rows:
        b, d, n0, n1 = r.baseline_rate, r.effect, r.n_control, r.n_treatment
        p1 = b + d
        pooled = (b * n0 + p1 * n1) / (n0 + n1)
        se0 = (pooled * (1 - pooled) * (1 / n0 + 1 / n1)) ** 0.5
        se1 = (b * (1 - b) / n0 + p1 * (1 - p1) / n1) ** 0.5
        expected = 1 - phi((1.959963984540054 * se0 - d) / se1) + phi((-1.959963984540054 * se0 - d) / se1)
        assert r.power == pytest.approx(expected, abs=1e-6)
    assert all(a.power <= b.power for a, b in zip(rows, rows[1:]))


def test_sequential_boundary_narrows_to_its_final_cut(spark, tables):
    rows = analysis.sequential_readout_by_cohort_month(spark, f"{tables}/sf0.01").orderBy("cohort_month").collect()
    assert rows[-1].information_fraction == pytest.approx(1.0)
    assert rows[-1].boundary == pytest.approx(2.2414)
    assert all(a.units <= b.units for a, b in zip(rows, rows[1:]))
    assert all(r.boundary >= rows[-1].boundary - 1e-12 for r in rows)


def test_cuped_matches_numpy(spark, tables):
    import numpy as np

    path = f"{tables}/sf0.01"
    r = analysis.cuped_adjusted_payment_lift(spark, path).first()
    rows = enriched_events(spark, path).select("experiment_group", "payment_made_flag", "credit_score").collect()
    rows = [t for t in rows if t.payment_made_flag is not None and t.credit_score is not None]
    y = np.array([t.payment_made_flag for t in rows], dtype=float)
    x = np.array([t.credit_score for t in rows], dtype=float)
    g = np.array([t.experiment_group == "treatment" for t in rows])
    theta = np.cov(x, y, bias=True)[0, 1] / np.var(x)
    adj = y - theta * (x - x.mean())
    lift = adj[g].mean() - adj[~g].mean()
    se = np.sqrt(adj[g].var(ddof=1) / g.sum() + adj[~g].var(ddof=1) / (~g).sum())
    assert r.theta == pytest.approx(theta, rel=1e-6)
    assert r.adjusted_lift == pytest.approx(lift, abs=1e-9)
    assert r.adjusted_se == pytest.approx(se, rel=1e-6)
    assert r.lift == pytest.approx(y[g].mean() - y[~g].mean(), abs=1e-9)
