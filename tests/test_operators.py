"""Small cases for the row-level and table operators, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import base, raw_rows
from trialworks.functions.columns import balance_tier, fico_bucket, fico_tier, minimum_detectable_effect, parse_number, parse_percent, required_n_per_arm
from trialworks.operators.assign import assign_stratified, exact_sample, poisson_selection
from trialworks.operators.clean import dedupe_events, stage_events
from trialworks.operators.features import enrich_events, payment_scorecard
from trialworks.operators.quality import quarantine


def test_number_parsing(spark):
    texts = ["13.5%", " 7 ", "", "n/a", "NaN", "1d", "1.2e4", "-", None, ".5", "+3."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_number("t").alias("n"), parse_percent("t").alias("p")).collect()
    assert [r.n for r in got] == [None, 7.0, None, None, None, None, 12000.0, None, None, 0.5, 3.0]
    assert got[0].p == 13.5


def test_tiers(spark):
    df = spark.createDataFrame([(669.0,), (670.0,), (749.0,), (750.0,), (None,)], "s double")
    got = df.select(fico_bucket("s").alias("b"), fico_tier("s").alias("t")).collect()
    assert [r.b for r in got] == ["subprime", "near_prime", "near_prime", "prime", "unknown"]
    assert [r.t for r in got] == ["Subprime", "Near-Prime", "Near-Prime", "Prime", "Subprime"]
    bal = spark.createDataFrame([(9999.0,), (10000.0,), (24999.0,), (25000.0,)], "b double")
    assert [r[0] for r in bal.select(balance_tier("b")).collect()] == [
        "Low Balance (<10K)",
        "Mid Balance (10-25K)",
        "Mid Balance (10-25K)",
        "High Balance (25K+)",
    ]


def test_invalid_newest_row_removes_borrower(spark):
    df = raw_rows(spark, [base(cohort_date="Nov-2018"), base(cohort_date="Dec-2018", credit_score=None)])
    assert stage_events(df).count() == 0


def test_chronological_and_text_order(spark):
    df = raw_rows(spark, [base(cohort_date="Sep-2015", loan_balance=1.0), base(cohort_date="Dec-2018", loan_balance=2.0)])
    assert dedupe_events(df).first().cohort_date == "Dec-2018"
    assert dedupe_events(df, chronological=False).first().cohort_date == "Sep-2015"


def test_same_date_prefers_complete_row_under_any_partitioning(spark):
    df = raw_rows(spark, [base(loan_balance=None), base(loan_balance=3000.0)])
    for parts in (1, 3):
        got = stage_events(df.repartition(parts)).collect()
        assert len(got) == 1 and got[0].loan_balance == 3000.0


def test_staging_keeps_null_income_and_defaults_recovery(spark):
    df = raw_rows(spark, [base(annual_income=None, recovery_amount=None, experiment_group="  Treatment ")])
    r = stage_events(df).first()
    assert r.annual_income is None and r.recovery_amount == 0.0 and r.experiment_group == "treatment"


def test_staging_is_idempotent(spark, tables):
    raw = spark.read.parquet(f"{tables}/odd/experiment_events.parquet")
    once = stage_events(raw)
    twice = stage_events(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_enrichment_rules(spark):
    rows = [
        base(borrower_id="a", credit_score=620.0, debt_to_income=35.0, prior_delinquency=2.0),
        base(borrower_id="b", credit_score=619.0, debt_to_income=None, prior_delinquency=0.0),
        base(borrower_id="c", credit_score=700.0, debt_to_income=None, prior_delinquency=0.0),
        base(borrower_id="d", credit_score=700.0, debt_to_income=10.0, prior_delinquency=3.0),
    ]
    got = {r.borrower_id: r for r in enrich_events(stage_events(raw_rows(spark, rows))).collect()}
    assert [got[k].high_risk_flag for k in "abcd"] == [0, 1, 0, 1]
    paid = [base(borrower_id=str(i), recovery_amount=50.0, payment_made_flag=f) for i, f in enumerate([1, 0, None])]
    eff = {r.borrower_id: r.effective_recovery for r in enrich_events(stage_events(raw_rows(spark, paid))).collect()}
    assert eff == {"0": 50.0, "1": 0.0, "2": 0.0}


def test_payment_scorecard_boundary(spark):
    df = spark.createDataFrame(
        [("Subprime", "control", 20000.0), ("Subprime", "control", 20001.0)],
        "fico_tier string, experiment_group string, loan_balance double",
    )
    got = [r[0] for r in df.select(payment_scorecard()).collect()]
    assert got[0] == pytest.approx(0.40, abs=1e-12) and got[1] == pytest.approx(0.35, abs=1e-12)


def test_stratified_split_is_exact(spark):
    # Strata of 1, 4 and 5 units, plus a NULL stratum of 3.
    rows = [(f"k{i}", "a") for i in range(1)] + [(f"m{i}", "b") for i in range(4)] + [(f"n{i}", "c") for i in range(5)]
    rows += [(f"z{i}", None) for i in range(3)]
    df = spark.createDataFrame(rows, "id string, s string")
    got = assign_stratified(df, "id", ["s"], seed=42, buckets=4)
    counts = {
        (r.s, r.experiment_group): r["count"] for r in got.groupBy("s", "experiment_group").count().collect()
    }
    assert counts.get(("a", "control"), 0) == 0 and counts[("a", "treatment")] == 1
    assert counts[("b", "control")] == 2 and counts[("b", "treatment")] == 2
    assert counts[("c", "control")] == 2 and counts[("c", "treatment")] == 3
    assert counts[(None, "control")] == 1 and counts[(None, "treatment")] == 2


def test_stratified_split_matches_single_window_rank(spark):
    """The bucketed rank equals a plain rank by the same hash over the whole stratum."""
    from pyspark.sql import Window

    df = spark.range(3000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 3).cast("string").alias("s"))
    got = assign_stratified(df, "id", ["s"], seed=7, buckets=64)
    h = F.shiftrightunsigned(F.xxhash64(F.lit(7), F.lit("arm"), F.col("id")), 1)
    w = Window.partitionBy("s").orderBy(h, "id")
    brute = df.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count("*").over(Window.partitionBy("s")))
    brute = brute.select("id", F.when(F.col("_r") <= F.floor(F.col("_n") / 2), "control").otherwise("treatment").alias("arm"))
    joined = got.join(brute, "id")
    assert joined.where(F.col("experiment_group") != F.col("arm")).count() == 0
    assert joined.count() == 3000


def test_stratified_split_ignores_partitioning(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("id"), (F.col("id") % 4).alias("s"))
    a = assign_stratified(df.repartition(5), "id", ["s"]).select("id", "experiment_group")
    b = assign_stratified(df.coalesce(1), "id", ["s"]).select("id", "experiment_group")
    assert a.exceptAll(b).count() == 0


def test_exact_sample_size_and_sub_bag(spark):
    rows = [("x", 1)] * 30 + [("y", 2)] * 3 + [(f"z{i}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "a string, b int")
    for n in (0, 1, 40, 53, 80):
        s = exact_sample(df, n, seed=1)
        assert s.count() == min(n, 53)
        assert s.exceptAll(df).count() == 0
    assert exact_sample(df.repartition(4), 25, 1).exceptAll(exact_sample(df.coalesce(1), 25, 1)).count() == 0


def test_exact_sample_is_uniform_over_positions(spark):
    """Across seeds, the 30 copies of one row are chosen about as often as 30 distinct rows."""
    rows = [("hot", 0)] * 30 + [(f"r{i}", i) for i in range(30)]
    df = spark.createDataFrame(rows, "a string, b int")
    hot = 0
    trials = 60
    for seed in range(trials):
        hot += exact_sample(df, 10, seed=seed).where(F.col("a") == "hot").count()
    # Expected 5 hot rows per draw of 10 out of 60 with 30 hot.
    assert 3.5 < hot / trials < 6.5


def test_poisson_selection_count_within_bounds(spark, tables):
    enriched = enrich_events(stage_events(spark.read.parquet(f"{tables}/sf0.01/experiment_events.parquet")))
    sel = poisson_selection(enriched, payment_scorecard())
    agg = sel.agg(
        F.sum("selected").alias("k"),
        F.sum("probability").alias("mu"),
        F.sum(F.col("probability") * (1 - F.col("probability"))).alias("var"),
    ).first()
    assert abs(agg.k - agg.mu) <= 4 * agg.var**0.5


def test_minimum_detectable_effect_inverts_sample_size(spark):
    df = spark.createDataFrame([(0.40, 604), (0.40, 100), (None, 50), (0.5, 0)], "p0 double, n long")
    got = df.select(minimum_detectable_effect("p0", "n").alias("d")).collect()
    assert got[0].d == pytest.approx(0.08, abs=1e-4)
    need = spark.createDataFrame([(0.40, got[1].d)], "p0 double, d double").select(required_n_per_arm("p0", "d")).first()[0]
    assert need <= 100
    assert got[2].d is None and got[3].d is None


def test_quarantine_accounts_for_every_raw_row(spark, tables):
    raw = spark.read.parquet(f"{tables}/odd/experiment_events.parquet")
    staged = stage_events(raw)
    q = quarantine(raw)
    assert staged.count() + q.count() == raw.count()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {
        "null_key",
        "superseded",
        "null_balance",
        "null_score",
        "bad_label",
    }


def test_bucketed_exact_percentiles_match_sorting(spark):
    from trialworks.operators.inference import exact_percentiles

    df = spark.range(6000).select(
        (F.col("id") % 2).cast("string").alias("g"),
        F.when(F.col("id") % 5 == 0, F.lit(0.0)).otherwise((F.col("id") * 37 % 1013).cast("double")).alias("v"),
    )
    got = {(r.g, r.q): r.value for r in exact_percentiles(df, "v", "g", buckets=16).collect()}
    import math

    for g in ("0", "1"):
        vs = sorted(r.v for r in df.where(F.col("g") == g).collect())
        for q in (0.25, 0.5, 0.75, 0.9, 0.99):
            assert got[(g, q)] == vs[math.ceil(round(q * len(vs), 9)) - 1]


def test_corrections_latest_wins_and_null_blanks(spark):
    from datetime import datetime

    from trialworks.operators.corrections import correction_history, patch_rows

    raw = raw_rows(
        spark,
        [base(borrower_id="1", credit_score=700.0), base(borrower_id="1", credit_score=700.0), base(borrower_id=None)],
    )
    # Corrections made up for the test: two at the same instant (the greater id wins), one blanking a cell.
    corr = spark.createDataFrame(
        [
            (1, "1", "credit_score", "650.0", datetime(2019, 1, 1), "ops_1"),
            (2, "1", "credit_score", "n/a", datetime(2019, 1, 1), "ops_2"),
            (3, "1", "loan_balance", None, datetime(2019, 2, 1), "ops_1"),
            (4, "9", "credit_score", "600", datetime(2019, 2, 1), "ops_1"),
            (5, "1", "experiment_group", " Treatment", datetime(2019, 3, 1), "ops_3"),
        ],
        "correction_id long, borrower_id string, column_name string, new_value string, corrected_at timestamp_ntz, corrected_by string",
    )
    out = patch_rows(raw, corr).collect()
    assert len(out) == 3
    patched = [r for r in out if r.borrower_id == "1"]
    assert all(r.credit_score is None and r.loan_balance is None and r.experiment_group == " Treatment" for r in patched)
    untouched = [r for r in out if r.borrower_id is None][0]
    assert untouched.credit_score == 700.0
    hist = {r.correction_id: r for r in correction_history(corr).collect()}
    assert hist[1].version == 1 and hist[2].version == 2 and hist[2].previous_value == "650.0"
    assert hist[2].in_force and not hist[1].in_force and hist[3].previous_value is None


def test_outcome_flags_use_the_latest_restatement(spark):
    from datetime import datetime

    from trialworks.operators.servicing import latest_versions, outcome_flags

    # Events made up for the test: a payment restated to 0, a late severe update, a contact outside the window.
    events = spark.createDataFrame(
        [
            (1, "L1", "payment", datetime(2019, 1, 5), datetime(2019, 1, 5, 1), 100.0, None, None),
            (1, "L1", "payment", datetime(2019, 1, 5), datetime(2019, 1, 9), 0.0, None, None),
            (2, "L1", " DPD_Update ", datetime(2019, 3, 31, 23), datetime(2019, 4, 2), None, 60, None),
            (3, "L2", "contact", datetime(2019, 4, 1), datetime(2019, 4, 1, 1), None, None, "sms"),
            (4, "L2", "payment", datetime(2018, 12, 31), datetime(2019, 1, 1), 50.0, None, None),
        ],
        "event_id long, loan_id string, event_type string, event_time timestamp_ntz, ingest_time timestamp_ntz, "
        "amount double, days_past_due int, channel string",
    )
    got = {r.loan_id: r for r in outcome_flags(latest_versions(events)).collect()}
    assert got["L1"].payment_made_flag == 0 and got["L1"].rolled_to_severe == 1 and got["L1"].total_paid == 0.0
    assert got["L2"].payment_made_flag == 0 and got["L2"].contacts == 0 and got["L2"].total_paid == 0.0
