"""State that grows between runs, strict parsing, and readouts against plain formulas."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialworks.functions.columns import parse_number
from trialworks.operators import inference, models
from trialworks.operators.tape import is_summary_line
from trialworks.plans import analysis, experiment, loans


def test_assignment_takes_in_loans_that_arrive_later(spark):
    population = spark.range(101).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("wave"), (F.col("id") % 3).cast("string").alias("fico_bucket"))
    table = tempfile.mkdtemp(prefix="waves-")
    first = {r.loan_id: r.experiment_group for r in loans.extend_assignment(spark, population.where("cast(id as int) < 40"), table).collect()}
    loans.extend_assignment(spark, population, table)
    rows = loans.extend_assignment(spark, population, table).collect()  # a repeated call adds nothing
    arms = {r.loan_id: r.experiment_group for r in rows}
    assert len(rows) == len(arms) == 101 and first.items() <= arms.items()
    for bucket in "012":
        group = [r.experiment_group for r in rows if r.fico_bucket == bucket]
        assert group.count("control") == len(group) // 2


def test_line_breaks_are_no_part_of_a_number_or_an_id(spark):
    # Made-up values: only spaces may surround a number.
    texts = [(" 7 ",), ("7\n",), ("7\r\n",), ("\n7",), ("1.2e4",)]
    rows = spark.createDataFrame(texts, "t string").select(parse_number("t").alias("n"), is_summary_line("t").alias("summary")).collect()
    assert [r.n for r in rows] == [7.0, None, None, None, 12000.0]
    assert [r.summary for r in rows] == [False, True, True, True, True]


def _readout(rows):
    """The readout of a list of borrowers, from its definitions."""
    arm = {a: [r for r in rows if r.experiment_group == a] for a in ("control", "treatment")}
    mean = lambda values: sum(values) / len(values) if values else None
    flags = lambda a, c: [r[c] for r in arm[a] if r[c] is not None]
    n0, n1 = len(arm["control"]), len(arm["treatment"])
    x0, x1 = (sum(flags(a, "payment_made_flag")) for a in arm)
    r0, r1 = (mean(flags(a, "payment_made_flag")) for a in arm)
    pooled = (x0 + x1) / (n0 + n1)
    error = math.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    z = (r1 - r0) / error if error else None
    return n0, n1, x0, x1, r1 - r0, z, error


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tier_readouts_follow_their_definitions(spark, tables, folder):
    path = f"{tables}/{folder}"
    tiers = defaultdict(list)
    for r in experiment.enrich_experiment_metrics(spark, path).collect():
        tiers[r.fico_tier].append(r)
    p_values = {r.scope: r for r in analysis.readout_p_values(spark, path).collect()} if folder == "odd" else {}
    found = analysis.segment_lift_by_tier(spark, path).collect()
    assert {r.fico_tier for r in found} == set(tiers)
    for r in found:
        n0, n1, x0, x1, lift, z, error = _readout(tiers[r.fico_tier])
        assert (r.n_ctrl, r.n_trt, r.conv_ctrl, r.conv_trt) == (n0, n1, x0, x1)
        assert r.absolute_lift == pytest.approx(lift, abs=5.1e-5) and r.z_score == pytest.approx(z, abs=5.1e-5)
        assert r.ci_lower == pytest.approx(lift - 1.96 * error, abs=5.1e-5)
        assert r.statistically_significant == ("YES" if abs(z) > 1.96 else "NO")
        if r.fico_tier in p_values:
            assert p_values[r.fico_tier].p_value == pytest.approx(2 * (1 - NormalDist().cdf(abs(z))), abs=1e-6)


def test_sequential_boundary_keeps_the_error_level():
    steps = np.random.default_rng(1).standard_normal((20_000, 144)).cumsum(1)
    looks = np.arange(1, 145)
    z, t = steps / np.sqrt(looks), looks / 144
    assert (np.abs(z) > 2.2414 / np.sqrt(t)).any(1).mean() <= 0.05


def test_noninferiority_on_hand_worked_rates(spark):
    rows = [("control", 1)] * 20 + [("control", 0)] * 80 + [("treatment", 1)] * 10 + [("treatment", 0)] * 90 + [("treatment", None)] * 5
    data = spark.createDataFrame(rows, "experiment_group string, rolled_to_severe int")
    r = inference.guardrail_noninferiority(data).first()
    error = math.sqrt(0.1 * 0.9 / 100 + 1.05**2 * 0.2 * 0.8 / 100)
    assert (r.n_control, r.n_treatment) == (100, 100)
    assert r.excess == pytest.approx(-0.11) and r.std_error == pytest.approx(error) and r.non_inferior
    assert r.p_value == pytest.approx(NormalDist().cdf(-0.11 / error), abs=1e-6)
    missing = inference.guardrail_noninferiority(data.where("experiment_group = 'control'")).first()
    assert missing.n_treatment == 0 and missing.z_score is None and missing.upper_bound is None and not missing.non_inferior


def test_models_accept_a_feature_without_values(spark, tables):
    data = experiment.enrich_experiment_metrics(spark, f"{tables}/sf0.01").withColumn("annual_income", F.lit(None).cast("double"))
    everyone = data.count()
    assert models.payment_propensity(data).where("probability between 0 and 1").count() == everyone
    assert models.two_model_uplift(data).where("uplift between -1 and 1").count() == everyone
