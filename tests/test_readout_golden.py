"""Golden readouts built from arm counts, plus properties of the readout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trialworks.functions.columns import required_n_per_arm, two_sided_p
from trialworks.operators.inference import guardrail_delta, readout_p_values


def units(spark, arms):
    """Expand {arm: (units, conversions, severe)} into one row per unit with both flags."""
    parts = []
    for arm, (n, conv, severe) in arms.items():
        parts.append(
            spark.range(n).select(
                F.lit(arm).alias("experiment_group"),
                (F.col("id") < conv).cast("int").alias("payment_made_flag"),
                (F.col("id") >= n - severe).cast("int").alias("rolled_to_severe"),
                F.lit(10.0).alias("effective_recovery"),
                F.lit("Near-Prime").alias("fico_tier"),
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "experiment_group string, payment_made_flag int, rolled_to_severe int, effective_recovery double, fico_tier string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# control, treatment, lift, relative, z, ci, significant, verdict
GOLDEN = [
    ((12903, 5663, 2484), (12900, 6780, 2002), 0.0867, 0.1975, 13.9343, (0.0745, 0.0989), "YES", "SHIP IT"),
    ((1000, 400, 200), (1000, 480, 210), 0.08, 0.2, 3.6037, (0.0365, 0.1235), "YES", "SHIP IT"),
    ((1000, 400, 200), (1000, 480, 211), 0.08, 0.2, 3.6037, (0.0365, 0.1235), "YES", "RUN LONGER"),
    ((1000, 480, 200), (1000, 400, 200), -0.08, -0.1667, -3.6037, (-0.1235, -0.0365), "YES", "DO NOT SHIP"),
    ((1000, 400, 200), (1000, 410, 200), 0.01, 0.025, 0.4555, (-0.033, 0.053), "NO", "RUN LONGER"),
    ((1000, 400, 200), (2000, 800, 400), 0.0, 0.0, 0.0, (-0.0372, 0.0372), "NO", "RUN LONGER"),
    ((100, 0, 0), (100, 10, 0), 0.1, None, 3.2444, (0.0396, 0.1604), "YES", "SHIP IT"),
    ((100, 0, 0), (100, 0, 0), 0.0, None, None, (0.0, 0.0), "NO", "RUN LONGER"),
    ((100, 40, 20), None, None, None, None, (None, None), "NO", "RUN LONGER"),
    (None, None, None, None, None, (None, None), "NO", "RUN LONGER"),
]


def test_p_value_of_known_z(spark):
    p = spark.range(1).select(two_sided_p(F.lit(3.6037)).alias("p")).first().p
    assert p == pytest.approx(0.000314, abs=2e-6)
    df = units(spark, {"control": (1000, 400, 200), "treatment": (1000, 480, 210)})
    rows = {r.scope: r for r in readout_p_values(df).collect()}
    assert rows["all"].p_value == pytest.approx(0.000314, abs=2e-6)


def test_required_sample_size_known_value(spark):
    n = spark.range(1).select(required_n_per_arm(F.lit(0.40), F.lit(0.08)).alias("n")).first().n
    assert n == 604


def test_guardrail_with_zero_control_rate_fails_on_one_severe(spark):
    df = units(spark, {"control": (100, 10, 0), "treatment": (100, 20, 1)})
    r = guardrail_delta(df).first()
    assert r.severe_rate_control == 0.0 and r.guardrail_passed is False
