"""Resampling: a Poisson bootstrap of the difference in means between arms.

Resampling units with replacement inside each arm is approximated by giving
each unit an independent Poisson(1) weight per replicate (the Poisson
bootstrap), which needs no global row index and no shuffle of unit rows: each
replicate's weighted sums are partial aggregates combined map-side, so only
replicates x arms small rows cross the network.  Weights derive from a hash of
(seed, replicate, unit), so results do not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.schemas import CONTROL, TREATMENT

# Poisson(1) cumulative probabilities P(X <= k), k = 0, 1, ..., as the inverse-CDF cut points.
_POISSON1_CDF = [math.exp(-1.0) * sum(1.0 / math.factorial(j) for j in range(k + 1)) for k in range(16)]


def poisson1_weight(u: Column) -> Column:
    """Poisson(1) draw from a uniform u by inverting the distribution function."""
    w = F.lit(0)
    for cut in _POISSON1_CDF:
        w = w + F.when(u >= F.lit(cut), F.lit(1)).otherwise(F.lit(0))
    return w


def bootstrap_mean_difference(
    df: DataFrame,
    value: str = "effective_recovery",
    arm: str = "experiment_group",
    key: str = "borrower_id",
    replicates: int = 200,
    seed: int = 42,
    level: float = 0.95,
) -> DataFrame:
    """Percentile bootstrap interval for mean(value | treatment) - mean(value | control).

    One row: arm sizes and means, the observed difference, the number of
    replicates, the bootstrap standard error and the percentile interval.
    """
    # Replicate -1 carries weight 1 for every unit: the observed sample, from the same pass.
    rep = F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("replicate")
    rows = df.select(arm, F.col(value).cast("double").alias("_v"), key, rep)
    u = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit("bootstrap"), F.col("replicate"), F.col(key)), 11).cast(
        "double"
    ) / F.lit(float(2**53))
    weight = F.when(F.col("replicate") < 0, F.lit(1)).otherwise(poisson1_weight(u))
    weighted = rows.withColumn("_w", weight)
    sums = weighted.groupBy("replicate").agg(
        *[
            agg
            for i, label in enumerate((CONTROL, TREATMENT))
            for agg in (
                F.sum(F.when(F.col(arm) == label, F.col("_w") * F.col("_v"))).alias(f"_s{i}"),
                F.coalesce(F.sum(F.when(F.col(arm) == label, F.col("_w"))), F.lit(0)).alias(f"_n{i}"),
            )
        ]
    )
    means = sums.select(
        "replicate",
        "_n0",
        "_n1",
        F.try_divide(F.col("_s0"), F.col("_n0")).alias("_m0"),
        F.try_divide(F.col("_s1"), F.col("_n1")).alias("_m1"),
    ).withColumn("_d", F.col("_m1") - F.col("_m0"))
    alpha = (1.0 - level) / 2.0
    observed = F.col("replicate") < 0
    boot_d = F.when(~observed, F.col("_d"))
    return means.agg(
        F.max(F.when(observed, F.col("_n0"))).cast("long").alias("n_control"),
        F.max(F.when(observed, F.col("_n1"))).cast("long").alias("n_treatment"),
        F.max(F.when(observed, F.col("_m0"))).alias("mean_control"),
        F.max(F.when(observed, F.col("_m1"))).alias("mean_treatment"),
        F.max(F.when(observed, F.col("_d"))).alias("diff"),
        F.count(boot_d).alias("replicates"),
        F.stddev_samp(boot_d).alias("boot_se"),
        F.percentile(boot_d, F.lit(alpha)).alias("ci_lower"),
        F.percentile(boot_d, F.lit(1.0 - alpha)).alias("ci_upper"),
    )
