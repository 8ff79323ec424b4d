"""Statistical analyses of an experiment beyond the headline readout.

All of them aggregate the enriched borrower table in one pass into a few
sufficient statistics per arm (and per segment), then finish with column
arithmetic on those few rows.  Segment scopes are produced by ``explode``
before the partial aggregate, so each row contributes to its segment and to the
overall scope without a second scan or a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.columns import (
    chi_square_1df_p,
    chi_square_p,
    minimum_detectable_effect,
    normal_cdf,
    parse_month,
    required_n_per_arm,
    round_half_away,
    safe_divide,
    two_sided_p,
)
from trialworks.operators.readout import (
    arm_sufficient_stats,
    readout_columns,
    running_stats,
    unrounded_columns,
)
from trialworks.schemas import CONTROL, PRE_TREATMENT_COVARIATES, TREATMENT

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def with_scope(df: DataFrame, segment: str = "fico_tier", overall: str = "all", name: str = "scope") -> DataFrame:
    """Each row once under the overall scope and once under its own segment value."""
    return df.withColumn(name, F.explode(F.array(F.lit(overall), F.col(segment).cast("string"))))


def readout_p_values(enriched: DataFrame, segment: str = "fico_tier") -> DataFrame:
    """Two-sided p-value of the pooled z-test, overall ('all') and per segment."""
    stats = arm_sufficient_stats(with_scope(enriched, segment), ["scope"])
    z = unrounded_columns(["z"])[0]
    return stats.select("scope", round_half_away(z, 4).alias("z_score"), two_sided_p(z).alias("p_value"))


def holm_adjusted_significance(enriched: DataFrame, segment: str = "fico_tier", alpha: float = 0.05) -> DataFrame:
    """Per-segment p-values with Holm's step-down adjustment for testing all segments.

    The m segments with a p-value are ranked by p; adjusted_p(i) is the running
    maximum of (m - j + 1) p(j) up to i, capped at 1.  The window runs over one
    row per segment only.
    """
    stats = arm_sufficient_stats(enriched, [segment])
    z = unrounded_columns(["z"])[0]
    p = stats.select(segment, two_sided_p(z).alias("p_value"))
    ranked = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col(segment))
    everything = Window.partitionBy(F.lit(1))
    m = F.count("p_value").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    scaled = (m - F.row_number().over(ranked) + 1) * F.col("p_value")
    adjusted = F.least(F.lit(1.0), F.max(scaled).over(ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = p.select(segment, "p_value", F.when(F.col("p_value").isNotNull(), adjusted).alias("adjusted_p"))
    return out.withColumn("significant_adjusted", F.coalesce(F.col("adjusted_p") < alpha, F.lit(False)))


def lift_consistency(enriched: DataFrame, segment: str = "fico_tier", alpha: float = 0.05) -> DataFrame:
    """Is the payment lift the same in every segment?  Cochran's Q test, and the lifts combined.

    Each segment's lift is weighted by the inverse of its variance.  Segments in which an arm
    has no outcomes, or in which outcomes don't vary, don't count.  Always one row; Q and its
    p-value need two segments.
    """
    rate = [safe_divide(F.col(f"x_{i}").cast("double"), F.col(f"k_{i}")) for i in (0, 1)]
    variance = sum(safe_divide(rate[i] * (F.lit(1.0) - rate[i]), F.col(f"k_{i}")) for i in (0, 1))
    lifts = arm_sufficient_stats(enriched, [segment]).select((rate[1] - rate[0]).alias("lift"), variance.alias("variance"))
    totals = lifts.where("variance > 0").agg(
        F.count(F.lit(1)).alias("tiers"),
        F.min("lift").alias("min_lift"),
        F.max("lift").alias("max_lift"),
        safe_divide(F.sum(F.col("lift") / F.col("variance")), F.sum(F.lit(1.0) / F.col("variance"))).alias("combined_lift"),
        safe_divide(F.lit(1.0), F.sqrt(F.sum(F.lit(1.0) / F.col("variance")))).alias("combined_se"),
        F.sort_array(F.collect_list(F.struct("lift", "variance"))).alias("lifts"),  # one entry for each segment
    )
    distance = F.aggregate("lifts", F.lit(0.0), lambda q, s: q + F.pow(s["lift"] - F.col("combined_lift"), 2) / s["variance"])
    tested = totals.withColumn("q_statistic", F.when(F.col("tiers") > 1, distance))
    tested = tested.withColumn("p_value", F.when(F.col("tiers") > 1, chi_square_p("q_statistic", F.col("tiers") - 1)))
    return tested.drop("lifts").withColumn("consistent", F.col("p_value") >= alpha)


def guardrail_noninferiority(enriched: DataFrame, tolerance: float = 1.05, z_crit: float = 1.6448536269514722) -> DataFrame:
    """One-sided test that treatment's severe rate is at most ``tolerance`` times control's.

    ``excess`` is the treatment rate minus that limit.  ``non_inferior`` needs its one-sided
    95 % upper bound below 0.  An arm without outcomes gives NULL rates and no verdict.
    """
    severe, arm = F.col("rolled_to_severe").cast("double"), F.col("experiment_group")
    sums = enriched.agg(*(x.alias(f"{name}_{i}") for i, label in enumerate((CONTROL, TREATMENT)) for name, x in (
        ("n", F.count(F.when(arm == label, severe))), ("rate", F.avg(F.when(arm == label, severe))))))
    limit, rate = F.col("rate_0") * tolerance, F.col("rate_1")
    variance = safe_divide(rate * (1 - rate), F.col("n_1")) + safe_divide(tolerance**2 * F.col("rate_0") * (1 - F.col("rate_0")), F.col("n_0"))
    tested = sums.withColumns({"excess": rate - limit, "std_error": F.sqrt(variance)}).withColumn("z_score", safe_divide(F.col("excess"), F.col("std_error")))
    return tested.select(
        F.col("n_0").alias("n_control"), F.col("n_1").alias("n_treatment"),
        F.col("rate_0").alias("severe_rate_control"), F.col("rate_1").alias("severe_rate_treatment"),
        "excess", "std_error", "z_score", normal_cdf(F.col("z_score")).alias("p_value"),
        (F.col("excess") + z_crit * F.col("std_error")).alias("upper_bound"),
        F.coalesce(F.col("z_score") < -z_crit, F.lit(False)).alias("non_inferior"),
    )


def guardrail_delta(enriched: DataFrame, tolerance: float = 1.05) -> DataFrame:
    """The guardrail on its own: severe rates per arm, their difference, the limit, pass or fail."""
    s = arm_sufficient_stats(enriched)
    s0, s1 = unrounded_columns(["s0", "s1"])
    limit = s0 * F.lit(tolerance)
    return s.select(
        s0.alias("severe_rate_control"),
        s1.alias("severe_rate_treatment"),
        (s1 - s0).alias("severe_delta"),
        limit.alias("guardrail_limit"),
        (s1 <= limit).alias("guardrail_passed"),
    )


def required_sample_size(enriched: DataFrame, effect: float = 0.08, segment: str = "fico_tier") -> DataFrame:
    """Units needed per arm to detect ``effect`` over the control rate, against those available."""
    stats = arm_sufficient_stats(with_scope(enriched, segment), ["scope"])
    p0 = unrounded_columns(["r0"])[0]
    need = required_n_per_arm(p0, F.lit(effect))
    return stats.select(
        F.col("scope").alias("segment"),
        p0.alias("baseline_rate"),
        need.alias("n_per_arm"),
        F.col("n_0").alias("n_control"),
        F.col("n_1").alias("n_treatment"),
        F.when(need.isNotNull(), (F.col("n_0") >= need) & (F.col("n_1") >= need)).alias("powered"),
    )


def minimum_detectable_lift(enriched: DataFrame, segment: str = "fico_tier") -> DataFrame:
    """Smallest payment-rate lift each segment can detect with the units it has."""
    stats = arm_sufficient_stats(with_scope(enriched, segment), ["scope"])
    p0 = unrounded_columns(["r0"])[0]
    n_min = F.least(F.col("n_0"), F.col("n_1"))
    return stats.select(
        F.col("scope").alias("segment"),
        p0.alias("baseline_rate"),
        n_min.alias("n_min"),
        minimum_detectable_effect(p0, n_min).alias("mde"),
    )


def economic_impact_by_segment(enriched: DataFrame, segment: str = "fico_tier") -> DataFrame:
    """Recovered dollars per arm and the treatment's increment, per segment.

    Increments subtract the rounded (2 decimal) values and ignore arm sizes.
    """
    stats = arm_sufficient_stats(enriched, [segment])
    a0, a1, t0, t1 = [round_half_away(c, 2) for c in unrounded_columns(["a0", "a1", "t0", "t1"])]
    return stats.select(
        segment,
        t0.alias("total_recovery_ctrl"),
        t1.alias("total_recovery_trt"),
        a0.alias("avg_recovery_ctrl"),
        a1.alias("avg_recovery_trt"),
        (t1 - t0).alias("incremental_dollars_recovered"),
        (a1 - a0).alias("avg_incremental_recovery_per_borrower"),
    )


def unpooled_interval_readout(enriched: DataFrame, z_crit: float = 1.96) -> DataFrame:
    """Payment lift with the unpooled standard error for z and the 95% interval."""
    stats = arm_sufficient_stats(enriched)
    r0, r1, n0, n1 = unrounded_columns(["r0", "r1", "n0", "n1"])
    lift = r1 - r0
    se = F.sqrt(
        safe_divide(r0 * (F.lit(1.0) - r0), n0.cast("double")) + safe_divide(r1 * (F.lit(1.0) - r1), n1.cast("double"))
    )
    lo = lift - F.lit(z_crit) * se
    hi = lift + F.lit(z_crit) * se
    return stats.select(
        lift.alias("lift"),
        se.alias("se_unpooled"),
        safe_divide(lift, se).alias("z_unpooled"),
        lo.alias("ci_lower"),
        hi.alias("ci_upper"),
        F.coalesce((lo > 0) | (hi < 0), F.lit(False)).alias("excludes_zero"),
    )


def _arm_moments(column: str, arm: str = "experiment_group") -> list[Column]:
    out = []
    for i, label in enumerate((CONTROL, TREATMENT)):
        v = F.when(F.col(arm) == label, F.col(column).cast("double"))
        out += [
            F.count(v).alias(f"{column}__n{i}"),
            F.avg(v).alias(f"{column}__m{i}"),
            F.var_samp(v).alias(f"{column}__v{i}"),
        ]
    return out


def _welch(column: str) -> dict[str, Column]:
    n0, n1 = F.col(f"{column}__n0"), F.col(f"{column}__n1")
    m0, m1 = F.col(f"{column}__m0"), F.col(f"{column}__m1")
    v0, v1 = F.col(f"{column}__v0"), F.col(f"{column}__v1")
    enough = (n0 >= 2) & (n1 >= 2)
    e0 = safe_divide(v0, n0.cast("double"))
    e1 = safe_divide(v1, n1.cast("double"))
    se = F.when(enough, F.sqrt(e0 + e1))
    diff = m1 - m0
    df = safe_divide(
        F.pow(se, 4),
        safe_divide(e0 * e0, (n0 - 1).cast("double")) + safe_divide(e1 * e1, (n1 - 1).cast("double")),
    )
    t = safe_divide(diff, se)
    return {"n0": n0, "n1": n1, "m0": m0, "m1": m1, "diff": diff, "se": se, "t": t, "df": F.when(se != 0, df)}


def recovery_welch_test(enriched: DataFrame, metric: str = "effective_recovery", z_crit: float = 1.96) -> DataFrame:
    """Unequal-variance (Welch) test of the difference in mean ``metric`` between arms."""
    w = _welch(metric)
    ok = (w["n0"] >= 2) & (w["n1"] >= 2)
    return enriched.agg(*_arm_moments(metric)).select(
        w["n0"].alias("n_control"),
        w["n1"].alias("n_treatment"),
        F.when(w["n0"] > 0, w["m0"]).alias("mean_control"),
        F.when(w["n1"] > 0, w["m1"]).alias("mean_treatment"),
        w["diff"].alias("diff"),
        w["se"].alias("se"),
        w["t"].alias("t_stat"),
        w["df"].alias("df"),
        F.when(ok, w["diff"] - F.lit(z_crit) * w["se"]).alias("ci_lower"),
        F.when(ok, w["diff"] + F.lit(z_crit) * w["se"]).alias("ci_upper"),
        F.coalesce(F.abs(w["t"]) > F.lit(z_crit), F.lit(False)).alias("significant"),
    )


def multi_metric_readout(enriched: DataFrame, z_crit: float = 1.96) -> DataFrame:
    """Primary metric, guardrail and value metric tested side by side, one row each."""
    stats = enriched.agg(
        *[F.count_if(F.col("experiment_group") == a).alias(f"n_{i}") for i, a in enumerate((CONTROL, TREATMENT))],
        *[
            agg
            for i, a in enumerate((CONTROL, TREATMENT))
            for c in ("payment_made_flag", "rolled_to_severe")
            for agg in (
                F.coalesce(F.sum(F.when(F.col("experiment_group") == a, F.col(c))), F.lit(0)).alias(f"{c}__x{i}"),
                F.avg(F.when(F.col("experiment_group") == a, F.col(c).cast("double"))).alias(f"{c}__m{i}"),
            )
        ],
        *_arm_moments("effective_recovery"),
    )

    def proportion_row(metric: str, column: str) -> Column:
        n0 = F.when(F.col("n_0") > 0, F.col("n_0")).cast("double")
        n1 = F.when(F.col("n_1") > 0, F.col("n_1")).cast("double")
        pooled = safe_divide((F.col(f"{column}__x0") + F.col(f"{column}__x1")).cast("double"), n0 + n1)
        se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (safe_divide(F.lit(1.0), n0) + safe_divide(F.lit(1.0), n1)))
        c0, c1 = F.col(f"{column}__m0"), F.col(f"{column}__m1")
        return F.struct(
            F.lit(metric).alias("metric"),
            c0.alias("control_value"),
            c1.alias("treatment_value"),
            (c1 - c0).alias("difference"),
            se.alias("std_error"),
        )

    w = _welch("effective_recovery")
    value_row = F.struct(
        F.lit("recovery").alias("metric"),
        F.when(w["n0"] > 0, w["m0"]).alias("control_value"),
        F.when(w["n1"] > 0, w["m1"]).alias("treatment_value"),
        w["diff"].alias("difference"),
        w["se"].alias("std_error"),
    )
    rows = stats.select(
        F.inline(F.array(proportion_row("payment", "payment_made_flag"), proportion_row("severe", "rolled_to_severe"), value_row))
    )
    z = safe_divide(F.col("difference"), F.col("std_error"))
    return rows.select(
        "metric",
        "control_value",
        "treatment_value",
        "difference",
        "std_error",
        z.alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(z_crit), F.lit(False)).alias("significant"),
    )


def covariate_balance(
    enriched: DataFrame, covariates: Sequence[str] = PRE_TREATMENT_COVARIATES, threshold: float = 0.1
) -> DataFrame:
    """Standardised mean difference of each pre-treatment covariate between arms."""
    aggs = [agg for c in covariates for agg in _arm_moments(c)]
    stats = enriched.agg(*aggs)
    rows = []
    for c in covariates:
        sd0 = F.sqrt(F.col(f"{c}__v0"))
        sd1 = F.sqrt(F.col(f"{c}__v1"))
        rows.append(
            F.struct(
                F.lit(c).alias("covariate"),
                F.col(f"{c}__m0").alias("mean_control"),
                F.col(f"{c}__m1").alias("mean_treatment"),
                F.when(F.col(f"{c}__n0") >= 2, sd0).alias("sd_control"),
                F.when(F.col(f"{c}__n1") >= 2, sd1).alias("sd_treatment"),
            )
        )
    out = stats.select(F.inline(F.array(*rows)))
    pooled_sd = F.sqrt((F.pow(F.col("sd_control"), 2) + F.pow(F.col("sd_treatment"), 2)) / F.lit(2.0))
    smd = safe_divide(F.col("mean_treatment") - F.col("mean_control"), pooled_sd)
    return out.withColumn("smd", smd).withColumn(
        "imbalanced", F.coalesce(F.abs(F.col("smd")) > F.lit(threshold), F.lit(False))
    )


def sample_ratio_mismatch(staged_with_tier: DataFrame, segment: str = "fico_tier", threshold: float = 0.001) -> DataFrame:
    """Chi-square test of the arm sizes against the designed 50/50 split, overall and per segment."""
    scoped = with_scope(staged_with_tier, segment)
    counts = scoped.groupBy("scope").agg(
        F.count_if(F.col("experiment_group") == CONTROL).alias("n_control"),
        F.count_if(F.col("experiment_group") == TREATMENT).alias("n_treatment"),
    )
    n = F.col("n_control") + F.col("n_treatment")
    e = n.cast("double") / F.lit(2.0)
    chi = safe_divide(F.pow(F.col("n_control") - e, 2) + F.pow(F.col("n_treatment") - e, 2), e)
    p = chi_square_1df_p(chi)
    return counts.select(
        "scope",
        "n_control",
        "n_treatment",
        chi.alias("chi_square"),
        p.alias("p_value"),
        F.coalesce(p < F.lit(threshold), F.lit(False)).alias("srm_detected"),
    )


def assignment_balance(staged_with_tier: DataFrame, segment: str = "fico_tier") -> DataFrame:
    """Arm counts, treatment share and imbalance per segment."""
    counts = staged_with_tier.groupBy(segment).agg(
        F.count_if(F.col("experiment_group") == CONTROL).alias("n_control"),
        F.count_if(F.col("experiment_group") == TREATMENT).alias("n_treatment"),
    )
    return counts.select(
        segment,
        "n_control",
        "n_treatment",
        safe_divide(F.col("n_treatment").cast("double"), (F.col("n_control") + F.col("n_treatment")).cast("double")).alias(
            "treatment_share"
        ),
        (F.col("n_treatment") - F.col("n_control")).alias("imbalance"),
    )


def cumulative_readout(enriched: DataFrame, date_column: str = "cohort_date") -> DataFrame:
    """Readout after each cohort month over all units of that month and earlier.

    Per-month sufficient statistics come from one aggregate; running sums over
    the months (a window over one row per month) give the cumulative readout.
    """
    month = parse_month(date_column)
    monthly = arm_sufficient_stats(enriched.where(month.isNotNull()).withColumn("cohort_month", month), ["cohort_month"])
    cum = running_stats(monthly, ["cohort_month"])
    wanted = ["n_ctrl", "n_trt", "conv_ctrl", "conv_trt", "absolute_lift", "z_score", "statistically_significant", "verdict"]
    full = cum.select("cohort_month", *readout_columns())
    return full.select("cohort_month", *wanted)


def multi_segment_readout(enriched: DataFrame, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Readouts for every segment of several dimensions at once, plus the overall row.

    Every row is emitted once per dimension (and once for 'all') before the
    partial aggregate, so one scan and one shuffle of small partial rows serve
    all segments; a hot segment is combined map-side like any other.
    """
    if dimensions is None:
        dimensions = {
            "fico_tier": F.col("fico_tier"),
            "balance_tier": F.col("balance_tier"),
            "high_risk_flag": F.col("high_risk_flag").cast("string"),
            "state": F.col("state"),
            "cohort_year": F.year(parse_month("cohort_date")).cast("string"),
        }
    pairs = [F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment"))]
    pairs += [F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("segment")) for name, expr in dimensions.items()]
    exploded = enriched.select("*", F.inline(F.array(*pairs)))
    stats = arm_sufficient_stats(exploded, ["dimension", "segment"])
    wanted = ["n_ctrl", "n_trt", "conv_ctrl", "conv_trt", "absolute_lift", "z_score", "statistically_significant", "verdict"]
    return stats.select("dimension", "segment", *readout_columns()).select("dimension", "segment", *wanted)


def exact_percentiles(
    df: DataFrame, value: str, by: str, quantiles: Sequence[float] = QUANTILES, buckets: int = 256
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group.

    The smallest v with at least ceil(q n) of the group's n values <= v.

    Rows are first collapsed to distinct (group, value) pairs with their
    counts.  To avoid one running count over all of a group's values in one
    task, approximate quantiles cut each group's distinct values into about
    ``buckets`` ordered ranges; a small table of per-range counts gives each
    range's offset, and the running count inside a (group, range) piece plus
    that offset is the exact global running count.  q n is computed in decimal
    so that, e.g., 0.9 x 1000 is exactly 900.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy(by).agg(F.percentile_approx(F.col(value), cuts, 10 * buckets).alias("_bounds"))
    ranged = counted.join(F.broadcast(bounds), by).withColumn(
        "_range", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))
    ).drop("_bounds")
    per_range = ranged.groupBy(by, "_range").agg(F.sum("_c").alias("_in_range"))
    ordered = Window.partitionBy(by).orderBy("_range")
    offsets = per_range.select(
        by,
        "_range",
        F.coalesce(
            F.sum("_in_range").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_in_range").over(Window.partitionBy(by)).alias("_n"),
    )
    inside = Window.partitionBy(by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        ranged.join(offsets, [by, "_range"])
        .select(by, value, (F.col("_offset") + F.sum("_c").over(inside)).alias("_cum"), "_n")
    )
    qs = F.array(*[F.lit(q).cast("decimal(10,6)") for q in quantiles])
    targets = cum.select(by, value, "_cum", "_n", F.explode(qs).alias("_q"))
    return (
        targets.where(F.col("_cum") >= F.ceil(F.col("_q") * F.col("_n")))
        .groupBy(by, "_q")
        .agg(F.min(value).alias("value"))
        .select(by, F.col("_q").cast("double").alias("q"), "value")
    )


def approx_percentiles(
    df: DataFrame, value: str, by: str, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per group (rank error about n / accuracy), one aggregation."""
    qs = list(quantiles)
    est = df.groupBy(by).agg(F.percentile_approx(F.col(value), qs, accuracy).alias("_v"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return est.select(by, F.inline(zipped))


def approx_distinct(df: DataFrame, column: str, by: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values of ``column`` per group.

    The default relative standard deviation of 1% (16K registers, a few
    kilobytes per group) keeps a 6% error bound about six deviations away.
    """
    return df.groupBy(by).agg(F.approx_count_distinct(column, rsd).alias("approx_count"))


EFFECT_GRID = tuple(round(0.01 * k, 2) for k in range(1, 16))


def power_curve(
    enriched: DataFrame,
    effects: Sequence[float] = EFFECT_GRID,
    segment: str = "fico_tier",
    z_crit: float = 1.959963984540054,
) -> DataFrame:
    """Power of the two-sided pooled z-test to detect each lift, overall and per segment.

    Uses each scope's control payment rate as the baseline and the borrowers it
    has per arm.  The test rejects when |lift / se0| > z_crit, se0 being the
    pooled standard error; under a true lift d the estimated lift is normal
    with mean d and the unpooled standard error se1.
    """
    stats = arm_sufficient_stats(with_scope(enriched, segment), ["scope"])
    p0 = unrounded_columns(["r0"])[0]
    n0 = F.col("n_control").cast("double")
    n1 = F.col("n_treatment").cast("double")
    rows = stats.select(
        F.col("scope").alias("segment"),
        p0.alias("baseline_rate"),
        F.col("n_0").alias("n_control"),
        F.col("n_1").alias("n_treatment"),
        F.explode(F.array(*[F.lit(float(e)) for e in effects])).alias("effect"),
    )
    b, d = F.col("baseline_rate"), F.col("effect")
    p1 = b + d
    pooled = safe_divide(b * n0 + p1 * n1, n0 + n1)
    se0 = F.sqrt(pooled * (F.lit(1.0) - pooled) * (safe_divide(F.lit(1.0), n0) + safe_divide(F.lit(1.0), n1)))
    se1 = F.sqrt(safe_divide(b * (F.lit(1.0) - b), n0) + safe_divide(p1 * (F.lit(1.0) - p1), n1))
    above = safe_divide(F.lit(z_crit) * se0 - d, se1)
    below = safe_divide(-F.lit(z_crit) * se0 - d, se1)
    power = (F.lit(1.0) - normal_cdf(above)) + normal_cdf(below)
    valid = (F.col("n_control") > 0) & (F.col("n_treatment") > 0) & b.isNotNull() & (p1 <= 1)
    return rows.select(
        "segment",
        "baseline_rate",
        "effect",
        "n_control",
        "n_treatment",
        F.when(valid, power).alias("power"),
    )


def sequential_readout(enriched: DataFrame, date_column: str = "cohort_date", z_final: float = 2.2414) -> DataFrame:
    """Cumulative readout per cohort month with an O'Brien-Fleming-type stopping boundary.

    Looking after every month inflates the false-positive rate of a fixed
    1.96 cut.  With information fraction t = units so far / all units, the
    boundary z_final / sqrt(t) is strict early and reaches z_final at the end;
    ``crosses_boundary`` marks the months where |z| exceeds it.  By the reflection
    principle the default, the normal quantile at 1 - 0.05 / 4, keeps the
    false-positive rate of any number of looks at 5 % or less.
    """
    month = parse_month(date_column)
    monthly = arm_sufficient_stats(enriched.where(month.isNotNull()).withColumn("cohort_month", month), ["cohort_month"])
    cum = running_stats(monthly, ["cohort_month"])
    total = Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    units = F.col("n_0") + F.col("n_1")
    lift, z = unrounded_columns(["lift", "z"])
    out = cum.select(
        "cohort_month",
        units.alias("units"),
        lift.alias("lift"),
        z.alias("z"),
        (units / F.max(units).over(total)).alias("information_fraction"),
    )
    boundary = safe_divide(F.lit(z_final), F.sqrt(F.col("information_fraction")))
    return out.withColumn("boundary", boundary).withColumn(
        "crosses_boundary", F.coalesce(F.abs(F.col("z")) > F.col("boundary"), F.lit(False))
    )


def cuped_lift(
    enriched: DataFrame,
    metric: str = "payment_made_flag",
    covariate: str = "credit_score",
    arm: str = "experiment_group",
    z_crit: float = 1.96,
) -> DataFrame:
    """Payment lift with variance reduced by a pre-treatment covariate (CUPED).

    With theta = cov(X, Y) / var(X) over both arms, the adjusted metric
    Y - theta (X - mean X) has the same expected lift (randomisation balances X)
    and a smaller variance when X predicts Y.  Rows with a NULL metric or
    covariate are left out.  One aggregation of per-arm power sums feeds all
    the arithmetic.
    """
    y = F.col(metric).cast("double")
    x = F.col(covariate).cast("double")
    both = y.isNotNull() & x.isNotNull()
    aggs = []
    for i, label in enumerate((CONTROL, TREATMENT)):
        keep = both & (F.col(arm) == label)
        aggs += [
            F.count_if(keep).alias(f"n{i}"),
            F.sum(F.when(keep, x)).alias(f"sx{i}"),
            F.sum(F.when(keep, y)).alias(f"sy{i}"),
            F.sum(F.when(keep, x * x)).alias(f"sxx{i}"),
            F.sum(F.when(keep, y * y)).alias(f"syy{i}"),
            F.sum(F.when(keep, x * y)).alias(f"sxy{i}"),
        ]
    sums = enriched.agg(*aggs)

    def c(name: str) -> Column:
        return F.col(name)

    n = c("n0") + c("n1")
    mean_x = safe_divide(c("sx0") + c("sx1"), n)
    mean_y = safe_divide(c("sy0") + c("sy1"), n)
    cov_xy = safe_divide(c("sxy0") + c("sxy1"), n) - mean_x * mean_y
    var_x = safe_divide(c("sxx0") + c("sxx1"), n) - mean_x * mean_x
    theta = safe_divide(cov_xy, var_x)

    def arm_moments(i: int) -> dict[str, Column]:
        ni = c(f"n{i}").cast("double")
        mx = safe_divide(c(f"sx{i}"), ni)
        my = safe_divide(c(f"sy{i}"), ni)
        # Sample (co)variances within the arm, divisor n - 1.
        k = safe_divide(ni, ni - 1)
        vx = (safe_divide(c(f"sxx{i}"), ni) - mx * mx) * k
        vy = (safe_divide(c(f"syy{i}"), ni) - my * my) * k
        cxy = (safe_divide(c(f"sxy{i}"), ni) - mx * my) * k
        return {"n": ni, "mx": mx, "my": my, "vy": vy, "vadj": vy - 2 * theta * cxy + theta * theta * vx}

    a0, a1 = arm_moments(0), arm_moments(1)
    lift = a1["my"] - a0["my"]
    se = F.sqrt(safe_divide(a0["vy"], a0["n"]) + safe_divide(a1["vy"], a1["n"]))
    adj_lift = lift - theta * (a1["mx"] - a0["mx"])
    adj_se = F.sqrt(safe_divide(a0["vadj"], a0["n"]) + safe_divide(a1["vadj"], a1["n"]))
    z = safe_divide(adj_lift, adj_se)
    return sums.select(
        F.lit(metric).alias("metric"),
        F.lit(covariate).alias("covariate"),
        theta.alias("theta"),
        lift.alias("lift"),
        se.alias("se"),
        adj_lift.alias("adjusted_lift"),
        adj_se.alias("adjusted_se"),
        (F.lit(1.0) - safe_divide(adj_se * adj_se, se * se)).alias("variance_reduction"),
        z.alias("adjusted_z"),
        (adj_lift - F.lit(z_crit) * adj_se).alias("ci_lower"),
        (adj_lift + F.lit(z_crit) * adj_se).alias("ci_upper"),
        F.coalesce(F.abs(z) > F.lit(z_crit), F.lit(False)).alias("significant"),
    )
