"""Analysis jobs over the enriched borrower table: segments, tests, power and distributions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialworks.functions.columns import fico_tier
from trialworks.operators import inference
from trialworks.operators.models import cross_fitted_effects, payment_propensity, two_model_uplift
from trialworks.operators.outreach import lift_by_channel, matched_reach, sequence_outcomes
from trialworks.operators.readout import Z_CRIT, ab_results, arm_statistics as arm_statistics_of
from trialworks.operators.resample import bootstrap_mean_difference
from trialworks.operators.summaries import daily_summaries, readout_for_ranges
from trialworks.plans.experiment import enriched_events, raw_events, staged_events
from trialworks.sources.storage import storage_root, write_table
from trialworks.sources.tables import read_table

#: The months of the outreach, and all of them together.
REPORTED_RANGES = (
    (date(2019, 1, 1), date(2019, 1, 31)),
    (date(2019, 2, 1), date(2019, 2, 28)),
    (date(2019, 3, 1), date(2019, 3, 31)),
    (date(2019, 1, 1), date(2019, 3, 31)),
)


def arm_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-arm size, conversions, severe count, rates and recovery, unrounded."""
    return arm_statistics_of(enriched_events(spark, folder))


def segment_lift_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """The full 19-column readout per credit tier, in one aggregation."""
    return ab_results(enriched_events(spark, folder), by=["fico_tier"])


def multi_segment_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Readouts for every segment of five dimensions plus the overall row, in one pass."""
    return inference.multi_segment_readout(enriched_events(spark, folder))


def lift_consistency_across_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tests that the payment lift is the same in every credit tier, and combines the tiers' lifts."""
    return inference.lift_consistency(enriched_events(spark, folder))


def lift_by_outreach_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lift among the borrowers that each contact channel reached (a description, not an effect)."""
    columns = ["n_ctrl", "n_trt", "conv_ctrl", "conv_trt", "payment_rate_control", "payment_rate_treatment", "absolute_lift", "z_score"]
    lifts = lift_by_channel(enriched_events(spark, folder), read_table(spark, folder, "outreach_contacts"))
    return lifts.select("channel", *columns, "statistically_significant", "ci_lower", "ci_upper")


def contact_sequence_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Payment, severe rate and recovery by arm and sequence of contacts that reached a borrower (a description)."""
    return sequence_outcomes(enriched_events(spark, folder), read_table(spark, folder, "outreach_contacts"))


def readout_for_date_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts, borrowers and payments per arm for each reported range of days, from stored daily summaries."""
    summaries = daily_summaries(enriched_events(spark, folder), read_table(spark, folder, "outreach_contacts"))
    return readout_for_ranges(write_table(spark, summaries, storage_root(spark), "outreach", "daily_summaries"), REPORTED_RANGES)


def matched_reach_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers whom outreach didn't reach, each with a similar one whom it did; totals per arm are stored."""
    root = storage_root(spark)
    rows = write_table(spark, matched_reach(enriched_events(spark, folder), read_table(spark, folder, "outreach_contacts")), root, "outreach", "matched_borrowers")
    totals = rows.where("not reached").groupBy("experiment_group").agg(
        F.count("match_id").alias("matched_pairs"), F.count_if(F.col("match_id").isNull()).alias("unmatched_borrowers"), F.avg("payment_gap").alias("average_payment_gap")
    )
    write_table(spark, totals, root, "outreach", "matched_reach_totals")
    return rows


def model_adjusted_payment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each borrower's contribution to the payment lift adjusted by models; the lift and its interval are stored."""
    root = storage_root(spark)
    rows = write_table(spark, cross_fitted_effects(enriched_events(spark, folder)), root, "marts", "adjusted_lift_contributions")
    lift = rows.agg(F.avg("contribution").alias("adjusted_lift"), F.try_divide(F.stddev_samp("contribution"), F.sqrt(F.count("*"))).alias("standard_error"))
    margin = Z_CRIT * F.col("standard_error")
    write_table(spark, lift.select("*", (F.col("adjusted_lift") - margin).alias("ci_lower"), (F.col("adjusted_lift") + margin).alias("ci_upper")), root, "marts", "adjusted_payment_lift")
    return rows


def readout_p_values(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sided p-value of the pooled z-test, overall and per credit tier."""
    return inference.readout_p_values(enriched_events(spark, folder))


def holm_adjusted_segment_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tier p-values with Holm's step-down adjustment at a 5% family level."""
    return inference.holm_adjusted_significance(enriched_events(spark, folder))


def guardrail_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Severe-roll rates per arm, their difference, the 5% relative limit and pass or fail."""
    return inference.guardrail_delta(enriched_events(spark, folder))


def required_sample_size(spark: SparkSession, folder: str) -> DataFrame:
    """Units per arm needed for an 8-point lift at 5% two-sided and 80% power, per tier."""
    return inference.required_sample_size(enriched_events(spark, folder), effect=0.08)


def minimum_detectable_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest payment lift each tier can detect at 5% two-sided and 80% power with the borrowers it has."""
    return inference.minimum_detectable_lift(enriched_events(spark, folder))


def economic_impact_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Recovered dollars per arm and the treatment's increment, per credit tier."""
    return inference.economic_impact_by_segment(enriched_events(spark, folder))


def unpooled_interval_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lift with the unpooled standard error for z and the 95% interval."""
    return inference.unpooled_interval_readout(enriched_events(spark, folder))


def multi_metric_readout(spark: SparkSession, folder: str) -> DataFrame:
    """Payment, severe-roll and recovery tested side by side, one row each."""
    return inference.multi_metric_readout(enriched_events(spark, folder))


def recovery_welch_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch test and interval for the difference in mean effective recovery."""
    return inference.recovery_welch_test(enriched_events(spark, folder))


def covariate_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised mean differences of pre-treatment covariates between arms."""
    return inference.covariate_balance(enriched_events(spark, folder))


def sample_ratio_mismatch_check(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of staged arm sizes against the designed 50/50 split, overall and per tier."""
    staged = staged_events(spark, folder).withColumn("fico_tier", fico_tier("credit_score"))
    return inference.sample_ratio_mismatch(staged)


def assignment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Arm counts, treatment share and imbalance per credit tier among staged borrowers."""
    staged = staged_events(spark, folder).withColumn("fico_tier", fico_tier("credit_score"))
    return inference.assignment_balance(staged)


def cumulative_readout_by_cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    """The readout after each cohort month over all borrowers of that month and earlier."""
    return inference.cumulative_readout(enriched_events(spark, folder))


def recovery_percentiles_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank percentiles of effective recovery per arm."""
    return inference.exact_percentiles(enriched_events(spark, folder), "effective_recovery", "experiment_group")


def approx_recovery_quantiles_by_arm(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of effective recovery per arm (one streaming-friendly sketch per arm)."""
    return inference.approx_percentiles(enriched_events(spark, folder), "effective_recovery", "experiment_group")


def approx_distinct_borrowers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct borrowers per state over the raw table."""
    est = inference.approx_distinct(raw_events(spark, folder), "borrower_id", "state")
    return est.select("state", F.col("approx_count").alias("approx_borrowers"))


def payment_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged borrower's probability of paying, from a logistic model with a hashed hold-out fifth."""
    return payment_propensity(enriched_events(spark, folder))


def uplift_model_by_borrower(spark: SparkSession, folder: str) -> DataFrame:
    """Per-borrower treatment effect on the chance of paying, from one model per arm."""
    return two_model_uplift(enriched_events(spark, folder))


def bootstrap_recovery_lift_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Poisson-bootstrap interval for the difference in mean effective recovery between arms."""
    return bootstrap_mean_difference(enriched_events(spark, folder), "effective_recovery")


def power_curve_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Power to detect payment lifts of 1 to 15 points, overall and per credit tier, with the borrowers at hand."""
    return inference.power_curve(enriched_events(spark, folder))


def sequential_readout_by_cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative z per cohort month against an O'Brien-Fleming-type boundary for repeated looks."""
    return inference.sequential_readout(enriched_events(spark, folder))


def cuped_adjusted_payment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Payment lift with its variance reduced by the credit score, a pre-treatment covariate."""
    return inference.cuped_lift(enriched_events(spark, folder))


def guardrail_noninferiority_test(spark: SparkSession, folder: str) -> DataFrame:
    """One-sided test that treatment's severe rate is no more than 5% worse than control's."""
    return inference.guardrail_noninferiority(enriched_events(spark, folder))
