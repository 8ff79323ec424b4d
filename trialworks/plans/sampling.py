"""Scoring and row-selection jobs: rule scorecards, exact samples, Poisson selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.operators.assign import exact_sample, poisson_selection
from trialworks.operators.features import payment_scorecard, rule_scorecard_probabilities as scorecards
from trialworks.plans.experiment import enriched_events, raw_events


def rule_scorecard_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Payment and severe-roll probabilities of each staged borrower from the rule scorecards."""
    return scorecards(enriched_events(spark, folder))


def exact_seeded_sample(spark: SparkSession, folder: str, n: int = 40, seed: int = 1) -> DataFrame:
    """Exactly n raw rows drawn without replacement, reproducible from the seed."""
    return exact_sample(raw_events(spark, folder), n, seed)


def poisson_row_selection(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Each staged borrower selected with its payment-scorecard probability."""
    return poisson_selection(enriched_events(spark, folder), payment_scorecard(), "borrower_id", seed)
