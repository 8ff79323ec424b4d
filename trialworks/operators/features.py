"""Row-level features: tiers, effective recovery, risk flag and rule scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.functions.columns import balance_tier, fico_tier
from trialworks.schemas import ENRICHED_COLUMNS, TREATMENT


def gate_value(value: str, flag: str) -> Column:
    """``value`` when ``flag`` is 1, otherwise (NULL flag included) 0."""
    return F.when(F.col(flag) == 1, F.col(value)).otherwise(F.lit(0.0))


def any_rule_flag(rules: Sequence[Column]) -> Column:
    """1 when any rule is true, else 0; a rule whose result is unknown counts as false."""
    cond = F.lit(False)
    for r in rules:
        cond = cond | F.coalesce(r, F.lit(False))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


# Rules of the high-risk flag: score below 620, debt-to-income above 35, more than 2 prior delinquencies.
HIGH_RISK_RULES = (
    ("credit_score", "<", 620),
    ("debt_to_income", ">", 35),
    ("prior_delinquency", ">", 2),
)


def high_risk_flag() -> Column:
    """1 when score < 620, debt-to-income > 35 or more than 2 prior delinquencies, else 0."""
    rules = [F.col(c) < v if op == "<" else F.col(c) > v for c, op, v in HIGH_RISK_RULES]
    return any_rule_flag(rules)


def enrich_events(staged: DataFrame) -> DataFrame:
    """Intermediate layer: staged borrowers with tiers, effective recovery and risk flag.

    One narrow projection; ``loan_status`` and ``int_rate`` are not carried.
    """
    added = {
        "fico_tier": fico_tier("credit_score"),
        "balance_tier": balance_tier("loan_balance"),
        "effective_recovery": gate_value("recovery_amount", "payment_made_flag"),
        "high_risk_flag": high_risk_flag(),
    }
    return staged.select(*[added[c].alias(c) if c in added else F.col(c) for c in ENRICHED_COLUMNS])


def score_rules(
    base: float | Column,
    rules: Sequence[tuple[Column, float]],
    clamp: tuple[float, float],
    override: tuple[Column, float] | None = None,
) -> Column:
    """Additive rule scorecard: base plus each rule's weight when it holds, clamped.

    Weights are added in the order given (floating-point addition is not
    associative).  ``override`` replaces the score when its condition holds,
    bypassing the clamp.
    """
    score = base if isinstance(base, Column) else F.lit(float(base))
    for cond, weight in rules:
        score = score + F.when(F.coalesce(cond, F.lit(False)), F.lit(float(weight))).otherwise(F.lit(0.0))
    lo, hi = clamp
    score = F.least(F.greatest(score, F.lit(float(lo))), F.lit(float(hi)))
    if override is not None:
        cond, value = override
        score = F.when(F.coalesce(cond, F.lit(False)), F.lit(float(value))).otherwise(score)
    return score


def payment_scorecard(
    tier: str = "fico_tier", arm: str = "experiment_group", balance: str = "loan_balance"
) -> Column:
    """Payment probability rules: 0.40; +0.15 Prime or +0.07 Near-Prime; +0.08 treatment;
    -0.05 for a balance above 20,000; clamped to [0.05, 0.95]."""
    return score_rules(
        0.40,
        [
            (F.col(tier) == "Prime", 0.15),
            (F.col(tier) == "Near-Prime", 0.07),
            (F.col(arm) == TREATMENT, 0.08),
            (F.col(balance) > 20000, -0.05),
        ],
        (0.05, 0.95),
    )


def severe_scorecard(
    tier: str = "fico_tier", arm: str = "experiment_group", paid: str = "payment_made_flag"
) -> Column:
    """Severe-roll probability rules: 0.02 for payers (bypassing the clamp); otherwise
    0.30; +0.15 Subprime; -0.03 treatment; clamped to [0.05, 0.90]."""
    return score_rules(
        0.30,
        [
            (F.col(tier) == "Subprime", 0.15),
            (F.col(arm) == TREATMENT, -0.03),
        ],
        (0.05, 0.90),
        override=(F.col(paid) == 1, 0.02),
    )


def rule_scorecard_probabilities(enriched: DataFrame) -> DataFrame:
    """Each borrower's payment and severe-roll probabilities from the rule scorecards."""
    return enriched.select(
        "borrower_id",
        payment_scorecard().alias("pay_probability"),
        severe_scorecard().alias("severe_probability"),
    )
