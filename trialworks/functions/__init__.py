"""Column expressions: number parsing, tiers, hashing and distribution tails."""

from trialworks.functions.columns import (
    balance_tier,
    band,
    chi_square_1df_p,
    fico_bucket,
    fico_tier,
    hash_uniform,
    is_unparseable,
    minimum_detectable_effect,
    normal_upper_tail,
    normalise_label,
    parse_month,
    parse_number,
    parse_percent,
    required_n_per_arm,
    round_half_away,
    safe_divide,
    two_sided_p,
)

__all__ = [
    "balance_tier",
    "band",
    "chi_square_1df_p",
    "fico_bucket",
    "fico_tier",
    "hash_uniform",
    "is_unparseable",
    "minimum_detectable_effect",
    "normal_upper_tail",
    "normalise_label",
    "parse_month",
    "parse_number",
    "parse_percent",
    "required_n_per_arm",
    "round_half_away",
    "safe_divide",
    "two_sided_p",
]
