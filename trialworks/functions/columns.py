"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from Spark
built-ins, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number: optional spaces, optional sign, digits with an optional
# fraction (or a point and digits), optional exponent, optional spaces.
PLAIN_NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# English month and year, such as 'Dec-2018'.
MONTH_FORMAT = "MMM-yyyy"


def col(c: ColumnOrName) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: ColumnOrName) -> Column:
    """Text to double when the whole text is a plain decimal number, else NULL.

    Junk such as 'n/a', 'NaN', '1d', '-' or '' gives NULL; ' 7 ' gives 7.0 and
    '1.2e4' gives 12000.0.  A bare cast would accept 'NaN' and 'Infinity'.
    """
    c = col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), F.trim(c, F.lit(" ")).try_cast("double"))


def parse_percent(c: ColumnOrName) -> Column:
    """Remove every '%', then parse; the value stays in percent ('13.5%' -> 13.5)."""
    return parse_number(F.translate(col(c), "%", ""))


def is_unparseable(c: ColumnOrName, percent: bool = False) -> Column:
    """True for non-NULL text that does not parse as a number."""
    c = col(c)
    parsed = parse_percent(c) if percent else parse_number(c)
    return c.isNotNull() & parsed.isNull()


def normalise_label(c: ColumnOrName) -> Column:
    """Lower-case and trim ordinary spaces (U+0020) at both ends; nothing else is repaired."""
    return F.trim(F.lower(col(c)), F.lit(" "))


def parse_month(c: ColumnOrName) -> Column:
    """First day of an English 'MMM-yyyy' month; NULL when unreadable."""
    return F.try_to_date(col(c), MONTH_FORMAT)


def round_half_away(c: ColumnOrName, digits: int) -> Column:
    """Round half away from zero on the decimal form of the value."""
    return F.round(col(c), digits)


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, NULL when den is 0 or NULL (ANSI-safe)."""
    return F.try_divide(col(num), col(den))


def band(
    value: ColumnOrName,
    cuts: Sequence[tuple[float, str]],
    default: str,
    missing: str | None = None,
) -> Column:
    """Label a value by the first cut it reaches (value >= cut), highest cut first.

    ``missing`` labels NULL values; when it is None a NULL falls through to ``default``.
    """
    v = col(value)
    expr = None
    if missing is not None:
        expr = F.when(v.isNull(), F.lit(missing))
    for cut, label in cuts:
        expr = F.when(v >= cut, F.lit(label)) if expr is None else expr.when(v >= cut, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Credit tiers of the enrichment layer: 750 and up Prime, 670 and up Near-Prime.
FICO_TIER_CUTS = ((750, "Prime"), (670, "Near-Prime"))
FICO_TIER_DEFAULT = "Subprime"
# Strata of the assignment: the same cuts, lower-case labels, and a stratum for a missing score.
FICO_BUCKET_CUTS = ((750, "prime"), (670, "near_prime"))
FICO_BUCKET_DEFAULT = "subprime"
FICO_BUCKET_MISSING = "unknown"
# Balance tiers: 25,000 and up, 10,000 and up, below.
BALANCE_TIER_CUTS = ((25000, "High Balance (25K+)"), (10000, "Mid Balance (10-25K)"))
BALANCE_TIER_DEFAULT = "Low Balance (<10K)"


def fico_tier(score: ColumnOrName = "credit_score") -> Column:
    """'Prime' / 'Near-Prime' / 'Subprime'; a NULL score is 'Subprime'."""
    return band(score, FICO_TIER_CUTS, FICO_TIER_DEFAULT)


def fico_bucket(score: ColumnOrName) -> Column:
    """Assignment stratum: 'prime' / 'near_prime' / 'subprime', 'unknown' for NULL."""
    return band(score, FICO_BUCKET_CUTS, FICO_BUCKET_DEFAULT, FICO_BUCKET_MISSING)


def balance_tier(balance: ColumnOrName = "loan_balance") -> Column:
    """'High Balance (25K+)' / 'Mid Balance (10-25K)' / 'Low Balance (<10K)'; a NULL balance is low."""
    return band(balance, BALANCE_TIER_CUTS, BALANCE_TIER_DEFAULT)


# Hashing -------------------------------------------------------------------

_TWO_POW_53 = float(2**53)


def hash_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Reproducible uniform draw in [0, 1) from (seed, salt, key).

    It depends only on the values, never on row order or partitioning, and a
    separate salt per purpose keeps draws for different purposes independent.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), col(key))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


# Normal distribution -------------------------------------------------------

# Coefficients of Abramowitz and Stegun (1964), formula 26.2.17 (|error| < 7.5e-8).
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_upper_tail(x: ColumnOrName) -> Column:
    """1 - Phi(|x|) for the standard normal distribution, as a column expression."""
    a = F.abs(col(x))
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * a)
    poly = t * (
        F.lit(_AS_B[0])
        + t * (F.lit(_AS_B[1]) + t * (F.lit(_AS_B[2]) + t * (F.lit(_AS_B[3]) + t * F.lit(_AS_B[4]))))
    )
    density = F.lit(_INV_SQRT_2PI) * F.exp(-a * a / F.lit(2.0))
    return density * poly


def normal_cdf(x: ColumnOrName) -> Column:
    """Phi(x), the standard normal distribution function."""
    x = col(x)
    tail = normal_upper_tail(x)
    return F.when(x >= 0, F.lit(1.0) - tail).otherwise(tail)


def two_sided_p(z: ColumnOrName) -> Column:
    """2 (1 - Phi(|z|)); NULL when z is NULL."""
    return F.lit(2.0) * normal_upper_tail(z)


def chi_square_1df_p(chi_square: ColumnOrName) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return two_sided_p(F.sqrt(col(chi_square)))


def chi_square_p(chi_square: ColumnOrName, df: ColumnOrName) -> Column:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom (1 or more).

    It starts from the tail for one or two degrees; every two more add one term.
    """
    half, df = col(chi_square) / F.lit(2.0), col(df)
    odd = df % 2 == 1
    start = F.struct(
        F.when(odd, chi_square_1df_p(chi_square)).otherwise(F.exp(-half)).alias("p"),
        (F.exp(-half) * F.when(odd, F.sqrt(half) * F.lit(2.0 / math.sqrt(math.pi))).otherwise(half)).alias("term"),
        F.when(odd, F.lit(0.5)).otherwise(F.lit(1.0)).alias("a"),
    )

    def step(acc: Column, _: Column) -> Column:
        a = acc["a"] + F.lit(1.0)
        return F.struct((acc["p"] + acc["term"]).alias("p"), (acc["term"] * half / a).alias("term"), a.alias("a"))

    return F.aggregate(F.array_repeat(F.lit(0), F.floor((df - 1) / 2).cast("int")), start, step)["p"]


# Power analysis ------------------------------------------------------------

Z_ALPHA_TWO_SIDED_5PCT = 1.959963984540054
Z_POWER_80PCT = 0.8416212335729143


def required_n_per_arm(
    p0: ColumnOrName,
    effect: ColumnOrName,
    z_alpha: float = Z_ALPHA_TWO_SIDED_5PCT,
    z_beta: float = Z_POWER_80PCT,
) -> Column:
    """Units per arm to detect ``effect`` over baseline ``p0`` (normal approximation).

    NULL when p0 is NULL or p0 + effect exceeds 1.
    """
    p0 = col(p0)
    d = col(effect)
    # p1 may exceed 1 by a rounding error when d = 1 - p0; it is held at 1 then.
    reachable = p0 + d <= F.lit(1.0 + 1e-12)
    p1 = F.least(p0 + d, F.lit(1.0))
    m = (p0 + p1) / F.lit(2.0)
    root = F.lit(z_alpha) * F.sqrt(F.lit(2.0) * m * (F.lit(1.0) - m)) + F.lit(z_beta) * F.sqrt(
        p0 * (F.lit(1.0) - p0) + p1 * (F.lit(1.0) - p1)
    )
    n = F.ceil(root * root / (d * d))
    return F.when(p0.isNotNull() & reachable & (d > 0), n.cast("long"))


def minimum_detectable_effect(
    p0: ColumnOrName,
    n: ColumnOrName,
    tolerance: float = 1e-6,
    z_alpha: float = Z_ALPHA_TWO_SIDED_5PCT,
    z_beta: float = Z_POWER_80PCT,
) -> Column:
    """Smallest effect whose required units per arm fit in ``n``, by bisection.

    The bisection runs as a Spark higher-order ``aggregate`` over a fixed number
    of steps, so it is evaluated per row on the executors.  NULL when p0 is NULL,
    n is 0 or NULL, or even the largest effect (p0 + d = 1) needs more units.
    """
    p0 = col(p0)
    n = col(n)
    hi0 = F.lit(1.0) - p0
    steps = max(1, math.ceil(math.log2(1.0 / tolerance)) + 1)

    def fits(d: Column) -> Column:
        return F.coalesce(required_n_per_arm(p0, d, z_alpha, z_beta) <= n, F.lit(False))

    def step(acc: Column, _: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
        ok = fits(mid)
        return F.struct(
            F.when(ok, acc["lo"]).otherwise(mid).alias("lo"),
            F.when(ok, mid).otherwise(acc["hi"]).alias("hi"),
        )

    searched = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.struct(F.lit(0.0).alias("lo"), hi0.alias("hi")),
        step,
    )
    return F.when(p0.isNotNull() & (n > 0) & fits(hi0), searched["hi"])
