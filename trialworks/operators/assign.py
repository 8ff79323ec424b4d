"""Randomisation: exact stratified assignment, exact seeded samples, Poisson selection.

Every draw derives from a hash of (seed, purpose, values), never from row order
or partitioning, so the same input and seed give the same result on any cluster.

Exact stratified split at scale
-------------------------------
An exact split needs each unit's rank inside its stratum by a random key.  A
window per stratum would sort a whole stratum in one task, and one stratum
(say one large state) may hold a third of all rows.  Instead each unit gets a
63-bit hash; its top bits pick one of ``buckets`` sub-buckets, so every stratum
is cut into many similar-sized pieces.  A small table of counts per (stratum,
bucket) gives each bucket's offset within its stratum; the rank of a unit is
its bucket offset plus its row number inside (stratum, bucket).  The window and
the join with the offsets share one hash partitioning on (stratum, bucket), so
the unit rows are shuffled once.  The offsets table has at most
strata x buckets rows; Spark's adaptive execution broadcasts it when it is
small at run time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.columns import fico_bucket, hash_uniform
from trialworks.schemas import CONTROL, TREATMENT


def stratum_sizes(df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Units per stratum and the exact arm sizes an equal split must produce."""
    return (
        df.groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("units"))
        .withColumn("n_control", F.floor(F.col("units") / 2).cast("long"))
        .withColumn("n_treatment", F.col("units") - F.col("n_control"))
    )


def assign_stratified(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    seed: int = 42,
    salt: str = "arm",
    buckets: int = 1024,
    output: str = "experiment_group",
    control: str = CONTROL,
    treatment: str = TREATMENT,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add ``output``: in each stratum of n units exactly floor(n/2) get ``control``.

    ``stored`` may hold units assigned earlier (the strata columns and ``output``).  They
    count towards n and towards its controls, and keep their arms.

    Which units get which arm is pseudo-random from ``seed``: ranks follow a hash
    of (seed, salt, key), ties broken by the key.  Keys must be unique and
    non-NULL; NULL stratum values form their own stratum.
    """
    bits = max(1, int(math.log2(buckets)))
    h = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col(key)), 1)
    keyed = df.withColumns(
        {
            "_stratum": F.struct(*[F.col(s) for s in strata]),
            "_h": h,
        }
    ).withColumn("_b", F.shiftright(F.col("_h"), 63 - bits))
    counts = keyed.groupBy("_stratum", "_b").agg(F.count(F.lit(1)).alias("_c"))
    in_stratum = Window.partitionBy("_stratum")
    before = in_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_stratum",
        "_b",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(in_stratum).alias("_n"),
    )
    quota = F.floor(F.col("_n") / 2)
    if stored is not None:
        stratum = F.struct(*[F.col(s) for s in strata]).alias("_stratum")
        earlier = stored.groupBy(stratum).agg(F.count(F.lit(1)).alias("_units"), F.count_if(F.col(output) == control).alias("_controls"))
        offsets = offsets.join(earlier, "_stratum", "left").fillna(0, ["_units", "_controls"])
        quota = F.floor((F.col("_n") + F.col("_units")) / 2) - F.col("_controls")
    ranked = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_stratum", "_b").orderBy("_h", key))
    )
    joined = ranked.join(offsets, ["_stratum", "_b"])
    arm = F.when(F.col("_offset") + F.col("_r") <= quota, F.lit(control)).otherwise(F.lit(treatment))
    return joined.withColumn(output, arm).drop("_stratum", "_b", "_h", "_r", "_offset", "_n", "_units", "_controls")


def with_fico_bucket(df: DataFrame, score: str = "fico_range_low", output: str = "fico_bucket") -> DataFrame:
    """Add the assignment stratum of a parsed score column."""
    return df.withColumn(output, fico_bucket(score))


def draw_flag(probability: Column, key: str, seed: int = 42, salt: str = "select") -> Column:
    """1 with the given probability, else 0, independently per key and reproducibly."""
    return (hash_uniform(key, seed, salt) < probability).cast("int")


def exact_sample(df: DataFrame, n: int, seed: int = 1, salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, each row position equally likely.

    Repeated rows are separate positions.  Rows are first collapsed into
    distinct rows with their copy count c (a partial aggregate, so a row with
    very many copies never sits in one task).  Each distinct row then emits the
    k smallest of c uniform keys for k up to min(c, n), drawn as exact order
    statistics (sums of exponential spacings, seeded by the row's content), and
    the n smallest keys overall are kept with a top-n that never sorts the table.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    k_max = F.least(F.col("_c"), F.lit(int(n)))
    row_seed = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in cols])

    def spacing(j: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64(row_seed, j), 11).cast("double") / F.lit(float(2**53))
        return -F.log1p(-u) / (F.col("_c") - j + 1).cast("double")

    cumulative = F.aggregate(
        F.sequence(F.lit(1).cast("long"), k_max.cast("long")),
        F.array().cast("array<double>"),
        lambda acc, j: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + spacing(j))),
    )
    candidates = distinct_rows.select(*cols, F.explode(cumulative).alias("_s"))
    # 1 - exp(-S) is increasing in S, so ordering by S orders the uniform keys.
    return candidates.orderBy("_s", *cols).limit(int(n)).select(*cols)


def poisson_selection(
    df: DataFrame, probability: Column, key: str = "borrower_id", seed: int = 42
) -> DataFrame:
    """Each row selected independently with its own probability (Poisson sampling)."""
    return df.select(key, probability.alias("probability")).withColumn(
        "selected", draw_flag(F.col("probability"), key, seed, "poisson")
    )
