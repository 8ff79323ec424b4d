"""Quality rules on text statistics, and robust multivariate outliers among them.

The usual range of a text's statistics differs between languages and sources.  For each
(language, source) the minimum covariance determinant estimate finds the centre and spread
of the tightest half of the texts, which bad texts can't shift.  A text is rejected when its
transformed statistics lie too far from there by Mahalanobis distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialworks.llm.storage import stored

GROUP = ("lang", "source")
#: The transformed statistics, each with the smallest standard deviation that it is given.
VECTOR = {
    "sqrt(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.1,
    "sqrt(n_repeat_words / n_words)": 0.12,
}
#: Chi-square quantiles for four statistics: the median, and the cut-off at 0.9999.
MEDIAN, CUTOFF = 3.357, 23.513
_P = range(len(VECTOR))
_PAIRS = [(i, j) for i in _P for j in range(i + 1)]


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with the statistics of their whole texts, without the texts.

    The 3-word windows of a text are hashed and sorted together with their place, so that
    equal ones meet.  One long holds both: the place takes as many values as there are
    windows, the hash the rest.
    """
    rows = documents.select("doc_id", "lang", "source", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.selectExpr(
        "doc_id", "lang", "source",
        r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '') as words",
        r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]') as lines",
        r"cast(length(regexp_replace(text, '[^#*$%&|<>]+', '')) as long) as n_symbols",
    ).selectExpr(
        "doc_id", "lang", "source", "cast(size(words) as long) as n_words", "cast(length(array_join(words, '')) as long) as word_chars", "n_symbols",
        "cast(size(lines) as long) as n_lines", "cast(size(lines) - size(array_distinct(lines)) as long) as n_dup_lines",
        """aggregate(
             transform(array(sort_array(transform(slice(words, 1, greatest(0, size(words) - 2)), (w, i) ->
               pmod(xxhash64(w, words[i + 1], words[i + 2]), 4611686018427387904 div size(words)) * size(words) + i))),
               keys -> transform(array(filter(keys, (k, i) -> k div size(words) = get(keys, i + 1) div size(words))),
                 again -> if(size(again) = 0, again, sort_array(transform(
                   array_union(again, filter(keys, (k, i) -> i > 0 and k div size(words) = get(keys, i - 1) div size(words))),
                   k -> k % size(words)))))[0])[0],
             named_struct('n', 0L, 'covered', -1L),
             (s, at) -> named_struct('n', s.n + 3 - greatest(0L, s.covered - at + 1), 'covered', at + 2), s -> s.n) as n_repeat_words""",
    )


def _factored(estimates: DataFrame) -> DataFrame:
    """The estimates, stored, with the Cholesky factors of their spread and its log determinant."""
    for i, j in _PAIRS:
        left = F.col(f"spread{i}{j}") - sum((F.col(f"root{i}{k}") * F.col(f"root{j}{k}") for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"root{i}{j}", F.sqrt(F.greatest(left, F.lit(1e-12))) if i == j else left / F.col(f"root{j}{j}"))
    estimates = estimates.withColumn("determinant", sum((F.log(f"root{i}{i}") for i in _P), F.lit(0.0)))
    return stored(estimates.drop(*(f"spread{i}{j}" for i, j in _PAIRS)), "estimates")


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Every row once for each estimate of its group, with its squared Mahalanobis distance."""
    names = {c: f"of_{c}" for c in GROUP}
    joined = rows.join(estimates.withColumnsRenamed(names), [rows[c].eqNullSafe(F.col(names[c])) for c in GROUP])
    solved: list[Column] = []
    for i in _P:
        solved.append((F.col(f"x{i}") - F.col(f"centre{i}") - sum((F.col(f"root{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))) / F.col(f"root{i}{i}"))
    return joined.withColumn("distance", sum((y * y for y in solved), F.lit(0.0)))


def _halves(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """The estimates, stored, with the median distance of their group's rows."""
    medians = _with_distance(rows, estimates).groupBy(*GROUP, "start").agg(F.percentile_approx("distance", 0.5).alias("median"))
    medians = medians.toDF("of_lang", "of_source", "of_start", "median")
    same = [estimates[c].eqNullSafe(F.col(f"of_{c}")) for c in (*GROUP, "start")]
    return stored(estimates.join(medians, same).drop("of_lang", "of_source", "of_start"), "estimates")


def robust_estimates(rows: DataFrame, steps: int = 5) -> DataFrame:
    """Centre and spread of x0, x1, ... for each group, by minimum covariance determinant.

    ``rows`` has the group's columns and the statistics.  There are two starts: medians with
    the median absolute deviations, and means with covariances.  Each step re-estimates
    from the half of the rows that lay nearest.  Of the two results the one with the smaller
    determinant stays.  Only one row for each group and start leaves a step.
    """
    floors = [low * low for low in VECTOR.values()]
    spread = [(F.covar_pop(f"x{i}", f"x{j}") + (floors[i] if i == j else 0.0)).alias(f"spread{i}{j}") for i, j in _PAIRS]
    moments = [*(F.avg(f"x{i}").alias(f"centre{i}") for i in _P), *spread]
    medians = rows.groupBy(*GROUP).agg(*(F.percentile_approx(f"x{i}", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}") for i in _P))
    robust = medians.select(
        *GROUP, F.lit(0).alias("start"), *(F.col(f"q{i}")[1].alias(f"centre{i}") for i in _P),
        *((F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + floors[i] if i == j else F.lit(0.0)).alias(f"spread{i}{j}") for i, j in _PAIRS),
    )
    estimates = robust.unionByName(rows.groupBy(*GROUP).agg(F.lit(1).alias("start"), *moments))
    for _ in range(steps):
        near = _with_distance(rows, _halves(rows, _factored(estimates))).filter("distance <= median")
        estimates = near.groupBy(*GROUP, "start").agg(*moments)
    measured = _halves(rows, _factored(estimates))
    best = measured.groupBy(*GROUP).agg(F.min_by(F.struct(*measured.drop(*GROUP).columns), F.struct("determinant", "start")).alias("best"))
    return stored(best.select(*GROUP, "best.*"), "estimates")


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Text statistics, the base rule and the outlier verdict for every row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in 3-word windows that the text has more than once), ``base_failed``, ``distance`` and
    ``kept``.  Words are split at ASCII white space.  A text fails the base rule with fewer
    than 50 words, or when over half of them are repeated.  All others are compared with the
    texts of their language and source that pass it too; a text beyond the cut-off is not kept.

    A null or blank text has no words and fails.  Rows without language or source form
    groups of their own.  Repeated rows get the same verdict.  Other columns are ignored.
    """
    failed = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    rows = stored(text_statistics(documents).withColumn("base_failed", F.expr(failed)), "text_statistics")
    passed = rows.filter("not base_failed").withColumns({f"x{i}": F.expr(x) for i, x in enumerate(VECTOR)})
    judged = _with_distance(passed, robust_estimates(passed)).withColumn("kept", F.col("distance") <= CUTOFF * F.greatest(F.lit(1.0), F.col("median") / MEDIAN))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, "distance", "kept").unionByName(rows.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
