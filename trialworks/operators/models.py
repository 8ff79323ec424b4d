"""Predictive models: chances of paying and of being reached, uplift, and an adjusted payment lift.

All use Spark ML (distributed L-BFGS logistic regression over a feature
pipeline), so training runs on the executors over the whole table.  The
hold-out rule hashes the borrower id, so it ignores the label and gives the
same split on every run and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = (
    "credit_score",
    "loan_balance",
    "debt_to_income",
    "annual_income",
    "prior_delinquency",
    "high_risk_flag",
)
CATEGORICAL_FEATURES = ("fico_tier", "balance_tier", "state", "experiment_group")
MISSING_CATEGORY = "(missing)"


def held_out(key: str = "borrower_id", folds: int = 5, salt: str = "holdout") -> Column:
    """True for about one unit in ``folds``, chosen by a hash of the key alone."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(folds)) == 0


def prepare_features(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Numeric features as doubles with missing indicators; categories with an explicit missing level."""
    cols = {}
    for c in numeric:
        cols[f"f_{c}"] = F.col(c).cast("double")
        cols[f"f_{c}_missing"] = F.col(c).isNull().cast("double")
    for c in categorical:
        cols[f"c_{c}"] = F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY))
    return df.withColumns(cols)


def feature_pipeline(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    label: str = "label",
    reg_param: float = 0.001,
) -> Pipeline:
    """Impute, one-hot encode and fit a logistic regression (which standardises internally)."""
    num_in = [f"f_{c}" for c in numeric]
    num_out = [f"i_{c}" for c in numeric]
    indexer = StringIndexer(
        inputCols=[f"c_{c}" for c in categorical], outputCols=[f"x_{c}" for c in categorical], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"x_{c}" for c in categorical], outputCols=[f"o_{c}" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=num_out + [f"f_{c}_missing" for c in numeric] + [f"o_{c}" for c in categorical],
        outputCol="features",
    )
    return Pipeline(
        stages=[
            Imputer(inputCols=num_in, outputCols=num_out, strategy="mean"),
            indexer,
            encoder,
            assembler,
            LogisticRegression(featuresCol="features", labelCol=label, regParam=reg_param, maxIter=50, tol=1e-6),
        ]
    )


def without_unseen(data: DataFrame, train: DataFrame, by: Sequence[str] = (), numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """``data`` with 0 for each numeric feature that has no value in ``train``, or in one of its groups.

    Such a feature has no mean to fill gaps with; its missing indicator stays.
    """
    counts = train.groupBy(*by).agg(*(F.count(f"f_{c}").alias(c) for c in numeric)).agg(*(F.min(c).alias(c) for c in numeric)).first()
    return data.withColumns({f"f_{c}": F.lit(0.0) for c in numeric if not counts[c]})


def positive_probability(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    """Score ``df`` with ``model`` and keep the probability of the positive class as ``output``."""
    return model.transform(df).withColumn(output, vector_to_array(F.col("probability"))[1])


def payment_propensity(
    enriched: DataFrame,
    label: str = "payment_made_flag",
    key: str = "borrower_id",
) -> DataFrame:
    """Each borrower's probability of paying, from a model trained on four fifths of them.

    Rows with a NULL label are scored but not trained on.  Output: key,
    probability in [0, 1], held_out.
    """
    data = prepare_features(enriched).withColumns(
        {"label": F.col(label).cast("double"), "held_out": held_out(key)}
    )
    trained_on = ~F.col("held_out") & F.col("label").isNotNull()
    data = without_unseen(data, data.where(trained_on))
    train = data.where(trained_on).persist()
    try:
        model = feature_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = positive_probability(model, data, "probability")
    return scored.select(key, "probability", "held_out")


def two_model_uplift(
    enriched: DataFrame,
    label: str = "payment_made_flag",
    arm: str = "experiment_group",
    key: str = "borrower_id",
    control: str = "control",
    treatment: str = "treatment",
    reg_param: float = 0.01,
) -> DataFrame:
    """Per-borrower uplift: P(pay | treated, x) - P(pay | control, x), one model per arm.

    Each model is trained on its arm's borrowers outside the hold-out fifth and
    scores every borrower, so each borrower gets both potential outcomes.  Each
    arm sees only half the data, so the models are regularised more strongly
    than the propensity model to keep per-borrower differences from chasing noise.
    """
    features = [c for c in CATEGORICAL_FEATURES if c != arm]
    data = prepare_features(enriched, categorical=features).withColumns(
        {"label": F.col(label).cast("double"), "held_out": held_out(key)}
    )
    trained_on = ~F.col("held_out") & F.col("label").isNotNull()
    data = without_unseen(data, data.where(trained_on), [arm])
    train = data.where(trained_on).persist()
    pipe = feature_pipeline(categorical=features, reg_param=reg_param)
    try:
        m_control = pipe.fit(train.where(F.col(arm) == control))
        m_treated = pipe.fit(train.where(F.col(arm) == treatment))
    finally:
        train.unpersist()
    # Score with one model, drop its working columns, then score with the other: no join needed.
    with_control = positive_probability(m_control, data, "p_control").select(*data.columns, "p_control")
    both = positive_probability(m_treated, with_control, "p_treatment")
    return both.select(
        key,
        arm,
        "p_control",
        "p_treatment",
        (F.col("p_treatment") - F.col("p_control")).alias("uplift"),
        "held_out",
    )


REACH_NUMERIC = ("credit_score", "loan_balance", "debt_to_income", "annual_income", "prior_delinquency")
REACH_CATEGORICAL = ("experiment_group", "state")
_LARGEST_LOG_ODDS = 30.0


def reach_scores(borrowers: DataFrame, reached: str = "reached") -> DataFrame:
    """``borrowers`` with ``reach_score``, the estimated log-odds that outreach reaches them.

    Learned from what was known before the outreach, never from outcomes.  Scores are held between
    -30 and 30, which only matters if all borrowers were reached or none, and rounded, so that
    borrowers who are alike have the same score.
    """
    data = prepare_features(borrowers, REACH_NUMERIC, REACH_CATEGORICAL).withColumn("label", F.col(reached).cast("double"))
    if data.isEmpty():
        return borrowers.withColumn("reach_score", F.lit(0.0))
    data = without_unseen(data, data, numeric=REACH_NUMERIC)
    scored = feature_pipeline(REACH_NUMERIC, REACH_CATEGORICAL).fit(data).transform(data)
    score = F.greatest(F.lit(-_LARGEST_LOG_ODDS), F.least(F.lit(_LARGEST_LOG_ODDS), vector_to_array("rawPrediction")[1]))
    return scored.select(*borrowers.columns, F.round(score, 9).alias("reach_score"))


def cross_fitted_effects(
    enriched: DataFrame, folds: int = 5, label: str = "payment_made_flag", arm: str = "experiment_group", control: str = "control", treatment: str = "treatment"
) -> DataFrame:
    """Each borrower's predicted payment in both arms and contribution to the adjusted lift.

    Borrowers are dealt into ``folds`` by their id, and one model per arm and fold is trained on
    the other folds, so no borrower is predicted by a model that saw them.  A contribution adds
    to the predicted difference what the prediction missed in the borrower's own arm, weighted by
    the arm's share; the average stays right even if the models are poor.  Without training rows
    the prediction is one half.  There are no rows if an arm has no borrowers.
    """
    features = [c for c in CATEGORICAL_FEATURES if c != arm]
    fold = (F.pmod(F.xxhash64(F.lit("fold"), "borrower_id"), F.lit(folds)) + 1).cast("int")
    data = prepare_features(enriched.where(F.col(label).isNotNull()), categorical=features).withColumns({"label": F.col(label).cast("double"), "fold": fold})
    known = data.groupBy(arm, "fold").agg(F.count("*").alias("rows"), *(F.count(f"f_{c}").alias(c) for c in NUMERIC_FEATURES)).collect()  # one row for each arm and fold
    others = lambda name, fold, column: sum(r[column] for r in known if r[arm] == name and r["fold"] != fold)
    training = [(name, k) for k in range(1, folds + 1) for name in (control, treatment) if others(name, k, "rows")]
    unseen = [c for c in NUMERIC_FEATURES if any(not others(name, k, c) for name, k in training)]
    data = data.withColumns({f"f_{c}": F.lit(0.0) for c in unseen}).persist()

    def fit(which: tuple[str, int]) -> PipelineModel:
        return feature_pipeline(categorical=features, reg_param=0.01).fit(data.where((F.col(arm) == which[0]) & (F.col("fold") != which[1])))

    with ThreadPoolExecutor(4) as pool:
        models = dict(zip(training, pool.map(inheritable_thread_target(enriched.sparkSession)(fit), training)))
    data.unpersist()

    def predicted(k: int) -> DataFrame:
        rows = data.where(F.col("fold") == k)
        for name, output in ((control, "p_control"), (treatment, "p_treatment")):
            scored = positive_probability(models[name, k], rows, output) if (name, k) in models else rows.withColumn(output, F.lit(0.5))
            rows = scored.select(*rows.columns, output)
        return rows.select("borrower_id", "fold", arm, "label", "p_control", "p_treatment")

    sizes = {name: sum(r["rows"] for r in known if r[arm] == name) for name in (control, treatment)}
    rows = reduce(DataFrame.unionByName, map(predicted, range(1, folds + 1))).where(F.lit(all(sizes.values())))
    share = sizes[treatment] / max(1, sum(sizes.values()))
    missed = F.when(F.col(arm) == treatment, (F.col("label") - F.col("p_treatment")) / (share or 1)).otherwise((F.col("p_control") - F.col("label")) / (1 - share or 1))
    return rows.select("borrower_id", "fold", "p_control", "p_treatment", (F.col("p_treatment") - F.col("p_control") + missed).alias("contribution"))
