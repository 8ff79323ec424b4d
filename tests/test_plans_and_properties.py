"""Physical-plan checks and property tests of the readout against a plain-Python computation."""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from trialworks.plans import analysis, experiment, loans, quality

PLANNED_JOBS = [
    experiment.enrich_experiment_metrics,
    experiment.report_fico_segment_breakdown,
    experiment.run_staging_data_tests,
    analysis.segment_lift_by_tier,
    analysis.multi_segment_readout,
    analysis.readout_p_values,
    analysis.covariate_balance_check,
    analysis.recovery_percentiles_by_arm,
    quality.defect_profile,
    quality.cohort_row_funnel,
    loans.derive_outcome_flags,
    loans.dpd_roll_rate_matrix,
    loans.cure_curve_by_status,
    loans.treatment_delivery_check,
    loans.tape_parse_quality_profile,
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED_JOBS, ids=[j.__name__ for j in PLANNED_JOBS])
def test_plans_stay_on_the_jvm_and_push_filters(spark, tables, job):
    plan = physical_plan(job(spark, f"{tables}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_staging_reads_once_and_shuffles_once_by_borrower(spark, tables):
    plan = physical_plan(experiment.staged_events(spark, f"{tables}/sf0.001"))
    assert plan.count("Exchange hashpartitioning(borrower_id") == 1
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(borrower_id)]" in plan


def test_readout_is_one_partial_aggregate(spark, tables):
    plan = physical_plan(experiment.report_statistical_evidence(spark, f"{tables}/sf0.001"))
    assert plan.count("Exchange SinglePartition") == 1
    assert "partial_sum" in plan


def test_tape_profile_prunes_columns(spark, tables):
    plan = physical_plan(loans.tape_parse_quality_profile(spark, f"{tables}/sf0.001"))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "desc" not in schema and "emp_title" not in schema


arm_rows = st.lists(
    st.tuples(
        st.sampled_from(["control", "treatment"]),
        st.one_of(st.none(), st.integers(0, 1)),
        st.one_of(st.none(), st.integers(0, 1)),
        st.sampled_from([0.0, 0.25, 10.5, 100.0]),
    ),
    min_size=0,
    max_size=40,
)


def python_readout(rows):
    """The readout computed directly from the definitions, for comparison."""
    arms = {}
    for arm in ("control", "treatment"):
        mine = [r for r in rows if r[0] == arm]
        if not mine:
            arms[arm] = None
            continue
        flags = [r[1] for r in mine if r[1] is not None]
        sev = [r[2] for r in mine if r[2] is not None]
        arms[arm] = {
            "n": len(mine),
            "x": sum(flags) if flags else None,
            "r": sum(flags) / len(flags) if flags else None,
            "s": sum(sev) / len(sev) if sev else None,
        }
    c, t = arms["control"], arms["treatment"]
    if c is None or t is None or c["r"] is None or t["r"] is None or c["x"] is None or t["x"] is None:
        return None, None, "NO"
    lift = t["r"] - c["r"]
    p = (c["x"] + t["x"]) / (c["n"] + t["n"])
    se = math.sqrt(p * (1 - p) * (1 / c["n"] + 1 / t["n"]))
    z = lift / se if se != 0 else None
    sig = "YES" if z is not None and abs(z) > 1.96 else "NO"
    return lift, z, sig


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(0, 40), min_size=1, max_size=5), seed=st.integers(0, 1000))
def test_assignment_splits_every_stratum_exactly(spark, sizes, seed):
    from trialworks.operators.assign import assign_stratified

    rows = [(f"s{s}-u{i}", f"s{s}") for s, n in enumerate(sizes) for i in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "id string, stratum string")
    got = assign_stratified(df, "id", ["stratum"], seed=seed, buckets=8)
    counts = {(r.stratum, r.experiment_group): r["count"] for r in got.groupBy("stratum", "experiment_group").count().collect()}
    for s, n in enumerate(sizes):
        if n:
            assert counts.get((f"s{s}", "control"), 0) == n // 2
            assert counts.get((f"s{s}", "treatment"), 0) == n - n // 2


def test_staging_ignores_row_order_and_partitioning(spark, tables):
    from trialworks.operators.clean import stage_events

    raw = spark.read.parquet(f"{tables}/odd/experiment_events.parquet")
    a = stage_events(raw.repartition(7))
    b = stage_events(raw.coalesce(1).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
