"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from trialworks.operators.clean import dedupe_events
from trialworks.plans.experiment import enriched_events, raw_events, staged_events
from trialworks.schemas import RAW_EVENT_COLUMNS, RAW_EVENT_SCHEMA

TABLES = ("experiment_events", "loan_tape", "servicing_events", "event_corrections", "outreach_contacts")


#: Layers that some reference queries start from, as the library builds them.
LAYERS = {
    "newest_events": lambda spark, folder: dedupe_events(raw_events(spark, folder)),
    "staged": staged_events,
    "enriched": enriched_events,
}


def duck_result(folder: str, sql: str, spark: SparkSession | None = None) -> pd.DataFrame:
    """The result of ``sql`` over the input tables, and with ``spark`` over the layers it names."""
    con = duckdb.connect()
    if spark:
        for name in LAYERS:
            if re.search(rf"\b{name}\b", sql):
                con.register(name, LAYERS[name](spark, folder).toArrow())
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def _key(row: tuple):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", round(v, 6) if isinstance(v, float) else v) for v in row)


def _equal(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9) -> None:
    """Same columns and the same bag of rows (or sequence, when ``ordered``), floats within ``tol``."""
    cols, got = spark_rows(actual)
    assert cols == list(expected.columns), f"columns {cols} != {list(expected.columns)}"
    want = rows_of(expected)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: [str(x) for x in _key(r)])
        want = sorted(want, key=lambda r: [str(x) for x in _key(r)])
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_equal(a, b, tol) for a, b in zip(g, w)), f"row {g} != {w}"


def raw_rows(spark, rows):
    """Raw experiment rows from partial dicts (missing columns are NULL)."""
    full = [tuple(r.get(c) for c in RAW_EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_EVENT_SCHEMA)


def base(**kw):
    row = {
        "borrower_id": "1",
        "loan_balance": 5000.0,
        "loan_status": "Late (16-30 days)",
        "credit_score": 700.0,
        "cohort_date": "Dec-2018",
        "experiment_group": "control",
        "payment_made_flag": 1,
        "rolled_to_severe": 0,
    }
    row.update(kw)
    return row
