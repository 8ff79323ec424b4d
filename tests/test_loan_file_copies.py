"""Copies and conflicts in the loan file: right counts, and no move of rows that can't be either."""

from __future__ import annotations

import tempfile

import pytest

from trialworks.operators import tape
from trialworks.plans import loans
from trialworks.schemas import LOAN_TAPE_COLUMNS


def _loan_file(spark):
    """A made-up loan file: single loans, copies, two versions of one loan, a summary line and rows without an id."""
    row = dict.fromkeys(LOAN_TAPE_COLUMNS) | {"issue_d": "Dec-2018", "addr_state": "CA", "loan_status": "Current", "dti": "1.5"}
    late = {"loan_status": "Late (16-30 days)"}
    changes = [{"id": str(i)} for i in range(20)] + [{"id": "3"}, {"id": "3"}, {"id": "4"} | late, {"id": "50", "dti": "n/a"} | late]
    changes += [{"id": "Total: 7"}, {"id": "Total: 7"}, {"id": None}, {"id": None}]
    return spark.createDataFrame([tuple((row | c)[k] for k in LOAN_TAPE_COLUMNS) for c in changes], ", ".join(f"`{c}` string" for c in LOAN_TAPE_COLUMNS))


def _stays_in_place(df):
    """Whether rows with an id of their own are told apart without a shuffle of the loan file."""
    joins = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    return bool(joins) and all("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_copies_and_conflicts(spark, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        rows = tape.validate_tape(_loan_file(spark)).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r.copies for r in rows) == 28 and len(rows) == 24
    found = sorted((r.id or "", r.copies, r.status) for r in rows if r.copies > 1 or r.status != "clean")
    assert found == [("", 2, "summary_line"), ("3", 3, "clean"), ("4", 1, "conflicting_id"), ("4", 1, "conflicting_id"), ("50", 1, "unparseable_number"), ("Total: 7", 2, "summary_line")]


def test_validation_moves_only_rows_with_repeated_ids(spark):
    folder = tempfile.mkdtemp(prefix="loans-")
    _loan_file(spark).write.parquet(f"{folder}/loan_tape.parquet")
    assert _stays_in_place(tape.validate_tape(loans.loan_tape(spark, folder), loans.repeated_loan_ids(spark, folder)))


def test_late_rates_move_only_rows_with_repeated_ids(spark):
    folder = tempfile.mkdtemp(prefix="loans-")
    _loan_file(spark).write.parquet(f"{folder}/loan_tape.parquet")
    rates = loans.late_rate_by_vintage_and_state(spark, folder)
    assert _stays_in_place(rates)
    assert [(r.issue_year, r.addr_state, r.loans, r.late_loans) for r in rates.collect()] == [(2018, "CA", 22, 2)]
