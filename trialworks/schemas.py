"""Schemas, labels and thresholds of the loan-outreach experiment.

Everything loan-specific lives here so that the operators can stay generic:
they take column names and cut points as arguments and default to these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of the raw experiment table, in table order.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("borrower_id", T.StringType()),
        T.StructField("loan_balance", T.DoubleType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("int_rate", T.DoubleType()),
        T.StructField("debt_to_income", T.DoubleType()),
        T.StructField("credit_score", T.DoubleType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("prior_delinquency", T.DoubleType()),
        T.StructField("recovery_amount", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("cohort_date", T.StringType()),
        T.StructField("experiment_group", T.StringType()),
        T.StructField("payment_made_flag", T.IntegerType()),
        T.StructField("rolled_to_severe", T.IntegerType()),
    ]
)
RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT_SCHEMA.fields]

# Columns of the enriched (intermediate) layer, in order.
ENRICHED_COLUMNS = [
    "borrower_id",
    "experiment_group",
    "loan_balance",
    "credit_score",
    "debt_to_income",
    "annual_income",
    "prior_delinquency",
    "recovery_amount",
    "state",
    "cohort_date",
    "payment_made_flag",
    "rolled_to_severe",
    "fico_tier",
    "balance_tier",
    "effective_recovery",
    "high_risk_flag",
]

# All 18 columns of the lender's loan file, in file order.
LOAN_TAPE_COLUMNS = [
    "id",
    "member_id",
    "loan_amnt",
    "term",
    "int_rate",
    "grade",
    "emp_title",
    "annual_inc",
    "issue_d",
    "loan_status",
    "purpose",
    "addr_state",
    "dti",
    "delinq_2yrs",
    "fico_range_low",
    "fico_range_high",
    "recoveries",
    "desc",
]
LOAN_TAPE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOAN_TAPE_COLUMNS])

# The eleven loan-file columns the experiment needs.
TAPE_NEEDED_COLUMNS = [
    "id",
    "loan_amnt",
    "loan_status",
    "int_rate",
    "dti",
    "fico_range_low",
    "annual_inc",
    "delinq_2yrs",
    "recoveries",
    "addr_state",
    "issue_d",
]

# Loan-file numeric text columns, in the order they are profiled.
TAPE_NUMERIC_COLUMNS = [
    "loan_amnt",
    "int_rate",
    "dti",
    "fico_range_low",
    "annual_inc",
    "delinq_2yrs",
    "recoveries",
]

# How loan-file columns map onto the raw experiment table.
TAPE_TO_RAW = {
    "borrower_id": "id",
    "loan_balance": "loan_amnt",
    "loan_status": "loan_status",
    "int_rate": "int_rate",
    "debt_to_income": "dti",
    "credit_score": "fico_range_low",
    "annual_income": "annual_inc",
    "prior_delinquency": "delinq_2yrs",
    "recovery_amount": "recoveries",
    "state": "addr_state",
    "cohort_date": "issue_d",
}

SERVICING_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("days_past_due", T.IntegerType()),
        T.StructField("channel", T.StringType()),
    ]
)
SERVICING_EVENT_COLUMNS = [f.name for f in SERVICING_EVENT_SCHEMA.fields]

# Loan statuses that make up the experiment population (early delinquency), matched exactly.
LATE_STATUSES = ("Late (16-30 days)", "Late (31-120 days)")

# Arm labels after normalisation.
CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

# Observation window of the outreach experiment: [start, end).
WINDOW_START = "2019-01-01 00:00:00"
WINDOW_END = "2019-04-01 00:00:00"
WINDOW_DAYS = 90

# Days-past-due at which a loan counts as rolled to severe delinquency.
SEVERE_DPD = 60

# Covariates measured before treatment, compared between arms.
PRE_TREATMENT_COVARIATES = (
    "loan_balance",
    "credit_score",
    "debt_to_income",
    "annual_income",
    "prior_delinquency",
)

DEFAULT_SEED = 42
