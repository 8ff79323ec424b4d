"""Manual corrections: the correction in force per cell, patching, and the audit trail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialworks.functions.columns import parse_number
from trialworks.schemas import RAW_EVENT_COLUMNS

# Columns a correction may name, and whether the new text is read as a number.
CORRECTABLE_COLUMNS = {
    "credit_score": True,
    "loan_balance": True,
    "annual_income": True,
    "recovery_amount": True,
    "experiment_group": False,
}

CELL = ("borrower_id", "column_name")


def _cell_order() -> list:
    return [F.col("corrected_at"), F.col("correction_id")]


def corrections_in_force(corrections: DataFrame) -> DataFrame:
    """The winning correction per cell: latest ``corrected_at``, ties to the greatest id."""
    w = Window.partitionBy(*CELL).orderBy(*[c.desc() for c in _cell_order()])
    return corrections.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


def patch_rows(
    rows: DataFrame,
    corrections: DataFrame,
    key: str = "borrower_id",
    columns: dict[str, bool] = CORRECTABLE_COLUMNS,
    output_columns: Sequence[str] = RAW_EVENT_COLUMNS,
) -> DataFrame:
    """Overwrite cells named by the winning corrections; a NULL new value blanks the cell.

    The winners are pivoted to one row per key (a flag and a value per
    correctable column) and left-joined to the rows, so no row is added,
    removed or merged, and rows with a NULL key are never patched.  The
    corrections side is small in practice; adaptive execution broadcasts it
    when its measured size allows, and otherwise splits skewed keys.
    """
    winners = corrections_in_force(corrections)
    patches = winners.groupBy(key).agg(
        *[
            agg
            for c in columns
            for agg in (
                F.max(F.when(F.col("column_name") == c, F.lit(True))).alias(f"_has_{c}"),
                F.max(F.when(F.col("column_name") == c, F.col("new_value"))).alias(f"_new_{c}"),
            )
        ]
    )
    joined = rows.join(patches, key, "left")
    patched = []
    for c in output_columns:
        if c in columns:
            new = F.col(f"_new_{c}")
            value = parse_number(new) if columns[c] else new
            dtype = rows.schema[c].dataType
            patched.append(F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(False)), value.cast(dtype)).otherwise(F.col(c)).alias(c))
        else:
            patched.append(F.col(c))
    return joined.select(*patched)


def correction_history(corrections: DataFrame) -> DataFrame:
    """Each correction with its version in its cell, the value it replaced and whether it is in force.

    Corrections of a cell are ordered by (corrected_at, correction_id).  So
    that a cell corrected very often is not numbered in one task, the order is
    cut into (cell, day) pieces: a small table of per-piece counts and last
    values gives each piece's offset and the value in force before it, and row
    numbers and predecessors inside a piece complete the numbering.
    """
    order = ["corrected_at", "correction_id"]
    keyed = corrections.withColumn("_day", F.to_date("corrected_at"))
    piece = Window.partitionBy(*CELL, "_day").orderBy(*order)
    ends = keyed.groupBy(*CELL, "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("new_value", F.struct(*order)).alias("_last"),
    )
    days = Window.partitionBy(*CELL).orderBy("_day")
    offsets = ends.select(
        *CELL,
        "_day",
        F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*CELL)).alias("_total"),
        F.lag("_last").over(days).alias("_before"),
    )
    numbered = keyed.select(
        "*",
        F.row_number().over(piece).alias("_r"),
        F.lag("new_value").over(piece).alias("_prev"),
    ).join(offsets, [*CELL, "_day"])
    version = F.col("_offset") + F.col("_r")
    return numbered.select(
        "correction_id",
        "borrower_id",
        "column_name",
        "new_value",
        "corrected_at",
        version.cast("int").alias("version"),
        F.when(F.col("_r") == 1, F.col("_before")).otherwise(F.col("_prev")).alias("previous_value"),
        (version == F.col("_total")).alias("in_force"),
    )
