"""Row numbers and running totals over a whole table, without gathering its rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.llm.storage import stored

_IN_PIECE = (1 << 33) - 1


def in_pieces(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows in sorted pieces: ``piece`` ascends with ``order``, as does ``place`` (from 0) within a piece.

    The table is range-partitioned and stored, so both numbers stay as they are.  Give
    ``order`` a last column that tells rows of a large group apart, so that it can be split.
    """
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_number", F.monotonically_increasing_id()), name)
    return rows.withColumns({"piece": F.shiftright("row_number", 33), "place": F.col("row_number").bitwiseAND(_IN_PIECE)}).drop("row_number")


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows with ``position``, their number from 0 in the order of the whole table."""
    rows = in_pieces(rows, order, name)
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # one row for each piece
    before = rows.groupBy("piece").agg(F.count("*").alias("rows")).select("piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return rows.join(before, "piece").withColumn("position", F.col("before") + F.col("place")).drop("piece", "place", "before")
