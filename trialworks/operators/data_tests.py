"""Declared data tests on any columns of any tables.

A table is scanned once for all its tests: every tested column is counted by value, and the
tests look at those counts.  Frequent values are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataTest:
    """One test of a column: 'unique', 'not_null', 'accepted_values' (``accepted`` lists them)
    or 'relationships' (each value must occur in ``parent``, a table and column)."""

    table: str
    column: str
    name: str
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None

    def fails(self, number: int) -> Column:
        """Whether rows with the counted ``value`` fail; only 'not_null' fails NULLs."""
        value = F.col("value")
        failing = {
            "unique": F.col("rows") > 1,
            "not_null": value.isNull(),
            "accepted_values": ~value.isin(list(self.accepted)),
            "relationships": ~F.coalesce(F.array_contains("found_by", number), F.lit(False)),
        }[self.name]
        return (F.col("column_name") == self.column) & failing & (value.isNull() if self.name == "not_null" else value.isNotNull())


def _value(column: str) -> Column:
    return F.col(f"`{column}`").cast("string")


def _table_failures(tests: list[tuple[int, DataTest]], read: Callable[[str], DataFrame]) -> DataFrame:
    columns = sorted({t.column for _, t in tests})
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(c).alias("value")) for c in columns])
    counts = read(tests[0][1].table).select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    parents = [
        read(t.parent[0]).select(F.lit(t.column).alias("column_name"), _value(t.parent[1]).alias("value"), F.lit(i).alias("test"))
        for i, t in tests
        if t.name == "relationships"
    ]
    if parents:
        found = reduce(DataFrame.unionByName, parents).groupBy("column_name", "value").agg(F.collect_set("test").alias("found_by"))
        counts = counts.join(found, ["column_name", "value"], "left")
    failed = F.filter(F.array(*[F.when(t.fails(i), F.lit(i)) for i, t in tests]), lambda i: i.isNotNull())
    return counts.select("value", "rows", F.explode(failed).alias("test")).groupBy("test").agg(
        F.sum("rows").alias("failing_rows"), F.count("value").alias("failing_values")
    )


def run_data_tests(spark: SparkSession, tests: Sequence[DataTest], read: Callable[[str], DataFrame]) -> DataFrame:
    """One row per test with its failing rows and distinct failing values; ``read`` gives a table by name.

    Values are compared as text, exactly.  An empty list of tests gives no rows.
    """
    declared = spark.createDataFrame(
        [(i, t.table, t.column, t.name) for i, t in enumerate(tests)], "test int, table_name string, column_name string, test_name string"
    )
    by_table: dict[str, list[tuple[int, DataTest]]] = {}
    for i, t in enumerate(tests):
        by_table.setdefault(t.table, []).append((i, t))
    failures = [_table_failures(group, read) for group in by_table.values()]
    if not failures:
        return declared.selectExpr("table_name", "column_name", "test_name", "0L as failing_rows", "0L as failing_values", "true as passed")
    return (
        declared.join(reduce(DataFrame.unionByName, failures), "test", "left")
        .fillna(0, ["failing_rows", "failing_values"])
        .select("table_name", "column_name", "test_name", "failing_rows", "failing_values", (F.col("failing_rows") == 0).alias("passed"))
    )
