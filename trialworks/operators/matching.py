"""Matching each unit without a treatment to the most similar one that had it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialworks.sources.storage import layer_path, new_run_folder, storage_root, write_layer


def with_nearest(units: DataFrame, by: str, score: str, key: str, wanted: Column, partner: Column) -> DataFrame:
    """Adds ``nearest``: ``partner`` of the unit with the nearest ``score`` among the ``wanted`` ones of its ``by`` group.

    ``partner`` is a struct that starts with the score.  All units are put in one order and cut
    into pieces, and each looks for the last wanted unit before it and the first one after it.  A
    unit that finds none in its piece takes it from the nearest piece that has one.  So no two
    units are compared unless they are neighbours, and no group has to fit one task.
    """
    order = [by, score, key]
    spark = units.sparkSession
    pieces = units.repartitionByRange(*order).withColumn("_piece", F.spark_partition_id())  # stored, because another run could cut elsewhere
    pieces = spark.read.parquet(write_layer(pieces, new_run_folder(layer_path(storage_root(spark), "matching", "pieces"))))

    found = F.when(wanted, partner)
    piece = Window.partitionBy(by, "_piece")
    up, down = piece.orderBy(score, key), piece.orderBy(F.col(score).desc(), F.col(key).desc())
    rows = pieces.withColumns({"_below": F.last(found, ignorenulls=True).over(up), "_above": F.last(found, ignorenulls=True).over(down)})

    place = F.when(wanted, F.struct(score, key))
    ends = pieces.groupBy(F.col(by).alias("_by"), F.col("_piece").alias("_of")).agg(F.min_by(partner, place).alias("_first"), F.max_by(partner, place).alias("_last"))
    others = Window.partitionBy("_by")  # one row for each piece
    earlier, later = others.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1), others.orderBy(F.col("_of").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns({"_under": F.last("_last", ignorenulls=True).over(earlier), "_over": F.last("_first", ignorenulls=True).over(later)})
    rows = rows.join(ends.drop("_first", "_last"), F.col(by).eqNullSafe(F.col("_by")) & (F.col("_piece") == F.col("_of")))

    below, above = F.coalesce("_below", "_under"), F.coalesce("_above", "_over")
    nearer_above = below.isNull() | (F.abs(above[score] - F.col(score)) < F.abs(below[score] - F.col(score)))
    return rows.withColumn("nearest", F.when(above.isNotNull() & nearer_above, above).otherwise(below)).select(*units.columns, "nearest")
