"""Row numbers within groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskstar.session import materialize

_PART, _ROW, _FIRST, _BEFORE, _GROUP = "_rank_part", "_rank_row", "_rank_first", "_rank_before", "_rank_group"


def rank_within(df: DataFrame, group: str, order: list[str | Column], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 0 in the given order, as column ``name``.

    A window would put a whole group into one task. Here the rows are range-partitioned by group
    and order, so a large group spreads over many tasks; each task numbers its own run of rows,
    and the runs' sizes give the offset of the next run. The runs, one per partition plus one per
    group at most, are the only broadcast. A NULL group is a group of its own.
    """
    keys = [F.col(group), *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({
        _PART: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    })
    stored = materialize(placed, "ranks")
    before = Window.partitionBy(_GROUP).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = (stored.groupBy(F.col(_PART), F.col(group).alias(_GROUP))
            .agg(F.count("*").alias("n"), F.min(_ROW).alias(_FIRST))
            .select(F.col(_PART).alias("_part"), _GROUP, _FIRST,
                    F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_BEFORE)))
    same = (F.col(_PART) == F.col("_part")) & F.col(group).eqNullSafe(F.col(_GROUP))
    return (stored.join(F.broadcast(runs), same)
            .withColumn(name, F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST))
            .drop(_PART, _ROW, "_part", _GROUP, _FIRST, _BEFORE))
