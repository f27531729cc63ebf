"""Exact global ranks and running totals that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tillwise.functions import ColumnOrName
from tillwise.functions.aggregates import value_if
from tillwise.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_X`` (including the current row) and ``total_X`` for each X in ``sum_cols``.

    Totals are computed per group of the ``by`` columns, which must not be null. ``order_by`` must
    be unique within a group. Rows are range-partitioned into roughly equal partitions, and each
    partition's running sum is offset by the sum of the preceding partitions. Range boundaries are
    sampled, so the partitioned data is materialized to give both steps the same boundaries.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(partitioned, "ranges")
    range_key = [*by, "_range"]

    group_window = Window.partitionBy(*by)
    preceding = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = ranges.groupBy(range_key).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = range_sums.select(
        *range_key,
        *(
            zeroifnull(F.sum(name).over(preceding)).alias(f"running_{name}")
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
    )

    window = (
        Window.partitionBy(range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(window)
        for name in sum_cols
    }
    return ranges.join(offsets, range_key).withColumns(running_totals).drop("_range")


def with_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``rank``, the 1-based row number in the given order, and ``ranked``, the row count."""
    counted = with_running_totals(df.withColumn("row", lit(1)), order_by, ["row"])
    return counted.drop("row").withColumnsRenamed(
        {"running_row": "rank", "total_row": "ranked"}
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[ColumnOrName], tiles: int
) -> DataFrame:
    """Add ``tile`` with SQL NTILE semantics, where remainder rows go to the first tiles."""
    size = f"(ranked DIV {tiles})"
    remainder = f"(ranked % {tiles})"
    tile_sql = f"""
        1 + IF(rank <= {remainder} * ({size} + 1),
               (rank - 1) DIV ({size} + 1),
               (rank - 1 - {remainder}) DIV {size})
    """
    ranked = with_rank(df, order_by)
    return ranked.withColumn("tile", expr(tile_sql).cast("int")).drop("rank", "ranked")


def compute_ntile_edges(
    df: DataFrame, columns: Sequence[str], tiles: int
) -> dict[str, list]:
    """Return the minimum value of every tile except the first, for each numeric column.

    A value's tile is determined by the fraction of rows strictly below it, so ties share a tile.
    Tiles left empty by ties repeat the next edge, or are omitted if there is none.
    """
    grouped = (
        df.unpivot([], list(columns), "name", "value").dropna().groupBy("name", "value")
    )
    cumulative = with_running_totals(grouped.count(), ["value"], ["count"], by=["name"])
    rows_below = col("running_count") - col("count")
    edges = [
        F.min(value_if(rows_below * tiles >= col("total_count") * tile, "value"))
        for tile in range(1, tiles)
    ]
    edge_rows = cumulative.groupBy("name").agg(array_compact(array(*edges))).collect()
    return {name: [] for name in columns} | dict(edge_rows)
