"""Ranks and running totals over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routemart.operators.frames import null_safe_join
from routemart.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **measures: Column
) -> DataFrame:
    """Add each measure's inclusive running total, grouped by ``keys`` and sorted by ``order_by``.

    ``<measure>_overall`` is the group total, and the measure ``lit(1)`` gives row numbers.
    ``order_by`` must have no ties. A plain window would sort each group in one task, so the rows
    are range-partitioned instead and each partition is offset by the totals of those before it.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumns(measures)
        .withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    prior_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy(*keys, "_slice").agg(
        *(
            F.sum(F.sum(name)).over(prior_window).alias(f"_{name}_before")
            for name in measures
        ),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_overall")
            for name in measures
        ),
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    totals = {
        name: F.sum(name).over(partition_window) + F.zeroifnull(f"_{name}_before")
        for name in measures
    }
    return (
        null_safe_join(partitioned, offsets, [*keys, "_slice"], "inner")
        .withColumns(totals)
        .drop("_slice", *(f"_{name}_before" for name in measures))
    )
