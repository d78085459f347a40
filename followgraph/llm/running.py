"""Running sums and exclusive-ors along ordered groups of any size.

A window would hold each group in one task. Here rows are first dealt out by ranges of
(group, order), so a large group covers many tasks; each range gets its own running values,
and the few groups that began in an earlier range get that part added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.session import saved, shuffle_partitions

RANGE = "__range"


def with_running(rows: DataFrame, group: str, order: list[str], sums: dict[str, Column] | None = None,
                 xors: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums and exclusive-ors of 64-bit values, up to and including each row.

    ``group`` must not be NULL; NULL comes first in ``order``. Rows that tie are taken in any order.
    """
    values = dict(sums or {}) | dict(xors or {})
    totals = {name: F.sum for name in sums or {}} | {name: F.bit_xor for name in xors or {}}
    parts = shuffle_partitions(rows.sparkSession)
    ranged = saved(rows.withColumns(values).repartitionByRange(parts, group, *order)
                   .withColumn(RANGE, F.spark_partition_id()), "ranges")

    # Only the last group of a range can go on in the next one, so there are few of these rows.
    last = ranged.groupBy(RANGE).agg(F.max(group).alias(group)).select(group).distinct()
    earlier = Window.partitionBy(group).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.join(F.broadcast(last), group).groupBy(group, RANGE).agg(
        *[total(name).alias(name) for name, total in totals.items()])
    before = sizes.select(group, RANGE, *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"{name}__before")
                                          for name, total in totals.items()])

    so_far = Window.partitionBy(RANGE, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumns({name: total(name).over(so_far) for name, total in totals.items()})
    joined = within.join(F.broadcast(before), [group, RANGE], "left")

    def whole(name: str) -> Column:
        offset = F.coalesce(f"{name}__before", F.lit(0))
        return F.col(name) + offset if totals[name] is F.sum else F.col(name).bitwiseXOR(offset)

    return joined.select(*rows.columns, *[whole(name).alias(name) for name in totals])
