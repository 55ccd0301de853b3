"""Gap-free row numbers within groups without pulling a group into one task.

``row_number()`` over a window partitioned by a low-cardinality column sends
the whole group to one task.  Here the rows are range-partitioned by a global
sort instead.  A row's number is its place in its partition plus the sizes of
the partitions before it, less the number of its group's first row.  Only the
partition sizes, one row each, meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# monotonically_increasing_id() holds the row's place in its partition in its low bits.
PLACE_BITS = 33


def row_number_within(df: DataFrame, group_cols: list[str], order: list,
                      name: str = "rank") -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group, following ``order``."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in group_cols], *order)
    # Stored, because sorting again could draw the partition borders elsewhere.
    placed = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    indexed = (placed.join(offsets, part == F.col("_part"))
               .withColumn("_pos", F.col("_before") + F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)))
    starts = indexed.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group_cols]).agg(
        F.min("_pos").alias("_start"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols]
    return (indexed.join(starts, cond)
            .select(*df.columns, (F.col("_pos") - F.col("_start") + 1).cast("int").alias(name)))
