"""Exact row numbers inside groups that may be too large for one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sorts each group
in a single task, so one hot group (a third of all rows, say) becomes a
straggler or runs out of memory.  ``numbered`` gives the same numbers
while no task holds more than a bounded piece of a group:

1. rows are cut into *slices* by the leading sort value (rows of one
   slice share it, so inside a slice the order is the tie key alone);
2. slices larger than ``piece_rows`` are cut again into ranges of the tie
   key, with boundaries from ``percentile_approx`` (the boundaries only
   shape the pieces; exactness comes from counting);
3. a small table of piece counts gives each piece its offset inside the
   group (a running sum over at most a few thousand pieces per group);
4. rows are numbered inside their piece and the offset is added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.lookup import bounded_broadcast


def numbered(df: DataFrame, group: Sequence[str], slice_col: str, tie_col: str,
             out: str = "row_number", piece_rows: int = 1_000_000) -> DataFrame:
    """Add ``out``: 1-based position of each row in its group, ordered by
    ``(slice_col, tie_col)``; ``tie_col`` must be unique within a group."""
    group = list(group)
    slices = df.groupBy(*group, slice_col).agg(F.count(F.lit(1)).alias("__n"))
    largest = slices.agg(F.max("__n")).collect()[0][0] or 0
    cuts = max(1, math.ceil(largest / piece_rows))
    if cuts > 1:
        fractions = [i / cuts for i in range(1, cuts)]
        big = slices.filter(F.col("__n") > piece_rows).select(*group, slice_col)
        bounds = (df.join(big, [*group, slice_col], "left_semi")
                  .groupBy(*group, slice_col)
                  .agg(F.percentile_approx(tie_col, fractions, 100 * cuts).alias("__bounds")))
        pieced = (df.join(bounded_broadcast(bounds), [*group, slice_col], "left")
                  .withColumn("__piece", F.coalesce(
                      F.size(F.filter("__bounds", lambda b: b < F.col(tie_col))), F.lit(0)))
                  .drop("__bounds"))
    else:
        pieced = df.withColumn("__piece", F.lit(0))
    offsets = (pieced.groupBy(*group, slice_col, "__piece").agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__offset", F.coalesce(F.sum("__n").over(
                   Window.partitionBy(*group).orderBy(slice_col, "__piece")
                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("__n"))
    in_piece = F.row_number().over(
        Window.partitionBy(*group, slice_col, "__piece").orderBy(tie_col))
    return (pieced.withColumn("__in_piece", in_piece)
            .join(offsets, [*group, slice_col, "__piece"])
            .withColumn(out, (F.col("__offset") + F.col("__in_piece")).cast("bigint"))
            .drop("__piece", "__offset", "__in_piece"))
