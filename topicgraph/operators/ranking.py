"""Top-k per group, shares of a group total, and first rows.

Top-k uses ``row_number`` over a partitioned window with a rank filter, which
Catalyst turns into a ``WindowGroupLimit`` below the shuffle for small k, so each
map task sends at most k rows per group and a hot group stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicgraph.session import cut_lineage


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group of ``keys`` in ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def share_of_total(df: DataFrame, value: str, keys: Sequence[str], out: str) -> DataFrame:
    """Divide ``value`` by its group's sum; a sum below 0.1 is replaced by 1.0."""
    s = F.sum(F.col(value)).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.col(value) / F.when(s < 0.1, F.lit(1.0)).otherwise(s))


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest distinct ``key``; copies of a key count once.

    Only the key column is de-duplicated (partial aggregation per task), then
    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``. The ``n`` chosen
    keys are a size-bounded broadcast for the semi join that fetches their rows.
    """
    keys = df.select(key).distinct().orderBy(F.col(key)).limit(n)
    return df.join(F.broadcast(keys), key, "left_semi").dropDuplicates([key])


def numbered(rows: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """``rows`` with their place in ``order``, counted from 0, in the column ``name``.

    Range partitioning, then a position inside each sorted partition plus that partition's
    offset. Only the sizes of the partitions reach the driver (as in ``zipWithIndex``).
    """
    n = partitions or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    ranged = cut_lineage(
        rows.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )
    sizes = {r["_part"]: r["n"] for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [0], 0
    for part in range(max(sizes, default=-1) + 1):
        total += sizes.get(part, 0)
        offsets.append(total)
    # Ids inside a partition are consecutive from part << 33.
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    return ranged.withColumn(name, (offset + local).cast("bigint")).drop("_part", "_mid")
