"""The best rows of each group, without a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, parts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group of ``keys`` by ``order``, with their rank from 1.

    A group is ranked in ``parts`` parts first, and only their best rows meet in one task.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    first = rows.withColumn("_part", part).withColumn("rank", within).where(F.col("rank") <= k)
    whole = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return first.drop("_part").withColumn("rank", whole).where(F.col("rank") <= k)
