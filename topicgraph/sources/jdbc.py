"""Database sources: whole tables, inclusive id ranges and parallel id strides.

The stride rule is Spark's JDBC partitioning rule: ``n`` strides of width
``(upper - lower) / n``; the first stride also takes ids below ``lower`` and null
ids, the last takes ids above ``upper``. Bounds split the work and filter nothing.
The same predicates split a Parquet scan, each becoming a pushed-down filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stride_bounds(lower: int, upper: int, n: int) -> list[tuple[int | None, int | None]]:
    """(low, high) per stride, high exclusive; None means unbounded on that side."""
    n = max(1, min(n, max(1, upper - lower)))
    width = (upper - lower) // n if n else 0
    cuts = [lower + width * i for i in range(1, n)]
    out: list[tuple[int | None, int | None]] = []
    prev: int | None = None
    for c in cuts:
        out.append((prev, c))
        prev = c
    out.append((prev, None))
    return out


def stride_predicates_sql(column: str, lower: int, upper: int, n: int) -> list[str]:
    """WHERE clauses for a JDBC read with ``predicates=``: one per stride."""
    preds = []
    for i, (lo, hi) in enumerate(stride_bounds(lower, upper, n)):
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if i == 0:
            clause = f"({clause}) OR {column} IS NULL"
        preds.append(clause)
    return preds


def stride_predicates(column: str, lower: int, upper: int, n: int) -> list[Column]:
    """The same strides as Column predicates."""
    preds = []
    c = F.col(column)
    for i, (lo, hi) in enumerate(stride_bounds(lower, upper, n)):
        p = F.lit(True)
        if lo is not None:
            p = p & (c >= lo)
        if hi is not None:
            p = p & (c < hi)
        if i == 0:
            p = p | c.isNull()
        preds.append(p)
    return preds


def strided_scan(table: DataFrame, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """All rows, read as ``n`` id strides scanned in parallel and unioned.

    Each stride is its own scan with a pushed filter, so row groups outside the
    stride are skipped by their statistics; together the strides cover every row.
    """
    parts = [table.where(p) for p in stride_predicates(column, lower, upper, n)]
    return reduce(DataFrame.unionByName, parts)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The whole table in one scan."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_id_range(
    spark: SparkSession, url: str, table: str, column: str, low: int, high: int, properties: dict | None = None
) -> DataFrame:
    """Rows with low <= column <= high; the range is sent to the database."""
    return spark.read.jdbc(url, table, predicates=[f"{column} BETWEEN {int(low)} AND {int(high)}"],
                           properties=properties or {})


def read_jdbc_strided(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    n: int,
    properties: dict | None = None,
) -> DataFrame:
    """The whole table, read by ``n`` parallel connections, one id stride each."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=n, properties=properties or {}
    )
