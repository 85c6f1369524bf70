"""Deal the rows of join buckets out to tasks, so that no bucket has to fit in one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, keys: list[str], by: str, bucket_rows: int) -> DataFrame:
    """``rows`` with part, p and q, sent to the task of their ``keys``, p and q.

    Rows with equal keys meet: in one task (p = q = part = 0) if there are at most
    ``bucket_rows`` of them. Else they are dealt out in parts by a hash of the column ``by``,
    and every two parts meet in the task of their numbers p <= q.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > bucket_rows)
    large = large.select(*keys, F.ceil(F.col("count") / bucket_rows).cast("int").alias("_parts"))
    rows = rows.join(large, keys, "left").fillna(1, ["_parts"])
    rows = rows.withColumn("part", F.pmod(F.xxhash64(by), "_parts").cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    rows = rows.withColumns({"p": F.least("part", "_other"), "q": F.greatest("part", "_other")})
    return rows.drop("_parts", "_other").repartition(*keys, "p", "q")
