"""Streaming jobs: corpus ingest and per-day topic counts kept current as the log grows.

All three read a table folder as a file stream, so new Parquet files are picked up in
any split into micro-batches, and keep their progress in a checkpoint folder, so a
stopped job resumes where it left off.

Each micro-batch is processed as an ordinary batch job (``foreachBatch``):

* copies inside the batch are dropped with a hash aggregation that combines map-side,
  so an id copied many times costs one row per task, not one task for all copies;
* ids already seen in earlier batches are removed by an anti join with the seen-id
  table, which is partitioned by day: a batch reads only the days it touches (late
  rows reach back a few days, not the whole history);
* the batch writes its new ids and the new totals of the groups it changed into
  folders named by its batch id. Everything it reads comes from lower batch ids, so
  a batch replayed after a failure rewrites exactly the same folders: exactly-once
  output without an unbounded in-memory state store.

The current count of a group is its row from the highest batch id
(``current_counts``). Late rows are never dropped: there is no watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topicgraph.functions.text import longer_than, starts_with_han, topic_name
from topicgraph.sources.tables import SCHEMAS

# Partition value for rows without a date (a partition path needs a value).
NO_DAY = dt.date(1970, 1, 1)

COUNTS_SCHEMA = "day date, topic string, count bigint, batch_id bigint"
SEEN_SCHEMA = "id bigint, day date, batch_id bigint"
CORPUS_SCHEMA = "id bigint, title string, content string, day date, batch_id bigint"


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``<folder>/<name>*.parquet`` (files or folders of part files)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int, days: list) -> DataFrame | None:
    """Rows of earlier batches for the given days only (partition pruning on day)."""
    df = _read(spark, path, schema)
    if df is None:
        return None
    return df.where((F.col("batch_id") < batch_id) & F.col("day").isin(days))


def _write_batch(df: DataFrame, path: str) -> None:
    """Replace this batch's partitions (day, batch_id) and nothing else."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _count_handler(out: str, vocabulary: DataFrame | None):
    counts_path = f"{out.rstrip('/')}/counts"
    seen_path = f"{out.rstrip('/')}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.where(F.col("name").isNotNull() & F.col("create_time").isNotNull())
        rows = usable.select("id", F.to_date("create_time").alias("day"), topic_name("name").alias("topic")).distinct()
        if vocabulary is not None:
            rows = rows.join(vocabulary.select(F.col("word").alias("topic")), "topic", "left_semi")
        days = [r["day"] for r in rows.select("day").distinct().collect()]  # the calendar days in this batch
        if not days:
            return
        # Copies carry their original day, so earlier ids are looked up in the batch's days only.
        earlier = _earlier(spark, seen_path, SEEN_SCHEMA, batch_id, days)
        new = rows if earlier is None else rows.join(earlier.select("id", "day"), ["id", "day"], "left_anti")
        _write_batch(new.select("id", "day", F.lit(batch_id).cast("bigint").alias("batch_id")), seen_path)
        increments = new.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("inc"))
        previous = _earlier(spark, counts_path, COUNTS_SCHEMA, batch_id, days)
        if previous is None:
            totals = increments.select("day", "topic", F.col("inc").alias("count"))
        else:
            last = previous.groupBy("day", "topic").agg(F.max_by("count", "batch_id").alias("prev"))
            totals = increments.join(last, ["day", "topic"], "left").select(
                "day", "topic", (F.col("inc") + F.coalesce("prev", F.lit(0))).alias("count")
            )
        _write_batch(totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")), counts_path)

    return handle


def stream_topic_counts(log: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running count of distinct ids per (day, topic) below ``out``, one changelog folder per batch."""
    return _run(log, _count_handler(out, None), checkpoint, available_now)


def stream_daily_seeds(log: DataFrame, vectors: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Running in-vocabulary topic counts per day (the daily seeds) below ``out``."""
    return _run(log, _count_handler(out, vectors), checkpoint, available_now)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """day, topic, count: each group's row from the latest batch that changed it."""
    log = _read(spark, f"{out.rstrip('/')}/counts", COUNTS_SCHEMA)
    if log is None:
        return spark.createDataFrame([], "day date, topic string, count bigint")
    latest = log.groupBy("day", "topic").agg(F.max_by("count", "batch_id").alias("count"))
    return latest.select("day", "topic", F.col("count").cast("bigint").alias("count"))


def _ingest_handler(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = batch.where(starts_with_han("content") & longer_than("content", 5))
        rows = kept.select(
            "id", "title", "content", F.coalesce(F.to_date("create_time"), F.lit(NO_DAY)).alias("day")
        ).dropDuplicates(["id"])
        days = [r["day"] for r in rows.select("day").distinct().collect()]  # the calendar days in this batch
        if not days:
            return
        earlier = _earlier(spark, out, CORPUS_SCHEMA, batch_id, days)
        new = rows if earlier is None else rows.join(earlier.select("id", "day"), ["id", "day"], "left_anti")
        _write_batch(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out)

    return handle


def ingest_corpus(articles: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append new training-grade articles to ``out`` (partitioned by day and batch), each id once."""
    return _run(articles, _ingest_handler(out), checkpoint, available_now)


def ingested_corpus(spark: SparkSession, out: str) -> DataFrame:
    """id, title, content of everything ingested into ``out``."""
    df = _read(spark, out, CORPUS_SCHEMA)
    if df is None:
        return spark.createDataFrame([], "id bigint, title string, content string")
    return df.select("id", "title", "content")
