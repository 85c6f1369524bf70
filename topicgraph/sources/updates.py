"""A file corpus that grows by what is new: each run stores only files that were added or changed since.

The folder of the corpus holds the files of each run in a folder of their own and a table ``manifest/`` (path,
modified_time, batch), which gets the run's rows last. A run that fails half-way has no rows there, so the next one stores
its files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from topicgraph.session import cut_lineage

MANIFEST_SCHEMA = "path string, modified_time timestamp_ntz, batch string"
FILE_SCHEMA = "path string, modified_time timestamp_ntz, content string"


def _manifest(spark: SparkSession, corpus: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{corpus}/manifest")
    except AnalysisException:  # no run has finished yet
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def store_new_files(files: DataFrame, corpus: str) -> DataFrame:
    """Store those of ``files`` (path, modified_time, content) that the folder ``corpus`` lacks or only has with other times; returns them.

    A path occurs once in ``files``. Files that are gone stay in the corpus.
    """
    base, spark, batch = corpus.rstrip("/"), files.sparkSession, uuid.uuid4().hex
    new = files.select("path", "modified_time", "content").join(_manifest(spark, base), ["path", "modified_time"], "left_anti")
    new.write.parquet(f"{base}/batch={batch}")
    stored = spark.read.schema(FILE_SCHEMA).parquet(f"{base}/batch={batch}")
    stored.select("path", "modified_time", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{base}/manifest")
    return stored


def stored_files(spark: SparkSession, corpus: str) -> DataFrame:
    """path, modified_time, content: the version with the latest time of every file in the folder ``corpus``."""
    base = corpus.rstrip("/")
    manifest = cut_lineage(_manifest(spark, base))
    batches = [r["batch"] for r in manifest.select("batch").distinct().collect()]  # one for each run
    if not batches:
        return spark.createDataFrame([], FILE_SCHEMA)
    latest = manifest.groupBy("path").agg(F.max(F.struct("modified_time", "batch")).alias("x")).select("path", "x.*")
    stored = spark.read.schema(f"{FILE_SCHEMA}, batch string").option("basePath", base).parquet(*(f"{base}/batch={b}" for b in batches))
    return stored.join(latest, ["path", "modified_time", "batch"], "left_semi").select("path", "modified_time", "content")
