"""Session helpers: the shared work folder and lineage cuts.

Intermediate tables that are reused or expensive to recompute are cut from their
lineage with ``DataFrame.checkpoint`` into the folder the cluster names in
``spark.checkpoint.dir``; work files of jobs go below the same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "topicgraph", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_work_folder(spark: SparkSession, path: str) -> None:
    """Keep checkpoints and work files below ``path`` if the session names no folder for them.

    On a cluster the path must be one that all executors share.
    """
    if not _named_dir(spark):
        spark.sparkContext.setCheckpointDir(path)


def _named_dir(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The folder of the session's checkpoints: the one in ``spark.checkpoint.dir`` or set before.

    A session on one machine that names none gets a new temporary folder. On a cluster that
    would not be shared, so there the caller has to name one.
    """
    if not _named_dir(spark):
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="topicgraph-"))
    return _named_dir(spark).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "topicgraph-work", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so a lost executor does not replay its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
