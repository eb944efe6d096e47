"""Spark session settings and the shared scratch folder.

Every derived date in the library is a UTC date, so sessions built here pin
``spark.sql.session.timeZone`` to UTC. Adaptive query execution is on so
that shuffle partitions are coalesced and skewed joins are split at run time.

Intermediate tables (the checkpointed ranking of buyers, streaming outputs,
the written clean table) live under the folder the cluster names in
``spark.checkpoint.dir``. On a local master without that setting a fresh
temporary folder is taken instead; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "stagewise",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or return a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, shared by all executors.

    Reads the session's checkpoint folder. Only a local session without
    one gets a new temporary folder (and that folder becomes its
    checkpoint folder); a cluster session without one is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="stagewise-"))
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        current = sc.getCheckpointDir()
    return current


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder name under the scratch root for one run."""
    return os.path.join(scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")


#: Folders of the tables that this process has stored, by their unique names.
_stored: dict[str, str] = {}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the scratch root and read back.

    Like ``checkpointed`` it cuts the lineage, and later reads take only the
    columns they need.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    _stored[os.path.basename(path)] = path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, name: str) -> None:
    """Delete the table that ``stored`` wrote to the folder ``name``, if this process did."""
    if path := _stored.pop(name, None):
        context = spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def discarding(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that are stored within the block, once it has succeeded.

    The block gets a function like ``stored`` for its results, whose tables outlast it.
    After an error all tables stay where they are.
    """
    before, results = set(_stored), set()

    def lasting(df: DataFrame, purpose: str) -> DataFrame:
        earlier = set(_stored)
        result = stored(df, purpose)
        results.update(set(_stored) - earlier)
        return result

    yield lasting
    for name in set(_stored) - before - results:
        discard(spark, name)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the scratch root and read back, lineage cut.

    The scratch root is resolved first, so the write goes to the folder the
    cluster names in ``spark.checkpoint.dir`` (or a local session's own
    folder) rather than failing for want of a checkpoint folder.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
