"""Working folders for multi-stage runs, on the cluster's shared checkpoint storage.

Stage outputs (saved counts, the side file, reports) live under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. Each
run gets a fresh sub-folder, so re-runs never clash and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster it must be set (``spark.checkpoint.dir``); a single-machine
    ``local`` session without one gets a fresh temporary folder, set as its
    checkpoint folder so later calls use the same place.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        root = current.get() if current.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("no shared working storage: set spark.checkpoint.dir "
                               "to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chisel-checkpoints-"))
        root = sc._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for one run under the checkpoint storage."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/chisel/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint storage and read it back.

    This cuts the lineage: what follows survives the loss of any executor without
    computing ``df`` again, and Spark knows the table's size when it plans joins.
    """
    folder = f"{new_run_folder(df.sparkSession, purpose)}/{purpose}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Tables of fewer splits than this, about 2 GB, may be spread over idle cores.
SMALL_TABLE_SPLITS = 16


def spread_if_small(df: DataFrame) -> DataFrame:
    """``df``, its rows dealt out over the cluster's cores when it has fewer splits than those.

    A scan of a small file yields one busy task. Larger tables are never shuffled,
    however many cores the cluster has.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, SMALL_TABLE_SPLITS) else df


def run_together(spark: SparkSession, *jobs: Callable[[], None]) -> None:
    """Run Spark jobs that do not need each other at the same time; returns when all have ended.

    Small jobs mostly wait for their planning and scheduling, which overlap this way. The first
    error is raised once no job runs any more.
    """
    if not jobs:
        return
    with ThreadPoolExecutor(len(jobs)) as pool:
        inherit = inheritable_thread_target(spark)
        running = [pool.submit(inherit(job)) for job in jobs]
    for job in running:
        job.result()
