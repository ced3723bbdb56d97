"""Session-level settings: where jobs keep their state.

Jobs that persist intermediate state (terminal history per date, the daily
warehouse, streaming checkpoints) write below the shared folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

#: Size of the row groups of stored tables before compression.  A file is divided between tasks
#: only where a row group ends; with Parquet's 128 MB, a day's largest file kept one task busy
#: while the others had nothing left to do.
ROW_GROUP_BYTES = 8 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="cardsentry-checkpoint-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one job run, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/cardsentry/{name}-{uuid.uuid4().hex[:12]}"


def run_together(*jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs from parallel threads so small writes overlap."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return [f.result() for f in [pool.submit(j) for j in jobs]]


def divisible(df: DataFrame) -> DataFrameWriter:
    """A writer whose Parquet files can be read by several tasks each, however uneven they are."""
    return df.write.option("parquet.block.size", ROW_GROUP_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once below the checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it ran, and
    steps that use the result twice compute it once.
    """
    folder = new_work_dir(df.sparkSession, name)
    divisible(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
