"""Listing a delivery folder: file name, size and modification time.

The listing comes from the file system's own, through Spark's Hadoop client.
Spark's file sources would leave out empty files, which the ingest ledger records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name``, ``size_bytes`` and ``modified_at`` of every file in ``folder``, also empty ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    rows = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found if f.isFile()]
    files = spark.createDataFrame(rows, "file_name string, size_bytes bigint, modified bigint")
    modified_at = F.timestamp_millis("modified").cast("timestamp_ntz")
    return files.select("file_name", "size_bytes", modified_at.alias("modified_at"))
