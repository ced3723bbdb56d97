"""Global ranks over enough rows that range bounds come from a sample."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardsentry.operators.relational import global_rank, possible_matches, possible_matches_of_any
from cardsentry.session import stored


def test_ranks_are_gapless_on_a_large_table(spark):
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("key"), F.lit("x").alias("other"))
    wrong = global_rank(rows, [F.col("key")]).where("rank <> key + 1")
    assert wrong.count() == 0


def test_possible_matches_keep_every_match_and_few_others(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("c"), "id").alias("card"), "id").unionByName(
        spark.createDataFrame([(None, -1)], "card string, id long")
    )
    wanted = rows.where("id % 100 = 0 or card is null").select("card")
    kept = {r["id"] for r in possible_matches(rows, ["card"], wanted).collect()}
    assert {-1, *range(0, 20_000, 100)} <= kept and len(kept) < 400


def test_rows_that_match_any_of_several_keys_are_kept_once(spark):
    rows = spark.range(5_000).select(F.concat(F.lit("c"), "id").alias("card"), "id")
    kept = [r["id"] for r in possible_matches_of_any(
        rows, [(["card"], rows.where("id % 100 = 0").select("card")), (["id"], rows.where("id % 150 = 0").select("id"))]
    ).collect()]
    assert {*range(0, 5_000, 100), *range(0, 5_000, 150)} <= set(kept) and len(kept) == len(set(kept)) < 200


def test_a_large_stored_file_can_be_read_by_several_tasks(spark):
    """One task writes all rows, as where a day's transactions lie in one file."""
    rows = spark.range(0, 400_000, 1, 1).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    files = [pq.ParquetFile(Path(urlparse(f).path)) for f in stored(rows, "one-file").inputFiles()]
    assert len(files) == 1 and files[0].num_row_groups > 2
