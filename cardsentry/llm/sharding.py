"""Even shards of similar documents, by a k-d tree over their metadata.

The tree splits all documents in two along the metadata dimension in which they
vary most, at the point that halves their bytes, and goes on with both halves.
Its leaves are the shards.  All of it runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.common import utf8
from cardsentry.session import stored

#: Digits of a sort key, from the highest: the dimension's value, then the text's
#: and the row's hash, which part documents with the same metadata.
DIGIT_BITS = 16
DIGITS = 3
ROWS_PER_SLOT_RUN = 200_000


def _digit(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _points(docs: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """Size, checksum and position of every document; texts go no further than this."""
    raw = utf8(F.col("text"))
    size, crc = (F.octet_length(raw) + 1).cast("long"), F.crc32(raw)
    axes = [_digit(F.xxhash64(F.col(c))) for c in categories]
    axes.append(F.floor(F.log2("size") * 1024))  # equal steps are equal ratios of size
    return docs.select(
        "doc_id", *categories, size.alias("size"), crc.alias("text_crc32")
    ).select(
        "doc_id", "size", "text_crc32", F.array(*axes).alias("axes"),
        _digit(F.xxhash64("text_crc32")).alias("text_hash"),
        _digit(F.xxhash64("doc_id", "text_crc32")).alias("row_hash"),
    )


def _widest_axes(rows: DataFrame, spans: list[int]) -> DataFrame:
    """For each node its bytes and the axis on which it spans most of the full range."""
    ranges = [
        ((F.max(F.col("axes")[i]) - F.min(F.col("axes")[i])) / max(1, span)).alias(f"r{i}")
        for i, span in enumerate(spans)
    ]
    nodes = rows.groupBy("first_shard", "shards").agg(F.sum("size").alias("bytes"), *ranges)
    names = [f"r{i}" for i in range(len(spans))]
    axis = F.array_position(F.array(*names), F.greatest(*names)) if len(names) > 1 else F.lit(1)
    return nodes.select("first_shard", "shards", "bytes", (axis - 1).cast("int").alias("axis"))


def _cuts(keyed: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node the key up to which its rows hold the left half's bytes.

    The key is found digit by digit: byte sums by digit, then again within the
    digit in which the wanted sum is reached.
    """
    left = F.floor(F.col("shards") / 2)
    wanted = F.greatest(F.round(F.col("bytes") * left / F.col("shards")), F.lit(1)).cast("long")
    found = nodes.select(
        "first_shard", wanted.alias("wanted"), F.lit(0).cast("long").alias("below"),
        F.lit(0).cast("long").alias("cut"),
    )
    in_order = Window.partitionBy("first_shard").orderBy("prefix")
    for digit in reversed(range(DIGITS)):
        prefix = F.shiftright("key", digit * DIGIT_BITS)
        # Nodes are at most as many as shards, so they fit in every task.
        sums = (
            keyed.select("first_shard", "size", prefix.alias("prefix"))
            .join(F.broadcast(found), "first_shard")
            .where(F.shiftright("prefix", DIGIT_BITS) == F.col("cut"))
            .groupBy("first_shard", "wanted", "below", "prefix").agg(F.sum("size").alias("bytes"))
        )
        upto = F.col("below") + F.sum("bytes").over(in_order)
        found = sums.withColumn("upto", upto).where(
            (F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("bytes") < F.col("wanted"))
        ).select(
            "first_shard", "wanted", (F.col("upto") - F.col("bytes")).alias("below"),
            F.col("prefix").alias("cut"),
        )
    return found.select("first_shard", "cut")


def _slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    A shard's rows are numbered in runs, each in a task of its own, and shifted by
    the sizes of the runs before.
    """
    runs = rows.count() // ROWS_PER_SLOT_RUN + 1
    in_runs = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "row_hash"), F.lit(runs)))
    sizes = in_runs.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    place = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    )
    return in_runs.withColumn("place", place).join(starts, ["shard", "run"]).withColumn(
        "slot", (F.col("start") + F.col("place") - 1).cast("long")
    )


def shard_documents(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    categories: tuple[str, ...] = ("source", "lang"),
) -> DataFrame:
    """Deal documents into shards of nearly equal bytes that hold similar documents.

    Give the number of ``shards``, or ``target_bytes`` for leaves of about that size.
    Dimensions are the ``categories``, by hash, and the size.  Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text and 1), ``text_crc32``, ``shard`` and ``slot``, the
    row's number in its shard from 0.

    A NULL text counts as empty; NULL metadata is a value of its own.  Repeated
    rows are dealt out like others, so a text with many copies is split where a
    shard is full.  With fewer documents than shards some shards stay empty.
    """
    points = stored(_points(docs, categories), "shard-points")
    axes = len(categories) + 1
    full = points.agg(
        F.sum("size"), *(F.max(F.col("axes")[i]) - F.min(F.col("axes")[i]) for i in range(axes))
    ).first()
    if shards is None:
        shards = -(-(full[0] or 1) // target_bytes) if target_bytes else 1
    spans = [int(x or 0) for x in full[1:]]
    rows = points.withColumns(
        {"first_shard": F.lit(0).cast("int"), "shards": F.lit(shards).cast("int")}
    )
    for _ in range((shards - 1).bit_length()):
        nodes = stored(_widest_axes(rows.where("shards > 1"), spans), "shard-nodes")
        axis = F.get("axes", "axis").cast("long")
        key = F.shiftleft(axis, 2 * DIGIT_BITS) + F.shiftleft("text_hash", DIGIT_BITS) + F.col("row_hash")
        keyed = rows.where("shards > 1").join(
            F.broadcast(nodes.select("first_shard", "axis")), "first_shard"
        ).select("first_shard", "size", key.alias("key"))
        cuts = _cuts(keyed, nodes).join(nodes.select("first_shard", "axis"), "first_shard")
        half = F.floor(F.col("shards") / 2).cast("int")
        goes_left = key <= F.col("cut")
        split = rows.join(F.broadcast(cuts), "first_shard", "left")
        rows = stored(
            split.select(
                *points.columns,
                F.when(F.col("cut").isNull() | goes_left, F.col("first_shard"))
                .otherwise(F.col("first_shard") + half).alias("first_shard"),
                F.when(F.col("cut").isNull(), F.col("shards")).when(goes_left, half)
                .otherwise(F.col("shards") - half).alias("shards"),
            ),
            "shard-rows",
        )
    return _slots(rows.withColumnRenamed("first_shard", "shard")).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
