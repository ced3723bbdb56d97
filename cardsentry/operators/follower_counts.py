"""Counts the smaller attempts that follow each rejection, without pairing them up.

A card's transactions are sorted by time, so the followers of a rejection are those with a
smaller amount in one run of rows.  Counting them takes a few steps for each bit of the
row count, whatever the number of followers: 100,000 attempts within 20 minutes have
billions of pairs, and are counted in about a second.

Time is cut into slices, so that a busy card is spread over many tasks.  What a rejection
near the end of a slice may reach in the next one is added to its own.  Transactions that no
rejection of their card can reach, mostly nearly all, are left out before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.columns import epoch_micros
from cardsentry.operators.relational import possible_matches
from cardsentry.schemas import RESULT_REJECT, RESULT_SUCCESS

#: Windows in a slice of time: more spread a card less, fewer copy more rows.
SLICE_WINDOWS = 18
#: Rows that a task gathers before it counts; those of one card and slice stay together.
BLOCK_ROWS = 100_000


def count_smaller(values: np.ndarray, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many of ``values[start:end]`` are below ``limit``, for each of many runs.

    ``values`` and ``limit`` are whole numbers from 0.  Bit by bit, highest first, values are
    parted into those without and with it, and every run follows the side of its limit.
    """
    found = np.zeros(len(start), np.int64)
    highest = max(int(values.max(initial=0)), int(limit.max(initial=0)))
    for bit in reversed(range(highest.bit_length())):
        clear = values >> bit & 1 == 0
        before = np.concatenate([[0], np.cumsum(clear)])
        low_start, low_end, high = before[start], before[end], limit >> bit & 1 == 1
        found += np.where(high, low_end - low_start, 0)
        start = np.where(high, before[-1] + start - low_start, low_start)
        end = np.where(high, before[-1] + end - low_end, low_end)
        values = np.concatenate([values[clear], values[~clear]])
    return found


def last_smaller(values: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """The last place before ``end`` whose value is below ``limit``, or -1, for each of many ends.

    Looks back in blocks of twice the size each, then forward again into the block found.
    """
    least = [values]
    while len(least[-1]) > 1:
        padded = np.append(least[-1], [np.iinfo(np.int64).max] * (len(least[-1]) % 2))
        least.append(padded.reshape(-1, 2).min(1))
    at, level, left = np.full(len(end), -1), np.full(len(end), -1), end.copy()
    for k, blocks in enumerate(least):
        block = (left >> k) - 1
        here = (level < 0) & (left >> k & 1 == 1)
        hit = here & (blocks[np.maximum(block, 0)] < limit)
        at[hit], level[hit] = block[hit], k
        left = np.where(here & ~hit, left - (1 << k), left)
    for k in reversed(range(len(least) - 1)):
        down = np.flatnonzero(level > k)
        right = np.minimum(2 * at[down] + 1, len(least[k]) - 1)
        at[down] = np.where(least[k][right] < limit[down], right, 2 * at[down])
    return at


def _counted(rows: pa.Table, groups: np.ndarray, window: int) -> pa.RecordBatch:
    """The rejections of whole groups, in order of time, that have followers."""
    times, amounts = rows["t"].to_numpy(), np.unique(rows["cents"].to_numpy(), return_inverse=True)[1]
    success = rows["success"].to_numpy()
    anchors = np.flatnonzero(rows["anchor"].to_numpy())
    # One ascending key for all groups: their times lie within two slices of each other.
    span = (SLICE_WINDOWS + 2) * window
    keys = groups * 2 * span + times - rows["slice"].to_numpy() * SLICE_WINDOWS * window
    start = np.searchsorted(keys, keys[anchors], "left")
    end = np.searchsorted(keys, keys[anchors] + window, "right")
    limit = amounts[anchors]
    last = last_smaller(amounts, end, limit)
    some = last >= start
    anchors, start, end, limit, last = (x[some] for x in (anchors, start, end, limit, last))
    successes = np.concatenate([[0], np.cumsum(success)])
    return pa.RecordBatch.from_arrays(
        [
            rows["card_num"].take(anchors).combine_chunks(),
            pa.array(times[anchors]).cast(pa.timestamp("us")),
            pa.array(count_smaller(amounts, start, end, limit)),
            pa.array(count_smaller(amounts[success], successes[start], successes[end], limit)),
            pa.array(times[last]).cast(pa.timestamp("us")),
            rows["trans_id"].take(last).combine_chunks(),
            pa.array(success[last]),
        ],
        names=["card_num", "start_time", "followers", "successes", "last_ts", "last_id", "last_success"],
    )


def follower_counts(fact: DataFrame, window_minutes: int) -> DataFrame:
    """Every rejection that smaller attempts follow: how many, how many succeeded, and the last.

    A follower is another transaction of the card from the rejection's time to
    ``window_minutes`` later, both included, with a smaller amount.  The last one is that
    with the latest time, then the greatest id.  Rows without a card, time or amount take
    no part.  One row per rejection: ``card_num``, ``start_time``, ``followers``,
    ``successes``, ``last_ts``, ``last_id`` and ``last_success``.
    """
    window = window_minutes * 60 * 1_000_000
    width = SLICE_WINDOWS * window
    own = F.floor(F.col("t") / F.lit(width))
    both = F.when(F.col("t") - own * width <= window, F.array(own, own - 1)).otherwise(F.array(own))
    timed = fact.dropna(subset=["card_num", "trans_date", "amt"]).withColumn("t", epoch_micros("trans_date"))
    bucket = F.floor(F.col("t") / F.lit(window))
    reached = timed.where(F.col("oper_result") == RESULT_REJECT).select(
        "card_num", F.explode(F.array(bucket, bucket + 1)).alias("bucket")
    )
    rows = (
        possible_matches(timed, ["card_num", bucket], reached)
        .select(
            "card_num", "trans_id", "t",
            (F.col("amt") * 100).cast("long").alias("cents"),
            F.coalesce(F.col("oper_result") == RESULT_REJECT, F.lit(False)).alias("rejected"),
            F.coalesce(F.col("oper_result") == RESULT_SUCCESS, F.lit(False)).alias("success"),
        )
        .withColumn("slice", F.explode(both))
        .withColumn("anchor", F.col("rejected") & (own == F.col("slice"))).drop("rejected")
        .repartition("card_num", "slice").sortWithinPartitions("card_num", "slice", "t", "trans_id")
    )

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, full = 0, BLOCK_ROWS
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= full:
                table, groups = _grouped(held)
                whole = int(np.searchsorted(groups, groups[-1]))  # the last group may go on
                if whole:
                    yield _counted(table.slice(0, whole), groups[:whole], window)
                held, size = table.slice(whole).to_batches(), size - whole
                full = max(BLOCK_ROWS, 2 * size)
        if size:
            yield _counted(*_grouped(held), window)

    return rows.mapInArrow(
        of_batches,
        "card_num string, start_time timestamp_ntz, followers long, successes long, "
        "last_ts timestamp_ntz, last_id string, last_success boolean",
    )


def _grouped(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    """The rows as one table, and the number of the card and slice of each."""
    table = pa.Table.from_batches(batches).combine_chunks()
    cards = pc.dictionary_encode(table["card_num"]).combine_chunks().indices.to_numpy()
    slices = table["slice"].to_numpy()
    new = (cards[1:] != cards[:-1]) | (slices[1:] != slices[:-1])
    return table, np.concatenate([[0], np.cumsum(new)])
