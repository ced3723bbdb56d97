"""What a card did before: features for fraud models, and where its data may have been stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.columns import epoch_micros
from cardsentry.operators.relational import with_scalar
from cardsentry.schemas import RESULT_REJECT

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def common_purchase_points(fact: DataFrame, chains: DataFrame) -> DataFrame:
    """Terminals that cards used before amount probing began on them.

    ``chains`` is :func:`cardsentry.operators.probing.probing_chains`.  ``lift``
    compares the share of a terminal's cards that were probed after a visit
    with the share of probed cards among all cards.
    """
    onsets = chains.groupBy("card_num").agg(F.min("start_time").alias("onset"))
    visits = (
        fact.where(F.col("card_num").isNotNull())
        .groupBy("card_num", "terminal")
        .agg(F.min("trans_date").alias("first_use"))
        .join(onsets, "card_num", "left")
    )
    probed = visits.groupBy("card_num").agg(F.max(F.col("onset").isNotNull().cast("int")).alias("probed"))
    terminals = (
        visits.where(F.col("terminal").isNotNull())
        .groupBy("terminal")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_if(F.col("first_use") < F.col("onset")).alias("exposed_cards"),
        )
        .where(F.col("exposed_cards") > 0)
        .withColumn("share", F.col("exposed_cards") / F.col("cards"))
    )
    return with_scalar(terminals, probed.agg(F.avg("probed")), "overall").select(
        "terminal", "cards", "exposed_cards", "share", (F.col("share") / F.col("overall")).alias("lift")
    )


def transaction_features(fact: DataFrame) -> DataFrame:
    """Every transaction with what its card had done strictly before it.

    A card's history is cut into days, so that a very busy card is spread
    over tasks.  What is counted of a row also stands in the next day, where
    the 24 hours before a transaction may reach it; older rows count through
    the totals of their days.  Counts of a time span are differences of running
    counts, which take one pass however many rows the span holds.
    """
    tx = (
        fact.where(F.col("card_num").isNotNull())
        .withColumn("t", epoch_micros("trans_date"))
        .withColumn("day", F.floor(F.col("t") / F.lit(DAY)))
    )
    by_day = Window.partitionBy("card_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        tx.groupBy("card_num", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("total"), F.max("t").alias("last"))
        .select(
            "card_num", "day",
            F.coalesce(F.sum("n").over(by_day), F.lit(0)).alias("n_before"),
            F.coalesce(F.sum("total").over(by_day), F.lit(0)).alias("total_before"),
            F.max("last").over(by_day).alias("last_before"),
        )
    )
    first_use = F.min("t").over(Window.partitionBy("card_num", "terminal"))
    is_reject = F.coalesce(F.col("oper_result") == RESULT_REJECT, F.lit(False))
    used = tx.withColumn("rejected", is_reject).withColumn(
        "new_terminal", F.coalesce(F.col("terminal").isNotNull() & (first_use == F.col("t")), F.lit(False))
    )

    by_time = Window.partitionBy("card_num", "day").orderBy("t")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)

    def within(span: int, value: Column) -> Column:
        """The sum of ``value`` over earlier rows at most ``span`` old."""
        older = by_time.rangeBetween(Window.unboundedPreceding, -span - 1)
        zero = F.lit(0)
        return F.coalesce(F.sum(value).over(earlier), zero) - F.coalesce(F.sum(value).over(older), zero)

    own = F.col("own")
    recent = (
        used.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
        .select(
            "card_num", F.when(own, F.col("day")).otherwise(F.col("day") + 1).alias("day"), "t", "amt", "rejected", "own",
            *[F.when(own, F.col(c)).alias(c) for c in ("trans_id", "trans_date", "new_terminal")],
        )
        .select(
            "*",
            within(HOUR, F.lit(1)).alias("tx_1h"),
            within(DAY, F.lit(1)).alias("tx_24h"),
            within(DAY, F.col("rejected").cast("long")).alias("rejects_24h"),
            within(DAY, F.col("amt")).cast("decimal(38,2)").alias("amt_24h"),
            F.max("t").over(earlier).alias("last"),
            F.count_if(own).over(earlier).alias("n"),
            F.coalesce(F.sum(F.when(own, F.col("amt"))).over(earlier), F.lit(0)).alias("total"),
        )
        .where(own)
    )
    count = F.col("n_before") + F.col("n")
    total = F.col("total_before") + F.col("total")
    return (
        recent.join(days, ["card_num", "day"])
        .select(
            "trans_id", "card_num", "trans_date", "amt", "tx_1h", "tx_24h", "rejects_24h", "amt_24h",
            F.floor((F.col("t") - F.coalesce("last", "last_before")) / 1_000_000).alias("seconds_since_last"),
            F.when(total != 0, F.col("amt").cast("double") / (total.cast("double") / count)).alias("amt_ratio"),
            "new_terminal",
        )
    )
