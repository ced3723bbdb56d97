"""Structured Streaming versions of the daily jobs.

Every job reads a folder of delivery files (see
:mod:`cardsentry.streaming.deliveries`) as a file stream, one file per
trigger, and handles each micro-batch in ``foreachBatch``.  Progress lives
in the stream's checkpoint; the job's own state lives in date-partitioned
tables below its work folder, and every micro-batch only replaces the
folders of the dates it holds.  A micro-batch that is run again after a
restart therefore rewrites the same folders and never duplicates rows.

Results that only grow (loaded transactions, document, blacklist and
multi-city alerts) are appended per date after an anti-join with what was
already emitted.  Probing alerts can be withdrawn by a late transaction
(a success arriving before a chain's last follower), so that job keeps the
current set of hits per date and recomputes only the hours around what a
micro-batch brought.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions.columns import hour_start
from cardsentry.operators import facts, fraud
from cardsentry.operators.batches import complete_dates
from cardsentry.operators.owners import owner_chains, owner_identities
from cardsentry.operators.probing import probing_chains, probing_hit_transactions
from cardsentry.operators.relational import possible_matches
from cardsentry.operators.scd2 import apply_snapshot, empty_history
from cardsentry.operators.staging import stage_blacklist, stage_terminal_snapshots, typed_transactions
from cardsentry.plans import daily
from cardsentry.schemas import (
    FACT_TRANSACTIONS,
    HIT_COLUMNS,
    HITS,
    REPORT_COLUMNS,
    RESULT_REJECT,
    RULE_AMOUNT_PROBING,
    RULE_EXPIRED_ACCOUNT,
    RULE_EXPIRED_PASSPORT,
    TERMINAL_HISTORY,
    TOTAL_AMOUNT_TYPE,
)
from cardsentry.session import run_together, stored
from cardsentry.sources.tables import RawTables
from cardsentry.streaming.deliveries import DELIVERY, MANIFEST, DatedTable, split_delivery

BatchHook = Callable[[int], None]

_S, _D = T.StringType(), T.DateType()
_FACT = T.StructType([f for f in FACT_TRANSACTIONS.fields if f.name != "batch_date"])
_IDS = T.StructType([T.StructField("transaction_id", _S)])
_REJECTS = T.StructType(
    [T.StructField(c, _S) for c in ("transaction_id", "transaction_date", "amount", "card_num", "file_name", "reject_reason")]
)
_STAGED_TERMINALS = T.StructType([T.StructField(c, _S) for c in ("terminal_id", "terminal_type", "terminal_city", "terminal_address")])
_STAGED_BLACKLIST = T.StructType([T.StructField("passport", _S), T.StructField("entry_date", _D)])
_PROBING_HITS = T.StructType(
    [T.StructField("trans_id", _S), T.StructField("trans_date", T.TimestampNTZType()), T.StructField("card_num", _S)]
)
_VOLUME = T.StructType(
    [
        T.StructField("terminal", _S),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("reject_count", T.LongType()),
        T.StructField("total_amt", TOTAL_AMOUNT_TYPE),
    ]
)


@dataclass(frozen=True)
class StaticInputs:
    """Inputs that do not stream: master data and the delivery-folder listing."""

    cards: DataFrame
    accounts: DataFrame
    card_holders: DataFrame
    feed_files: DataFrame

    def identities(self, listing: DataFrame | None = None) -> DataFrame:
        return owner_identities(owner_chains(self.cards, self.accounts, self.card_holders), listing)


def run_delivery_stream(
    spark: SparkSession,
    manifests: str,
    checkpoint: str,
    handle: Callable[[DataFrame, dt.date], None],
    on_batch: BatchHook | None = None,
) -> None:
    """Read the manifest folder to its end, handing each announced delivery to ``handle``.

    A micro-batch holds one manifest row per announced date (one, with one
    manifest per trigger); each date's delivery is read as a batch table and
    handled in date order.
    """

    def each(batch: DataFrame, epoch: int) -> None:
        for row in sorted(batch.collect(), key=lambda r: r["batch_date"]):
            part = spark.read.schema(DELIVERY).parquet(row["delivery_path"])
            handle(part, row["batch_date"])
        if on_batch is not None:
            on_batch(epoch)

    stream = spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 1).parquet(manifests)
    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class TransactionLoad:
    """The transaction fact kept by a stream: first delivery of an id wins, conflicts left out.

    Dates arrive in ascending order, so an id's first date in the stream is
    its earliest batch.  Ids seen on an earlier date, loaded or conflicting,
    are never loaded again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.fact = DatedTable(spark, f"{root}/fact_transactions", _FACT)
        self.seen = DatedTable(spark, f"{root}/seen_ids", _IDS)
        self.rejects = DatedTable(spark, f"{root}/transaction_rejects", _REJECTS)

    def load(self, txn_rows: DataFrame, d: dt.date) -> DataFrame:
        typed = stored(typed_transactions(txn_rows), "typed-transactions")
        earlier = self.seen.before(d).select(F.col("transaction_id").alias("trans_id"))
        special = stored(facts.special_ids(typed, earlier), "special-ids")
        rejects = typed.where(F.col("reject_reason").isNotNull()).select(
            "transaction_id", F.col("raw_transaction_date").alias("transaction_date"),
            F.col("raw_amount").alias("amount"), "card_num", "file_name", "reject_reason",
        )
        run_together(
            lambda: self.fact.write(facts.load_new_transactions(typed, special), d),
            # Repeats within a date do no harm here, and finding them would move all ids.
            lambda: self.seen.write(typed.where(F.col("reject_reason").isNull()).select("transaction_id"), d),
            lambda: self.rejects.write(rejects, d),
        )
        return self.fact.on(d)

    def result(self) -> DataFrame:
        return self.fact.read().select(*[f.name for f in FACT_TRANSACTIONS.fields])


def _emit_new(alerts: DatedTable, candidates: DataFrame, d: dt.date) -> None:
    """Append the candidates not emitted on an earlier date, as the alerts of ``d``."""
    earlier = alerts.before(d).select(*HIT_COLUMNS)
    cond = None
    for c in HIT_COLUMNS:
        e = candidates[c].eqNullSafe(earlier[c])
        cond = e if cond is None else cond & e
    alerts.write(candidates.select(*HIT_COLUMNS).distinct().join(earlier, cond, "left_anti"), d)


def stream_load_transactions(
    spark: SparkSession, manifests: str, work: str, on_batch: BatchHook | None = None
) -> DataFrame:
    """Load the transaction fact from the stream; rejects are quarantined per date."""
    load = TransactionLoad(spark, work)
    run_delivery_stream(
        spark, manifests, f"{work}/_checkpoint",
        lambda part, d: load.load(split_delivery(part).txn_feed, d), on_batch,
    )
    return load.result()


def stream_terminal_history(
    spark: SparkSession, manifests: str, work: str, static: StaticInputs, on_batch: BatchHook | None = None
) -> DataFrame:
    """Merge each complete date's snapshot into the type-2 history as it arrives."""
    history = DatedTable(spark, f"{work}/terminal_history", TERMINAL_HISTORY)
    complete = {r["batch_date"] for r in complete_dates(static.feed_files).collect()}

    def handle(part: DataFrame, d: dt.date) -> None:
        if d not in complete:
            return
        prior_date = history.latest_before(d)
        prior = (
            history.on(prior_date).drop("batch_date") if prior_date is not None else empty_history(spark)
        )
        snapshot = stage_terminal_snapshots(split_delivery(part).terminal_snapshots)
        history.write(apply_snapshot(prior, snapshot, d), d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    last = history.latest_before(dt.date.max)
    if last is None:
        return empty_history(spark)
    return history.on(last).drop("batch_date")


def stream_blacklist_alerts(
    spark: SparkSession, manifests: str, work: str, static: StaticInputs, on_batch: BatchHook | None = None
) -> DataFrame:
    """Blacklist alerts for new transactions and, when a listing arrives or moves earlier, old ones."""
    load = TransactionLoad(spark, work)
    staged_bl = DatedTable(spark, f"{work}/stg_passport_blacklist", _STAGED_BLACKLIST)
    alerts = DatedTable(spark, f"{work}/alerts", HITS)

    def handle(part: DataFrame, d: dt.date) -> None:
        parts = split_delivery(part)
        before = staged_bl.before(d)
        staged_bl.write(stage_blacklist(parts.blacklist_feed), d)
        listing_before = facts.blacklist_listing(before)
        listing_now = facts.blacklist_listing(staged_bl.through(d))
        changed = listing_now.join(
            listing_before.withColumnRenamed("listed_on", "old"), "passport", "left"
        ).where(F.col("old").isNull() | (F.col("listed_on") < F.col("old")))
        fact_before = load.fact.before(d)
        new_fact = load.load(parts.txn_feed, d)
        ids_now = static.identities(listing_now)
        ids_changed = stored(
            ids_now.join(changed.select(F.col("passport").alias("passport_num")), "passport_num", "left_semi"),
            "newly-listed-identities",
        )
        of_changed = possible_matches(fact_before, ["card_num"], ids_changed.select("card_num"))
        candidates = fraud.fraud_blacklisted_passport(new_fact, ids_now).unionByName(
            fraud.fraud_blacklisted_passport(of_changed, ids_changed)
        )
        _emit_new(alerts, candidates, d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    return alerts.read().select(*HIT_COLUMNS)


def stream_expired_document_alerts(
    spark: SparkSession, manifests: str, work: str, static: StaticInputs, on_batch: BatchHook | None = None
) -> DataFrame:
    """Expired-passport and ended-contract alerts, checked as each transaction is loaded."""
    load = TransactionLoad(spark, work)
    alerts = DatedTable(spark, f"{work}/alerts", HITS)
    identities = static.identities()

    def handle(part: DataFrame, d: dt.date) -> None:
        new_fact = load.load(split_delivery(part).txn_feed, d)
        hits = fraud.document_rule_hits(new_fact, identities, (RULE_EXPIRED_PASSPORT, RULE_EXPIRED_ACCOUNT))
        _emit_new(alerts, hits, d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    return alerts.read().select(*HIT_COLUMNS)


def stream_multi_city_alerts(
    spark: SparkSession, manifests: str, work: str, static: StaticInputs, on_batch: BatchHook | None = None
) -> DataFrame:
    """Multi-city alerts; an hour is re-checked when it gains a transaction or a terminal a city."""
    load = TransactionLoad(spark, work)
    terminals = DatedTable(spark, f"{work}/stg_terminals", _STAGED_TERMINALS)
    alerts = DatedTable(spark, f"{work}/alerts", HITS)
    identities = static.identities()

    def handle(part: DataFrame, d: dt.date) -> None:
        parts = split_delivery(part)
        cities_before = fraud.terminal_cities(terminals.before(d))
        terminals.write(
            parts.terminal_snapshots.where(F.col("terminal_id").isNotNull())
            .select(*_STAGED_TERMINALS.fieldNames()).distinct(),
            d,
        )
        cities_now = fraud.terminal_cities(terminals.through(d))
        new_pairs = cities_now.join(cities_before, ["terminal_id", "terminal_city"], "left_anti")
        fact_before = load.fact.before(d)
        new_fact = load.load(parts.txn_feed, d)
        fact_now = load.fact.through(d)
        touched = stored(
            new_fact.select("card_num", hour_start("trans_date").alias("hour_start"))
            .unionByName(
                fact_before.join(
                    new_pairs.select(F.col("terminal_id").alias("terminal")), "terminal", "left_semi"
                ).select("card_num", hour_start("trans_date").alias("hour_start"))
            )
            .where(F.col("card_num").isNotNull())
            .distinct(),
            "touched-hours",
        )
        key = ["card_num", "hour_start"]
        scope = possible_matches(fact_now.withColumn("hour_start", hour_start("trans_date")), key, touched).join(
            touched, key, "left_semi"
        )
        hours = fraud.multi_city_hours(scope, cities_now)
        _emit_new(alerts, fraud.fraud_multi_city(scope.drop("hour_start"), hours, identities), d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    return alerts.read().select(*HIT_COLUMNS)


def stream_amount_probing_alerts(
    spark: SparkSession, manifests: str, work: str, static: StaticInputs, on_batch: BatchHook | None = None
) -> DataFrame:
    """Probing alerts over all loaded transactions of each card, late ones included.

    A new transaction can only change hits on its card within 20 minutes.  So a micro-batch
    judges the clock hours of its transactions and those beside them again, from the rows of
    one hour more on each side; all other hits stay.
    """
    load = TransactionLoad(spark, work)
    found = DatedTable(spark, f"{work}/probing_hits", _PROBING_HITS)
    key = ["card_num", "hour"]

    def within(hours: int, keys: DataFrame) -> DataFrame:
        near = F.array(*[F.col("hour") + F.expr(f"INTERVAL {n} HOUR") for n in range(-hours, hours + 1)])
        return keys.select("card_num", F.explode(near).alias("hour")).distinct()

    def handle(part: DataFrame, d: dt.date) -> None:
        new_fact = load.load(split_delivery(part).txn_feed, d)
        hours = new_fact.select("card_num", hour_start("trans_date").alias("hour")).dropna().distinct()
        judged, needed = run_together(
            lambda: stored(within(1, hours), "judged-hours"), lambda: stored(within(2, hours), "needed-hours")
        )
        fact = load.fact.through(d).withColumn("hour", hour_start("trans_date"))
        scope = stored(possible_matches(fact, key, needed).join(needed, key, "left_semi"), "rows-around-new")
        hits = probing_hit_transactions(scope, stored(probing_chains(scope), "probing-chains")).withColumn("hour", hour_start("trans_date"))
        hits = hits.join(judged, key, "left_semi")
        prior_date = found.latest_before(d)
        if prior_date is not None:
            prior = found.on(prior_date).withColumn("hour", hour_start("trans_date"))
            hits = hits.unionByName(prior.join(judged, key, "left_anti").select(*hits.columns))
        found.write(hits, d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    last = found.latest_before(dt.date.max)
    if last is None:
        return spark.createDataFrame([], HITS)
    return fraud.attach_identity(found.on(last), static.identities(), RULE_AMOUNT_PROBING).select(*HIT_COLUMNS).distinct()


def stream_terminal_hourly_volume(
    spark: SparkSession, manifests: str, work: str, on_batch: BatchHook | None = None
) -> DataFrame:
    """Per-terminal clock-hour counts and amounts over the loaded stream, late rows included.

    Each date adds its loaded rows' partial counts; the running result sums
    the partials, so a late row lands in its own hour whenever it arrives.
    """
    load = TransactionLoad(spark, work)
    partials = DatedTable(spark, f"{work}/hourly_partials", _VOLUME)

    def handle(part: DataFrame, d: dt.date) -> None:
        new_fact = load.load(split_delivery(part).txn_feed, d)
        partials.write(_hourly(new_fact), d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    return (
        partials.read()
        .groupBy("terminal", "hour_start")
        .agg(
            F.sum("tx_count").cast("bigint").alias("tx_count"),
            F.sum("reject_count").cast("bigint").alias("reject_count"),
            F.sum("total_amt").cast(TOTAL_AMOUNT_TYPE).alias("total_amt"),
        )
    )


def _hourly(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("terminal").isNotNull())
        .groupBy("terminal", hour_start("trans_date").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_if(F.col("oper_result") == RESULT_REJECT).alias("reject_count"),
            F.sum("amt").cast(TOTAL_AMOUNT_TYPE).alias("total_amt"),
        )
    )


def stream_fraud_report(
    spark: SparkSession, manifests: str, work: str, static: StaticInputs, on_batch: BatchHook | None = None
) -> DataFrame:
    """The fraud report maintained from the delivery stream, one daily run per complete date."""
    warehouse = daily.Warehouse(spark, f"{work}/warehouse")

    def handle(part: DataFrame, d: dt.date) -> None:
        parts = split_delivery(part)
        feeds = RawTables(
            txn_feed=parts.txn_feed,
            terminal_snapshots=parts.terminal_snapshots,
            blacklist_feed=parts.blacklist_feed,
            cards=static.cards,
            accounts=static.accounts,
            card_holders=static.card_holders,
            feed_files=static.feed_files,
        )
        daily.daily_batch_run(spark, feeds, warehouse, d)

    run_delivery_stream(spark, manifests, f"{work}/_checkpoint", handle, on_batch)
    return daily.read_report(warehouse).select(*REPORT_COLUMNS)

