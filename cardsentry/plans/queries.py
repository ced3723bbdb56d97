"""Named queries: each takes a session and a folder of raw tables and returns a DataFrame.

The folder holds ``txn_feed``, ``terminal_snapshots``, ``blacklist_feed``,
``cards``, ``accounts``, ``card_holders`` and ``feed_files`` as Parquet.
Queries that must persist state (staging, facts, history, the daily job)
write below the session's checkpoint folder, in a fresh folder per call,
and return what they wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.columns import date_literal, without_spaces
from cardsentry.operators import analytics, blacklist, facts, fraud, inspection, quality, quarantine, scd2
from cardsentry.operators.batches import batch_completeness as _completeness
from cardsentry.operators.batches import complete_dates
from cardsentry.operators.batches import scan_dated_batch as _scan
from cardsentry.operators.card_activity import common_purchase_points as _purchase_points
from cardsentry.operators.card_activity import transaction_features as _features
from cardsentry.operators.early_warning import learn_risks, score_risks
from cardsentry.operators.evidence import case_evidence
from cardsentry.operators.linked_holders import linked_holder_groups as _holder_groups
from cardsentry.operators.owners import owner_chains, owner_identities
from cardsentry.operators.owners import transaction_owners as _owners
from cardsentry.operators.probing import probing_chain_members as _chain_members
from cardsentry.operators.probing import probing_chains as _chains
from cardsentry.operators.probing import probing_hit_transactions
from cardsentry.operators.release import pseudonymised
from cardsentry.operators.staging import stage_blacklist as _stage_blacklist
from cardsentry.operators.staging import stage_terminal_snapshots as _stage_terminals
from cardsentry.operators.staging import stage_transactions as _stage_transactions
from cardsentry.operators.staging import typed_transactions
from cardsentry.plans import daily
from cardsentry.plans.deliveries import load_delivered_files, terminals_in, transactions_in
from cardsentry.plans.evaluation import hits_missing_from, rule_hits
from cardsentry.plans.history import build_terminal_history
from cardsentry.schemas import (
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FEED_BLACKLIST,
    FEED_TERMINALS,
    FEED_TRANSACTIONS,
    HISTORY_COLUMNS,
    REPORT,
    REPORT_COLUMNS,
    RULE_AMOUNT_PROBING,
    RULE_EXPIRED_PASSPORT,
)
from cardsentry.session import new_work_dir, stored
from cardsentry.sources.tables import RawTables, read_raw_tables, read_table

SCD2_DATE = dt.date(2021, 3, 5)
DAILY_RUN_DATE = dt.date(2021, 3, 5)
REPORT_DT = dt.datetime(2021, 3, 11, 0, 0, 0)
POINT_IN_TIME = dt.datetime(2021, 3, 5, 12, 0, 0)
LATE_DATE = dt.date(2021, 3, 2)
BLACKLIST_AS_OF = dt.date(2021, 3, 5)
HITS_AS_OF = dt.date(2021, 3, 5)
EXPIRING_AS_OF = dt.date(2021, 3, 1)
EXPIRING_HORIZON_DAYS = 30
WARNING_SINCE = dt.datetime(2021, 3, 8)
#: Made up for trial runs; a real release is given a secret key.
TRIAL_KEY = b"trial release"
TOP_K = 20
HEAVY_PHI = 0.0005


# ---------------------------------------------------------------- building blocks


def raw(spark: SparkSession, folder: str) -> RawTables:
    return read_raw_tables(spark, folder)


def loaded_transactions(t: RawTables) -> DataFrame:
    return facts.load_transactions(_stage_transactions(t.txn_feed))


def _chains_of(t: RawTables) -> DataFrame:
    return owner_chains(t.cards, t.accounts, t.card_holders)


def _identities(t: RawTables) -> DataFrame:
    listing = facts.blacklist_listing(_stage_blacklist(t.blacklist_feed))
    return owner_identities(_chains_of(t), listing)


def stored_fact(spark: SparkSession, t: RawTables) -> DataFrame:
    return stored(loaded_transactions(t), "dwh_fact_transactions")


def _hits(t: RawTables, spark: SparkSession | None = None) -> DataFrame:
    spark = spark or t.txn_feed.sparkSession
    fact = stored_fact(spark, t)
    identities = stored(_identities(t), "owner_identities")
    return rule_hits(fact, identities, fraud.terminal_cities(t.terminal_snapshots))


def _complete_dates_list(t: RawTables) -> list[dt.date]:
    return daily.complete_batch_dates(t.feed_files)


def _history(t: RawTables, before: dt.date | None = None) -> DataFrame:
    """The terminal history over complete dates (before ``before``), computed in one pass."""
    dates = complete_dates(t.feed_files)
    if before is not None:
        dates = dates.where(F.col("batch_date") < date_literal(before))
    staged = _stage_terminals(t.terminal_snapshots).join(dates, "batch_date", "left_semi")
    return scd2.history_from_snapshots(staged, dates).select(*HISTORY_COLUMNS)


def _snapshot_of(t: RawTables, d: dt.date) -> DataFrame:
    return _stage_terminals(t.terminal_snapshots).where(F.col("batch_date") == date_literal(d))


def _changes(t: RawTables, d: dt.date) -> DataFrame:
    return scd2.snapshot_changes(_history(t, before=d), _snapshot_of(t, d))


def _replayed(spark: SparkSession, t: RawTables, name: str) -> daily.Warehouse:
    wh = daily.Warehouse(spark, new_work_dir(spark, name))
    daily.replay_all_batches(spark, t, wh)
    return wh


# ---------------------------------------------------------------- batches and staging


def scan_dated_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files of the delivery listing with their feed and business date."""
    return _scan(raw(spark, folder).feed_files)


def batch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per business date, the feeds still missing and whether the date is complete."""
    return _completeness(raw(spark, folder).feed_files)


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction staging by batch date, with rejects quarantined beside it."""
    t = raw(spark, folder)
    work = new_work_dir(spark, "stage_transactions")
    staged = _stage_transactions(t.txn_feed)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (
        staged.where(F.col("reject_reason").isNull())
        .write.mode("overwrite").options(**writer_opts).partitionBy("batch_date")
        .parquet(f"{work}/stg_transactions")
    )
    (
        staged.where(F.col("reject_reason").isNotNull())
        .write.mode("overwrite").options(**writer_opts).partitionBy("batch_date")
        .parquet(f"{work}/stg_transaction_rejects")
    )
    schema = staged.schema
    back = [
        spark.read.schema(schema).parquet(f"{work}/{name}")
        for name in ("stg_transactions", "stg_transaction_rejects")
    ]
    return back[0].unionByName(back[1]).select(*staged.columns)


def stage_terminal_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One typed snapshot per business date, a rerun of a date replacing it."""
    t = raw(spark, folder)
    work = new_work_dir(spark, "stage_terminal_snapshots")
    staged = _stage_terminals(t.terminal_snapshots)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_date"
    ).parquet(f"{work}/stg_terminals")
    return spark.read.schema(staged.schema).parquet(f"{work}/stg_terminals").select(*staged.columns)


def stage_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered blacklist entry, typed, by batch date."""
    t = raw(spark, folder)
    work = new_work_dir(spark, "stage_blacklist")
    staged = _stage_blacklist(t.blacklist_feed)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_date"
    ).parquet(f"{work}/stg_passport_blacklist")
    return spark.read.schema(staged.schema).parquet(f"{work}/stg_passport_blacklist").select(
        *staged.columns
    )


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that cannot enter the fact, with the reason, from the rejects table beside it."""
    rejects = facts.transaction_rejects(typed_transactions(raw(spark, folder).txn_feed))
    path = f"{new_work_dir(spark, 'transaction_rejects')}/dwh_fact_transaction_rejects"
    replace_batches(rejects, path)
    return spark.read.schema(rejects.schema).parquet(path).select(*rejects.columns)


def replace_batches(rows: DataFrame, path: str) -> None:
    """Write each batch date's rows in place of those it wrote before; other dates' stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(path)


def redelivered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered more than once and whether their copies agree."""
    return facts.redelivered_transactions(_stage_transactions(raw(spark, folder).txn_feed))


def rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction file: rows delivered, loaded, and rejected by reason."""
    t = raw(spark, folder)
    typed = typed_transactions(t.txn_feed)
    return facts.rejects_by_file(typed, stored(facts.repeated_ids(typed), "repeated-ids"))


# ---------------------------------------------------------------- facts and master data


def load_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Cards, accounts and holders written without repeats; returns the holders."""
    t = raw(spark, folder)
    work = new_work_dir(spark, "load_master_data")
    for name, df in (("cards", t.cards), ("accounts", t.accounts), ("card_holders", t.card_holders)):
        facts.distinct_rows(df).write.mode("overwrite").parquet(f"{work}/{name}")
    return spark.read.schema(t.card_holders.schema).parquet(f"{work}/card_holders")


def quarantine_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with missing or contradictory keys or overlong text, held back with the reasons."""
    t, work = raw(spark, folder), new_work_dir(spark, "quarantine_master_data")
    found = []
    for name, table, key in (
        ("cards", t.cards, "card_num"), ("accounts", t.accounts, "account"), ("card_holders", t.card_holders, "client_id"),
    ):
        judged = stored(quarantine.judged_rows(table, key), name)
        quarantine.write_judged(judged, f"{work}/{name}", f"{work}/{name}_quarantine")
        held_back = spark.read.schema(judged.schema).parquet(f"{work}/{name}_quarantine")
        found.append(quarantine.held_back_by_key(held_back, name, key))
    return reduce(DataFrame.unionByName, found)


def append_new_transactions(spark: SparkSession, staged: DataFrame, fact_path: str) -> DataFrame:
    """Append ids not yet in the fact at ``fact_path``; conflicting ids go to a rejects table.

    The per-id decision is aggregated once and stored, and both the fact rows
    and the conflicts are read from it.
    """
    versions = stored(facts.transaction_versions(staged), "transaction_versions")
    existing = _read_or_empty(spark, fact_path, FACT_TRANSACTIONS)
    new = facts.loaded_from_versions(versions).join(existing.select("trans_id"), "trans_id", "left_anti")
    new.write.mode("append").partitionBy("batch_date").parquet(fact_path)
    replace_batches(facts.conflicts_from_versions(versions), f"{fact_path}_conflicts")
    return spark.read.schema(FACT_TRANSACTIONS).parquet(fact_path)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact: first delivery of each id wins, conflicts left out."""
    t = raw(spark, folder)
    path = f"{new_work_dir(spark, 'load_transactions')}/dwh_fact_transactions"
    return append_new_transactions(spark, _stage_transactions(t.txn_feed), path).select(
        *[f.name for f in FACT_TRANSACTIONS.fields]
    )


def load_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """The blacklist fact, appended passport by passport in batch order."""
    t = raw(spark, folder)
    path = f"{new_work_dir(spark, 'load_blacklist')}/dwh_fact_passport_blacklist"
    loaded = facts.load_blacklist(_stage_blacklist(t.blacklist_feed))
    existing = _read_or_empty(spark, path, FACT_BLACKLIST)
    loaded.join(existing.select("passport_num"), "passport_num", "left_anti").write.mode(
        "append"
    ).parquet(path)
    return spark.read.schema(FACT_BLACKLIST).parquet(path)


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded transactions that arrived in a later batch than their own date."""
    return facts.late_transactions(loaded_transactions(raw(spark, folder)))


def transaction_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded transaction with its card's account and holder."""
    t = raw(spark, folder)
    return _owners(loaded_transactions(t), _chains_of(t))


# ---------------------------------------------------------------- fraud rules and report


def fraud_blacklisted_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made while the owner's passport was blacklisted."""
    t = raw(spark, folder)
    return fraud.fraud_blacklisted_passport(loaded_transactions(t), _identities(t))


def fraud_expired_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made after the owner's passport had expired."""
    t = raw(spark, folder)
    return fraud.fraud_expired_passport(loaded_transactions(t), _identities(t))


def fraud_expired_account(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions made after the card's account contract had ended."""
    t = raw(spark, folder)
    return fraud.fraud_expired_account(loaded_transactions(t), _identities(t))


def multi_city_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Card and clock hour pairs with terminals of more than one city."""
    t = raw(spark, folder)
    return fraud.multi_city_hours(loaded_transactions(t), fraud.terminal_cities(t.terminal_snapshots))


def fraud_multi_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction of a card in a clock hour with more than one city."""
    t = raw(spark, folder)
    fact = stored_fact(spark, t)
    hours = fraud.multi_city_hours(fact, fraud.terminal_cities(t.terminal_snapshots))
    return fraud.fraud_multi_city(fact, hours, _identities(t))


def probing_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Rejections followed within 20 minutes by three or more smaller attempts, no early success."""
    return _chains(stored_fact(spark, raw(spark, folder)))


def probing_chain_members(spark: SparkSession, folder: str) -> DataFrame:
    """The followers of every qualifying probing chain, to review why a success was flagged."""
    return _chain_members(stored_fact(spark, raw(spark, folder)))


def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Successes that end an amount-probing sequence."""
    t = raw(spark, folder)
    fact = stored_fact(spark, t)
    hit_tx = probing_hit_transactions(fact, stored(_chains(fact), "probing-chains"))
    return fraud.attach_identity(hit_tx, _identities(t), RULE_AMOUNT_PROBING)


def fraud_hits_all_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The hits of all five rules in one labelled set."""
    return _hits(raw(spark, folder))


def missed_fraud_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits that the rules miss because a card or passport number is written with other spacing.

    The rules run twice: on the numbers as they are, and without white space.
    """
    t = raw(spark, folder)
    fact = stored_fact(spark, t)
    cities = fraud.terminal_cities(t.terminal_snapshots)
    found = rule_hits(fact, stored(_identities(t), "owner_identities"), cities)

    spaceless = {"card_num": without_spaces("card_num")}
    chains = owner_chains(t.cards.withColumns(spaceless), t.accounts, t.card_holders)
    listing = facts.blacklist_listing(
        _stage_blacklist(t.blacklist_feed).withColumn("passport", without_spaces("passport"))
    ).withColumnRenamed("passport", "listed")
    # The listing by each holder's own spelling, which the hits are to carry.
    spelt = t.card_holders.select(F.col("passport_num").alias("passport")).distinct()
    listing = spelt.join(listing, without_spaces("passport") == F.col("listed")).drop("listed")
    identities = stored(owner_identities(chains, listing), "owner_identities_spaceless")
    hits = rule_hits(stored(fact.withColumns(spaceless), "fact_spaceless"), identities, cities)
    return hits_missing_from(hits, found, fact)


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals where card data may have been stolen: used by cards before probing began on them."""
    fact = stored_fact(spark, raw(spark, folder))
    return _purchase_points(fact, _chains(fact))


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction with what its card had done before, as input for a fraud model."""
    return _features(stored_fact(spark, raw(spark, folder)))


def linked_holder_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Holders who share a phone or passport, directly or through others, and who of them is blacklisted."""
    t = raw(spark, folder)
    return _holder_groups(t.card_holders, facts.load_blacklist(_stage_blacklist(t.blacklist_feed)))


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report from one evaluation over all data, appended to an empty report."""
    path = f"{new_work_dir(spark, 'fraud_report')}/rep_fraud"
    return append_to_report(_hits(raw(spark, folder)), path, REPORT_DT)


def append_to_report(hits: DataFrame, path: str, report_dt: dt.datetime) -> DataFrame:
    """Append the latest hit of each pair that the report at ``path`` lacks; returns the report."""
    spark = hits.sparkSession
    reported = _read_or_empty(spark, path, REPORT)
    fraud.new_report_rows(hits, reported, report_dt).write.mode("append").parquet(path)
    return spark.read.schema(REPORT).parquet(path).select(*REPORT_COLUMNS)


def fraud_case_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of the fraud report, the transactions that prove it."""
    t = raw(spark, folder)
    fact, identities = stored_fact(spark, t), stored(_identities(t), "owner_identities")
    hits = stored(rule_hits(fact, identities, fraud.terminal_cities(t.terminal_snapshots)), "hits")
    chains = stored(_chains(fact), "probing_chains")
    return case_evidence(fact, hits, identities, chains, inspection.terminal_city_set(t.terminal_snapshots))


def delivered_through(t: RawTables, through: dt.date) -> RawTables:
    """The raw inputs as known after the daily runs up to ``through``.

    The three feeds are cut to the files of complete business dates up to
    and including ``through``; master data stays whole.  The file names
    come from the delivery listing (a few files per date), so the cut is a
    plain ``IN`` filter that reaches the feed scans.
    """
    kept = complete_dates(t.feed_files).where(F.col("batch_date") <= date_literal(through))
    names: dict[str, list[str]] = {FEED_TRANSACTIONS: [], FEED_TERMINALS: [], FEED_BLACKLIST: []}
    for r in _scan(t.feed_files).join(kept, "batch_date", "left_semi").select("feed", "file_name").collect():
        names.setdefault(r["feed"], []).append(r["file_name"])

    def cut(feed: DataFrame, kind: str) -> DataFrame:
        return feed.where(F.col("file_name").isin(sorted(names[kind])))

    return dataclasses.replace(
        t,
        txn_feed=cut(t.txn_feed, FEED_TRANSACTIONS),
        terminal_snapshots=cut(t.terminal_snapshots, FEED_TERMINALS),
        blacklist_feed=cut(t.blacklist_feed, FEED_BLACKLIST),
    )


def rule_hits_as_of(spark: SparkSession, folder: str, through: dt.date = HITS_AS_OF) -> DataFrame:
    """The hits of all rules over what complete dates up to ``through`` delivered.

    Explains a past report: the transactions, listings and terminal cities
    known on that date, evaluated in one pass like :func:`fraud_hits_all_rules`.
    """
    return _hits(delivered_through(raw(spark, folder), through), spark)


def fraud_report_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report with the rules' original Russian labels, as the bank's analysts read it."""
    return fraud.labelled_report(fraud_report(spark, folder))


def fraud_hits_by_rule_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and affected passports per rule and day."""
    return analytics.fraud_hits_by_rule_day(_hits(raw(spark, folder)))


def client_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per passport: rules, hits, transactions, first and last hit."""
    return analytics.client_fraud_profile(_hits(raw(spark, folder)))


def expired_passport_report(spark: SparkSession, folder: str) -> DataFrame:
    """Holders who transacted on an expired passport, and when they last did."""
    t = raw(spark, folder)
    hits = fraud.document_rule_hits(loaded_transactions(t), _identities(t), (RULE_EXPIRED_PASSPORT,))
    return analytics.last_hit_per_passport(hits)


# ---------------------------------------------------------------- operational reports


def daily_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day: counts by result, total amount, distinct cards."""
    return analytics.daily_transaction_summary(loaded_transactions(raw(spark, folder)))


def terminal_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal and day: transactions, rejections, amount, distinct cards."""
    return analytics.terminal_daily_volume(loaded_transactions(raw(spark, folder)))


def card_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and clock hour: transactions, terminals and amount."""
    return analytics.card_hourly_activity(loaded_transactions(raw(spark, folder)))


def rejection_rate_by_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals ranked by their share of rejected transactions."""
    return analytics.rejection_rate_by_terminal(loaded_transactions(raw(spark, folder)))


def top_terminals_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest terminals and their share of all transactions."""
    return analytics.top_terminals_by_volume(loaded_transactions(raw(spark, folder)), TOP_K)


def approx_distinct_cards_per_terminal_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cards per terminal and day."""
    return analytics.approx_distinct_cards_per_terminal_day(loaded_transactions(raw(spark, folder)))


def approx_daily_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated active cards per day and over the whole period."""
    return analytics.approx_daily_distinct_cards(loaded_transactions(raw(spark, folder)))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per operation type and result."""
    return analytics.approx_amount_quantiles(loaded_transactions(raw(spark, folder)))


def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards making an unusually large share of all transactions."""
    return analytics.heavy_cards(loaded_transactions(raw(spark, folder)), HEAVY_PHI)


def expiring_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passports and contracts ending within 30 days after 1 March 2021."""
    t = raw(spark, folder)
    return analytics.expiring_documents(
        t.accounts, t.card_holders, EXPIRING_AS_OF, EXPIRING_HORIZON_DAYS
    )


# ---------------------------------------------------------------- blacklist


def blacklist_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each day's accumulated blacklist file differs from the previous one."""
    return blacklist.blacklist_daily_changes(_stage_blacklist(raw(spark, folder).blacklist_feed))


def backdated_blacklist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Passports whose listing date changed between files."""
    staged = _stage_blacklist(raw(spark, folder).blacklist_feed)
    return blacklist.backdated_blacklist_entries(staged, facts.load_blacklist(staged))


def blacklist_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Passports on the blacklist on 5 March 2021, as known then."""
    return blacklist.blacklist_as_of(_stage_blacklist(raw(spark, folder).blacklist_feed), BLACKLIST_AS_OF)


# ---------------------------------------------------------------- quality


def master_data_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Key rules of the master tables: NULL keys, repeats, conflicting keys."""
    t = raw(spark, folder)
    return quality.master_data_checks(t.cards, t.accounts, t.card_holders)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References that lead nowhere."""
    t = raw(spark, folder)
    return quality.orphan_references(
        t.cards, t.accounts, t.card_holders, loaded_transactions(t), t.terminal_snapshots
    )


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than the warehouse allows."""
    t = raw(spark, folder)
    return quality.length_violations(
        {
            "txn_feed": t.txn_feed,
            "terminal_snapshots": t.terminal_snapshots,
            "blacklist_feed": t.blacklist_feed,
            "cards": t.cards,
            "accounts": t.accounts,
            "card_holders": t.card_holders,
        }
    )


# ---------------------------------------------------------------- terminal history


def terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 terminal history over all complete dates, persisted after each date."""
    t = raw(spark, folder)
    work = new_work_dir(spark, "terminal_history")
    return build_terminal_history(
        spark, _stage_terminals(t.terminal_snapshots), _complete_dates_list(t), work
    )


def scd2_apply_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history after applying 5 March 2021's snapshot to the earlier history."""
    t = raw(spark, folder)
    return scd2.apply_snapshot(_history(t, before=SCD2_DATE), _snapshot_of(t, SCD2_DATE), SCD2_DATE)


def scd2_new_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """First or renewed versions opened by 5 March 2021's snapshot."""
    return scd2.new_terminal_versions(_changes(raw(spark, folder), SCD2_DATE), SCD2_DATE)


def scd2_closed_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions ended because 5 March 2021's snapshot changed them."""
    return scd2.closed_changed_versions(_changes(raw(spark, folder), SCD2_DATE), SCD2_DATE)


def scd2_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """New versions opened for terminals 5 March 2021's snapshot changed."""
    return scd2.changed_new_versions(_changes(raw(spark, folder), SCD2_DATE), SCD2_DATE)


def scd2_soft_deleted(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions closed and flagged because 5 March 2021's snapshot lacks them."""
    return scd2.soft_deleted_versions(_changes(raw(spark, folder), SCD2_DATE), SCD2_DATE)


def deleted_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Versions flagged deleted in the final history."""
    return inspection.deleted_terminals(_history(raw(spark, folder)))


def changed_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Full history of terminals with several versions, ordered."""
    return inspection.changed_terminals(_history(raw(spark, folder)))


def history_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Versions per terminal, for terminals with more than one."""
    return inspection.history_version_counts(_history(raw(spark, folder)))


def terminal_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each terminal's attributes at 5 March 2021 12:00:00."""
    return scd2.point_in_time(_history(raw(spark, folder)), POINT_IN_TIME)


def transactions_terminal_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded transaction with its terminal's version at the transaction's time."""
    t = raw(spark, folder)
    return scd2.transactions_terminal_as_of(loaded_transactions(t), _history(t))


def history_integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Broken invariants of the terminal history; none for a correct history."""
    t = raw(spark, folder)
    dates = _complete_dates_list(t)
    last = _snapshot_of(t, dates[-1]) if dates else t.terminal_snapshots.limit(0)
    return inspection.history_integrity_violations(_history(t), last)


def terminal_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied date: terminals opened, changed, removed, and open afterwards."""
    t = raw(spark, folder)
    return inspection.terminal_churn_daily(_history(t), complete_dates(t.feed_files))


def terminal_city_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every terminal's set of listed cities."""
    return inspection.terminal_city_set(raw(spark, folder).terminal_snapshots)


def snapshot_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals listed more than once in one day's snapshot."""
    return inspection.snapshot_duplicates(raw(spark, folder).terminal_snapshots)


# ---------------------------------------------------------------- the daily job


def replay_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report accumulated by running every complete date in order."""
    t = raw(spark, folder)
    return daily.read_report(_replayed(spark, t, "replay_all_batches"))


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The report rows appended by the run of 5 March 2021, after all earlier complete dates."""
    t = raw(spark, folder)
    wh = daily.Warehouse(spark, new_work_dir(spark, "daily_batch_run"))
    for d in _complete_dates_list(t):
        if d < DAILY_RUN_DATE:
            daily.daily_batch_run(spark, t, wh, d)
    return daily.daily_batch_run(spark, t, wh, DAILY_RUN_DATE)


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction rows in the delivered text files, columns bound by header name."""
    return transactions_in(read_table(spark, folder, "delivered_files"))


def scan_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """The terminal rows in the delivered workbooks, columns bound by header name."""
    return terminals_in(read_table(spark, folder, "delivered_files"))


def report_from_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report built from the delivered text files and workbooks themselves."""
    master = [read_table(spark, folder, name) for name in ("cards", "accounts", "card_holders")]
    wh = daily.Warehouse(spark, new_work_dir(spark, "report_from_delivered_files"))
    return load_delivered_files(read_table(spark, folder, "delivered_files"), *master, wh)


def without_late_files(t: RawTables) -> RawTables:
    """The tables as long as the blacklist of 2 March is missing."""
    late = _scan(t.feed_files).where((F.col("feed") == FEED_BLACKLIST) & (F.col("batch_date") == date_literal(LATE_DATE)))
    return dataclasses.replace(t, feed_files=t.feed_files.join(late, "file_name", "left_anti"))


def pseudonymised_release(spark: SparkSession, folder: str, key: bytes = TRIAL_KEY) -> DataFrame:
    """The transaction fact without card numbers; the other released tables are written beside it."""
    t = raw(spark, folder)
    work = new_work_dir(spark, "pseudonymised_release")
    release = {
        "transactions": loaded_transactions(t),
        "cards": facts.distinct_rows(t.cards),
        "accounts": facts.distinct_rows(t.accounts),
        "card_holders": facts.distinct_rows(t.card_holders),
        "blacklist_feed": t.blacklist_feed,
        "terminal_snapshots": t.terminal_snapshots,
    }
    for name, rows in release.items():
        pseudonymised(rows, key).write.parquet(f"{work}/{name}")
    return spark.read.parquet(f"{work}/transactions")


def probing_early_warning(spark: SparkSession, folder: str) -> DataFrame:
    """The risk that amount probing succeeds soon, for every transaction from 8 March on."""
    fact = stored_fact(spark, raw(spark, folder))
    model = stored(learn_risks(fact, WARNING_SINCE), "probing-risks")
    return score_risks(fact, model, WARNING_SINCE)


class _Stop(RuntimeError):
    pass


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the replay inside a run, restart it, and return the final report.

    The stop comes after the fact load of the middle complete date, so that
    date's staging and facts are partly written when the replay restarts.
    """
    t = raw(spark, folder)
    dates = _complete_dates_list(t)
    wh = daily.Warehouse(spark, new_work_dir(spark, "resume_after_stop"))
    stop_date = dates[len(dates) // 2] if dates else None

    def stop(d: dt.date, step: str) -> None:
        if d == stop_date and step == daily.STEPS[3]:
            raise _Stop(f"stopped after {step} of {d}")

    try:
        daily.replay_all_batches(spark, t, wh, on_step=stop)
    except _Stop:
        pass
    daily.replay_all_batches(spark, t, wh)
    daily.replay_all_batches(spark, t, wh)
    return daily.read_report(wh)


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per step of every daily run of an uninterrupted replay."""
    wh = _replayed(spark, raw(spark, folder), "audit_log")
    return daily.read_audit(wh).select(
        "batch_date", "step_no", "process_name", "status", "start_time", "end_time", "error_message"
    ).orderBy("batch_date", "step_no")


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each step of every daily run took in, and what became of them."""
    return daily.read_row_counts(_replayed(spark, raw(spark, folder), "run_row_counts"))


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The consumed feed files of a replay, each recorded once."""
    t = raw(spark, folder)
    wh = _replayed(spark, t, "ingest_ledger")
    daily.replay_all_batches(spark, t, wh)
    return wh.read("ingest_ledger", wh.ledger_dates()).select(
        "file_name", "feed", "batch_date", "rows", "ingested_at"
    )


def report_boundary_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose event time differs between the daily report and one evaluation over all data."""
    t = raw(spark, folder)
    replayed = daily.read_report(_replayed(spark, t, "report_boundary_differences"))
    single = fraud.new_report_rows(_hits(t), None, REPORT_DT)
    d = replayed.select(
        F.col("passport").alias("d_passport"), F.col("event_type").alias("d_type"),
        F.col("event_dt").alias("daily_event_dt"),
    )
    s = single.select(
        F.col("passport").alias("s_passport"), F.col("event_type").alias("s_type"),
        F.col("event_dt").alias("single_event_dt"),
    )
    j = d.join(
        s, d["d_passport"].eqNullSafe(s["s_passport"]) & (d["d_type"] == s["s_type"]), "full_outer"
    )
    return j.where(~F.col("daily_event_dt").eqNullSafe(F.col("single_event_dt"))).select(
        F.coalesce("d_passport", "s_passport").alias("passport"),
        F.coalesce("d_type", "s_type").alias("event_type"),
        "daily_event_dt",
        "single_event_dt",
    )

