"""The daily job: one business date from delivered files to new fraud report rows.

State lives in a warehouse folder.  Every table is partitioned by the batch
date that wrote it, so a run of date ``D`` writes only ``batch_date=D``
folders and a retry overwrites exactly what a stopped attempt left.  A run
reads earlier state only from dates recorded in the ingest ledger, and the
ledger row of ``D`` is written last, after all of ``D``'s outputs are
committed.  Replaying all dates is a fold of this job in ascending date
order; each date reads the previous dates' written tables, which also cuts
the lineage between dates.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cardsentry.functions.columns import date_literal
from cardsentry.operators.batches import batch_completeness, scan_dated_batch
from cardsentry.operators.facts import (
    blacklist_listing,
    distinct_rows,
    load_blacklist,
    load_new_transactions,
    special_ids,
    transaction_rejects,
)
from cardsentry.operators.fraud import new_report_rows, terminal_cities, union_hits
from cardsentry.operators.owners import owner_chains, owner_identities
from cardsentry.operators.scd2 import apply_snapshot, empty_history, is_open
from cardsentry.operators.staging import (
    stage_blacklist,
    stage_terminal_snapshots,
    typed_transactions,
)
from cardsentry.plans.changes import changed_hours, hits_of_changes, mark_changed, near_earlier_hours
from cardsentry.plans.evaluation import rule_hits
from cardsentry.plans.rules import Rule, RunState
from cardsentry.schemas import (
    ACCOUNTS,
    AUDIT,
    CARD_HOLDERS,
    CARDS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FEED_BLACKLIST,
    FEED_TERMINALS,
    FEED_TRANSACTIONS,
    LEDGER,
    REPORT,
    REPORT_COLUMNS,
    TERMINAL_HISTORY,
)
from cardsentry.session import divisible, run_together, stored
from cardsentry.sources.tables import RawTables

STEPS = (
    "create_cards_accounts_clients",
    "create_bank_tables",
    "load_to_staging",
    "load_to_warehouse",
    "update_hist_terminals",
    "build_fraud_report",
)

_S, _D = T.StringType(), T.DateType()
TYPED_STAGE = T.StructType(
    [
        T.StructField("transaction_id", _S),
        T.StructField("raw_transaction_date", _S),
        T.StructField("raw_amount", _S),
        T.StructField("card_num", _S),
        T.StructField("oper_type", _S),
        T.StructField("oper_result", _S),
        T.StructField("terminal", _S),
        T.StructField("file_name", _S),
        T.StructField("reject_reason", _S),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)
STAGED_TERMINALS = T.StructType(
    [T.StructField(c, _S) for c in ("terminal_id", "terminal_type", "terminal_city", "terminal_address")]
)
STAGED_BLACKLIST = T.StructType([T.StructField("passport", _S), T.StructField("entry_date", _D)])
REJECTS = T.StructType(
    [T.StructField(c, _S) for c in ("transaction_id", "transaction_date", "amount", "card_num", "file_name")]
    + [T.StructField("reject_reason", _S)]
)


def _without(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(_without(schema, "batch_date").fields) + [T.StructField("batch_date", _D)])


# Table name -> schema of the stored columns (batch_date is the folder).
TABLES = {
    "stg_transactions": TYPED_STAGE,
    "stg_terminals": STAGED_TERMINALS,
    "stg_passport_blacklist": STAGED_BLACKLIST,
    "dwh_fact_transactions": _without(FACT_TRANSACTIONS, "batch_date"),
    "dwh_fact_transaction_rejects": REJECTS,
    "dwh_fact_passport_blacklist": FACT_BLACKLIST,
    "dwh_dim_terminals_hist": TERMINAL_HISTORY,
    "rep_fraud": REPORT,
    "metadata": _without(AUDIT, "batch_date"),
    "ingest_ledger": _without(LEDGER, "batch_date"),
}
MASTER = {"cards": CARDS, "accounts": ACCOUNTS, "card_holders": CARD_HOLDERS}


class RowCount:
    """Counts the rows that pass one point of a job, or those that meet a condition, as it runs."""

    def __init__(self, condition: Column | None = None):
        self.seen, self.condition = Observation(), F.lit(True) if condition is None else condition

    def on(self, df: DataFrame) -> DataFrame:
        return df.observe(self.seen, F.count_if(self.condition).alias("rows"))

    def get(self) -> int:
        """The count, once the job has run."""
        try:
            return self.seen.get["rows"]
        except Py4JJavaError:  # Spark ran nothing, as it saw in the plan that there are no rows
            return 0


@dataclass
class Warehouse:
    """A warehouse folder: date-partitioned tables plus the master data."""

    spark: SparkSession
    root: str

    def path(self, table: str, batch_date: dt.date | None = None) -> str:
        base = f"{self.root.rstrip('/')}/{table}"
        return base if batch_date is None else f"{base}/batch_date={batch_date.isoformat()}"

    def create_tables(self) -> None:
        """Make the folder of every table that does not exist yet."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in list(TABLES) + list(MASTER):
            p = jvm.org.apache.hadoop.fs.Path(self.path(table))
            fs = p.getFileSystem(conf)
            if not fs.exists(p):
                fs.mkdirs(p)

    def read(
        self,
        table: str,
        dates: list[dt.date] | None = None,
        through: dt.date | None = None,
    ) -> DataFrame:
        """Rows of ``table`` written by the given committed dates, plus ``through`` itself."""
        schema = _with_batch(TABLES[table])
        keep = set(dates or [])
        if through is not None:
            keep.add(through)
        if not keep:
            return self.spark.createDataFrame([], schema)
        paths = [p for p in (self.path(table, d) for d in sorted(keep)) if self._exists(p)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(*paths)
            .select(*schema.fieldNames())
        )

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def write(self, df: DataFrame, table: str, batch_date: dt.date) -> None:
        """Replace the ``batch_date`` folder of ``table`` with ``df``."""
        cols = TABLES[table].fieldNames()
        divisible(df.select(*cols)).mode("overwrite").parquet(self.path(table, batch_date))

    def write_master(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read_master(self, name: str) -> DataFrame:
        return self.spark.read.schema(MASTER[name]).parquet(self.path(name))

    def ledger_dates(self) -> list[dt.date]:
        """Dates whose run finished; the ledger holds one row per consumed file."""
        if not self._exists(self.path("ingest_ledger")):
            return []
        try:
            rows = (
                self.spark.read.parquet(self.path("ingest_ledger"))
                .select("batch_date").distinct().collect()
            )
        except AnalysisException:
            return []
        return sorted(r["batch_date"] for r in rows)

    def reopen(self, batch_date: dt.date) -> None:
        """Leave a date without ledger rows, so that it counts as not loaded and runs again."""
        self.write(self.spark.createDataFrame([], TABLES["ingest_ledger"]), "ingest_ledger", batch_date)


def delivered_files(listing: DataFrame, batch_date: dt.date) -> dict[str, dict[str, int]]:
    """The feed files of one date with their sizes, by feed (a handful of names per day)."""
    rows = scan_dated_batch(listing).where(F.col("batch_date") == date_literal(batch_date)).collect()
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["feed"], {})[r["file_name"]] = r["size_bytes"] or 0
    return out


def _feed_rows(feed: DataFrame, names: Iterable[str]) -> DataFrame:
    """Rows of the named files; the name list reaches the scan as a pushed-down IN filter."""
    return feed.where(F.col("file_name").isin(list(names)))


def _complete(files: dict[str, dict[str, int]]) -> bool:
    """All three feeds have a file that is not empty."""
    feeds = (FEED_TRANSACTIONS, FEED_TERMINALS, FEED_BLACKLIST)
    return all(any(files.get(feed, {}).values()) for feed in feeds)


def daily_batch_run(
    spark: SparkSession,
    feeds: RawTables,
    warehouse: Warehouse,
    batch_date: dt.date,
    on_step: Callable[[dt.date, str], None] | None = None,
    committed_dates: list[dt.date] | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run one business date end to end and return the report rows it appended.

    Nothing happens for a date that is incomplete or already in the ledger.
    ``on_step`` is called with the date and step name after each step's
    writes are committed.  ``committed_dates`` saves reading the ledger when
    the caller already knows it.  The hits of further ``rules`` are reported
    like those of the built-in ones.  A date before one that is already loaded is
    refused: :func:`replay_all_batches` brings the later ones up to date too.
    """
    empty = spark.createDataFrame([], REPORT)
    ledger = warehouse.ledger_dates() if committed_dates is None else committed_dates
    if batch_date in ledger:
        return empty
    files = delivered_files(feeds.feed_files, batch_date)
    if not _complete(files):
        return empty
    if ledger and batch_date < max(ledger):
        raise ValueError(f"{batch_date} is older than {max(ledger)}, which is loaded; replay all batches instead")
    committed = [d for d in ledger if d < batch_date]
    run_id = uuid.uuid4().hex
    audit: list[tuple] = []
    counts: dict[str, list[tuple]] = {}

    def load_master() -> None:
        run_together(
            *[
                (lambda n=name, df=df: warehouse.write_master(n, distinct_rows(df)))
                for name, df in (
                    ("cards", feeds.cards),
                    ("accounts", feeds.accounts),
                    ("card_holders", feeds.card_holders),
                )
            ]
        )

    def stage() -> list[tuple]:
        def fill(table: str, feed: DataFrame, names: Iterable[str], staged_by: Callable, valid: Column | None = None) -> tuple:
            delivered, staged = RowCount(), RowCount(valid)
            rows = staged_by(delivered.on(_feed_rows(feed, names)))
            warehouse.write(staged.on(rows.drop("batch_date")), table, batch_date)
            return table, delivered.get(), staged.get()

        return run_together(
            lambda: fill(
                "stg_transactions", feeds.txn_feed, files[FEED_TRANSACTIONS], typed_transactions,
                F.col("reject_reason").isNull(),
            ),
            lambda: fill(
                "stg_terminals", feeds.terminal_snapshots, files[FEED_TERMINALS], stage_terminal_snapshots
            ),
            lambda: fill(
                "stg_passport_blacklist", feeds.blacklist_feed, files[FEED_BLACKLIST], stage_blacklist
            ),
        )

    def taken_in(table: str) -> int:
        """What the staging step of this run put into ``table``."""
        return next(out for name, _, out in counts[STEPS[2]] if name == table)

    def load_facts() -> list[tuple]:
        typed = warehouse.read("stg_transactions", through=batch_date)
        fact = warehouse.read("dwh_fact_transactions", committed)
        staged_bl = warehouse.read("stg_passport_blacklist", through=batch_date)
        known = warehouse.read("dwh_fact_passport_blacklist", committed)
        new_bl = load_blacklist(staged_bl).join(known.select("passport_num"), "passport_num", "left_anti")
        loaded, listed = RowCount(), RowCount()
        special = stored(special_ids(typed, fact), "special-ids")
        run_together(
            lambda: warehouse.write(
                loaded.on(load_new_transactions(typed, special).drop("batch_date")), "dwh_fact_transactions", batch_date
            ),
            lambda: warehouse.write(
                transaction_rejects(typed, special.where("repeated")).drop("batch_date"), "dwh_fact_transaction_rejects", batch_date
            ),
            lambda: warehouse.write(listed.on(new_bl), "dwh_fact_passport_blacklist", batch_date),
        )
        return [
            ("dwh_fact_transactions", taken_in("stg_transactions"), loaded.get()),
            ("dwh_fact_passport_blacklist", taken_in("stg_passport_blacklist"), listed.get()),
        ]

    def update_history() -> list[tuple]:
        prior = (
            warehouse.read("dwh_dim_terminals_hist", [committed[-1]]).drop("batch_date")
            if committed else empty_history(spark)
        )
        snapshot = warehouse.read("stg_terminals", through=batch_date)
        still_open = RowCount(is_open())
        warehouse.write(still_open.on(apply_snapshot(prior, snapshot, batch_date)), "dwh_dim_terminals_hist", batch_date)
        return [("dwh_dim_terminals_hist", taken_in("stg_terminals"), still_open.get())]

    def build_report() -> list[tuple]:
        fact = warehouse.read("dwh_fact_transactions", committed, through=batch_date)
        new = warehouse.read("dwh_fact_transactions", through=batch_date)
        listing = blacklist_listing(warehouse.read("stg_passport_blacklist", committed, through=batch_date))
        history = warehouse.read("dwh_dim_terminals_hist", through=batch_date)
        chains = owner_chains(
            warehouse.read_master("cards"), warehouse.read_master("accounts"),
            warehouse.read_master("card_holders"),
        )
        prior = warehouse.read("rep_fraud", committed)
        identities, cities = owner_identities(chains, listing), terminal_cities(history)
        # Kept for each date: the next one compares its own with them.
        identities_path = warehouse.path("work_owner_identities", batch_date)
        before = warehouse.path("work_owner_identities", committed[-1]) if committed else None
        if before and warehouse._exists(before):
            old_cities = terminal_cities(warehouse.read("dwh_dim_terminals_hist", [committed[-1]]))
            hours_path = warehouse.path("work_changed_hours", batch_date)
            earlier = warehouse.read("dwh_fact_transactions", committed)
            meeting = near_earlier_hours(new, earlier)
            run_together(
                lambda: mark_changed(identities, spark.read.parquet(before)).write.mode("overwrite").parquet(
                    identities_path
                ),
                lambda: changed_hours(earlier, meeting, cities, old_cities).write.mode("overwrite").parquet(hours_path),
            )
            hits = hits_of_changes(
                fact, new, spark.read.parquet(hours_path), spark.read.parquet(identities_path), cities, prior
            )
        else:
            identities.write.mode("overwrite").parquet(identities_path)
            hits = rule_hits(fact, spark.read.parquet(identities_path), cities, reported=prior)
        state = RunState(fact, new, chains, listing, history)
        own = [rule.find(state).withColumn("event_type", F.lit(rule.label)) for rule in rules]
        rows = new_report_rows(union_hits([hits, *own]), prior, batch_date + dt.timedelta(days=1))
        reported = RowCount()
        warehouse.write(reported.on(rows), "rep_fraud", batch_date)
        return [("rep_fraud", None, reported.get())]

    actions = {
        STEPS[0]: load_master,
        STEPS[1]: warehouse.create_tables,
        STEPS[2]: stage,
        STEPS[3]: load_facts,
        STEPS[4]: update_history,
        STEPS[5]: build_report,
    }
    for step_no, name in enumerate(STEPS, start=1):
        started = dt.datetime.now()
        try:
            counts[name] = actions[name]() or []
            if on_step is not None:
                on_step(batch_date, name)
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}".strip() or traceback.format_exc()
            audit.append((step_no, name, "failed", started, dt.datetime.now(), message, []))
            _write_audit(spark, warehouse, batch_date, run_id, audit)
            raise
        audit.append((step_no, name, "success", started, dt.datetime.now(), None, counts[name]))
    _write_audit(spark, warehouse, batch_date, run_id, audit)
    _write_ledger(spark, feeds, warehouse, files, batch_date)
    return warehouse.read("rep_fraud", through=batch_date).select(*REPORT_COLUMNS)


def _write_audit(spark, warehouse: Warehouse, batch_date: dt.date, run_id: str, rows: list[tuple]) -> None:
    schema = TABLES["metadata"]
    df = spark.createDataFrame(rows, schema)
    df.write.mode("overwrite").parquet(f"{warehouse.path('metadata', batch_date)}/run_id={run_id}")


def _write_ledger(
    spark, feeds: RawTables, warehouse: Warehouse, files: dict[str, dict[str, int]], batch_date: dt.date
) -> None:
    names = [n for ns in files.values() for n in ns]
    counts = (
        # Staging keeps every row of the transaction files, which are the largest.
        warehouse.read("stg_transactions", through=batch_date).select("file_name")
        .unionByName(_feed_rows(feeds.terminal_snapshots, names).select("file_name"))
        .unionByName(_feed_rows(feeds.blacklist_feed, names).select("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = spark.createDataFrame(
        [(n, feed) for feed, ns in files.items() for n in ns], "file_name string, feed string"
    )
    ledger = listed.join(counts, "file_name", "left").select(
        "file_name",
        "feed",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.lit(dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz").alias("ingested_at"),
    )
    warehouse.write(ledger, "ingest_ledger", batch_date)


def complete_batch_dates(listing: DataFrame) -> list[dt.date]:
    """Complete business dates in ascending order (one small row per date)."""
    return sorted(
        r["batch_date"] for r in batch_completeness(listing).where("complete").select("batch_date").collect()
    )


def due_dates(listing: DataFrame, done: list[dt.date]) -> list[dt.date]:
    """The dates to run: from the earliest complete one that is not ``done``, all complete ones.

    Facts, history and report of a date build on all earlier dates, so a date whose
    delivery was completed late makes the later ones due again.
    """
    complete = complete_batch_dates(listing)
    first = min(set(complete) - set(done), default=None)
    if first is None:
        return []
    if gone := sorted(d for d in done if d > first and d not in complete):
        raise ValueError(f"{first} came late, but the files of {gone[0]} are no longer there to run it again")
    return [d for d in complete if d >= first]


def replay_all_batches(
    spark: SparkSession,
    feeds: RawTables,
    warehouse: Warehouse,
    on_step: Callable[[dt.date, str], None] | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Run the daily job for every date that is due, oldest first.

    Returns the accumulated fraud report.  A stopped replay resumes from the
    first date missing from the ledger when called again.  If a date was
    completed late, the dates after it are run again; what earlier dates wrote
    stays as it is.
    """
    done = warehouse.ledger_dates()
    due = due_dates(feeds.feed_files, done)
    for d in reversed(done):
        if d in due:
            warehouse.reopen(d)
    done = [d for d in done if d not in due]
    for d in due:
        daily_batch_run(spark, feeds, warehouse, d, on_step, committed_dates=done, rules=rules)
        done.append(d)
    return read_report(warehouse)


def read_report(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("rep_fraud", warehouse.ledger_dates()).select(*REPORT_COLUMNS)


def read_audit(warehouse: Warehouse) -> DataFrame:
    """All audit rows of all runs, with the business date and id of the run."""
    spark = warehouse.spark
    schema = T.StructType(
        list(TABLES["metadata"].fields)
        + [T.StructField("batch_date", _D), T.StructField("run_id", _S)]
    )
    if not warehouse._exists(warehouse.path("metadata")):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", warehouse.path("metadata"))
        .parquet(warehouse.path("metadata"))
    )


def read_row_counts(warehouse: Warehouse) -> DataFrame:
    """The row counts of each loaded date's last complete run, one row per table."""
    steps = read_audit(warehouse).where(F.col("batch_date").isin(warehouse.ledger_dates()))
    last = steps.where((F.col("process_name") == STEPS[-1]) & (F.col("status") == "success")).groupBy(
        "batch_date"
    ).agg(F.max_by("run_id", "end_time").alias("run_id"))
    return steps.join(last, ["batch_date", "run_id"]).select("batch_date", "process_name", F.inline("row_counts"))
