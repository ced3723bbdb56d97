"""Loading the insert-only facts and the master data.

The transaction fact keeps the first delivery of every id.  Most ids come only
once, and their rows enter it where they lie.  Deciding the others takes one
aggregation per id with map-side partial aggregation: the minimum
of ``(batch_date, values)`` gives the earliest batch and its smallest value
set, the maximum of ``(-batch_day, values)`` the same batch's largest value
set.  The id is consistent in its earliest batch exactly when both agree, so
no window or join back is needed.  (Spark runs this aggregation sort-based,
since its buffers hold text; it still combines copies before the shuffle.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.relational import possible_matches, without_possible_matches
from cardsentry.operators.staging import valid_staged
from cardsentry.schemas import REJECT_BAD_AMOUNT, REJECT_BAD_DATE, REJECT_CONFLICT, REJECT_MISSING_ID
from cardsentry.session import stored

VALUE_FIELDS = ("transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal")
FACT_COLUMNS = [
    "trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal",
    "batch_date",
]


def _batch_day(c: str = "batch_date"):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def transaction_versions(staged: DataFrame) -> DataFrame:
    """Per valid transaction id: its earliest batch, a value set of it, and whether it conflicts."""
    values = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    agg = (
        valid_staged(staged)
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct(F.col("batch_date").alias("b"), values.alias("v"))).alias("lo"),
            F.max(F.struct((-_batch_day()).alias("b"), values.alias("v"))).alias("hi"),
        )
    )
    return agg.select(
        "transaction_id",
        F.col("lo.b").alias("first_batch"),
        F.col("lo.v").alias("v"),
        (~F.col("lo.v").eqNullSafe(F.col("hi.v"))).alias("conflict"),
    )


def load_transactions(staged: DataFrame) -> DataFrame:
    """The transaction fact: one row per id from its earliest batch, conflicting ids left out.

    Only ids are moved to find those that came more than once, and then only the rows of these.
    """
    key = ["transaction_id"]
    # Rejected rows count too: it takes no typing to see them, and one valid row is no conflict.
    again = staged.groupBy(*key).count().where("count > 1").select(*key)
    once = without_possible_matches(valid_staged(staged), key, again)
    copies = possible_matches(valid_staged(staged), key, again)
    return _as_loaded(once).unionByName(loaded_from_versions(transaction_versions(copies)))


def _as_loaded(valid: DataFrame) -> DataFrame:
    """Fact rows from valid staged rows whose ids came once."""
    return valid.select(
        F.col("transaction_id").alias("trans_id"), F.col("transaction_date").alias("trans_date"), "card_num",
        "oper_type", F.col("amount").alias("amt"), "oper_result", "terminal", "batch_date",
    )


def loaded_from_versions(versions: DataFrame) -> DataFrame:
    """Fact rows from :func:`transaction_versions`: the ids that do not conflict."""
    return versions.where(~F.col("conflict")).select(
        F.col("transaction_id").alias("trans_id"),
        F.col("v.transaction_date").alias("trans_date"),
        F.col("v.card_num").alias("card_num"),
        F.col("v.oper_type").alias("oper_type"),
        F.col("v.amount").alias("amt"),
        F.col("v.oper_result").alias("oper_result"),
        F.col("v.terminal").alias("terminal"),
        F.col("first_batch").alias("batch_date"),
    )


def repeated_ids(staged: DataFrame) -> DataFrame:
    """The ids that several valid rows carry."""
    return valid_staged(staged).groupBy("transaction_id").count().where("count > 1").select("transaction_id")


def special_ids(batch_staged: DataFrame, fact: DataFrame) -> DataFrame:
    """The valid ids of one batch that are ``repeated`` in it or ``known`` to the fact.

    All other rows of the batch enter the fact as they are.  Finding these ids moves nothing
    but the batch's ids between tasks, and few of the fact's; pass the result on stored.
    """
    ids = valid_staged(batch_staged).select("transaction_id")
    new = ids.withColumns({"new": F.lit(1), "known": F.lit(False)})
    old = possible_matches(fact.select(F.col("trans_id").alias("transaction_id")), ["transaction_id"], ids)
    old = old.withColumns({"new": F.lit(0), "known": F.lit(True)})
    return (
        new.unionByName(old).groupBy("transaction_id").agg(F.sum("new").alias("new"), F.max("known").alias("known"))
        .where((F.col("new") > 1) | ((F.col("new") == 1) & F.col("known")))
        .select("transaction_id", (F.col("new") > 1).alias("repeated"), "known")
    )


def load_new_transactions(batch_staged: DataFrame, special: DataFrame) -> DataFrame:
    """Rows of one batch to append to a fact: unseen ids, consistent within the batch.

    ``special`` is :func:`special_ids`; only rows of repeated ids are compared with each other.
    """
    valid = valid_staged(batch_staged)
    once = _as_loaded(valid.join(special.select("transaction_id"), "transaction_id", "left_anti"))
    repeated = valid.join(special.where(~F.col("known")).select("transaction_id"), "transaction_id", "left_semi")
    return once.unionByName(loaded_from_versions(transaction_versions(repeated)))


def transaction_conflicts(staged: DataFrame) -> DataFrame:
    """Ids whose rows in their earliest batch disagree, with that batch."""
    return conflicts_from_versions(transaction_versions(staged))


def conflicts_from_versions(versions: DataFrame) -> DataFrame:
    """Conflicting ids and their earliest batch, from :func:`transaction_versions`."""
    return (
        versions
        .where("conflict")
        .select("transaction_id", F.col("first_batch").alias("batch_date"))
    )


def transaction_rejects(typed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Feed rows that cannot enter the fact, with the reason, raw text as delivered.

    ``typed`` is :func:`cardsentry.operators.staging.typed_transactions`.  Rows
    failing a staging check keep that reason; valid rows of an id that
    conflicts within its earliest batch are rejected as ``conflict``.  ``repeated``
    names the ids with several valid rows, if they are known; no other id can conflict.
    """
    out_cols = [
        "transaction_id",
        F.col("raw_transaction_date").alias("transaction_date"),
        F.col("raw_amount").alias("amount"),
        "card_num", "file_name", "batch_date", "reject_reason",
    ]
    invalid = typed.where(F.col("reject_reason").isNotNull()).select(*out_cols)
    valid = valid_staged(typed)
    if repeated is not None:
        valid = valid.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
    conflicts = transaction_conflicts(valid)
    conflicted = (
        valid.join(conflicts, ["transaction_id", "batch_date"], "left_semi")
        .withColumn("reject_reason", F.lit(REJECT_CONFLICT))
        .select(*out_cols)
    )
    return invalid.unionByName(conflicted)


def redelivered_transactions(staged: DataFrame) -> DataFrame:
    """Ids delivered more than once: how often, in how many files and batches, and whether copies agree."""
    values = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    return (
        valid_staged(staged)
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct(values).alias("versions"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .where(F.col("deliveries") >= 2)
        .withColumn("kind", F.when(F.col("versions") == 1, "exact").otherwise("conflict"))
    )


def late_transactions(fact: DataFrame) -> DataFrame:
    """Loaded transactions whose batch came after their own calendar date."""
    tx_date = F.to_date("trans_date")
    return fact.where(F.col("batch_date") > tx_date).select(
        "trans_id", "trans_date", "batch_date",
        F.datediff("batch_date", tx_date).cast("int").alias("days_late"),
    )


def rejects_by_file(typed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per transaction file: rows delivered, ids loaded from it, and rejects by reason.

    ``repeated`` has the ids with several valid rows (:func:`repeated_ids`), stored.  Only their
    rows are compared with each other; every other valid row of a dated file was loaded.
    """
    reasons = [REJECT_MISSING_ID, REJECT_BAD_DATE, REJECT_BAD_AMOUNT]
    per_file = typed.groupBy("file_name").agg(
        F.first("batch_date").alias("batch_date"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reject_reason").isNull() & F.col("batch_date").isNotNull()).alias("valid"),
        *[F.count_if(F.col("reject_reason") == r).alias(r) for r in reasons],
    )
    copies = stored(
        possible_matches(valid_staged(typed), ["transaction_id"], repeated).join(repeated, "transaction_id", "left_semi"),
        "repeated-transactions",
    )
    versions = transaction_versions(copies).select("transaction_id", F.col("first_batch").alias("batch_date"), "conflict")
    of_copies = (
        copies.where(F.col("batch_date").isNotNull()).join(versions, ["transaction_id", "batch_date"], "left")
        .groupBy("file_name", "transaction_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("conflict").alias("conflict"))
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("copies"), F.count_if(~F.col("conflict")).alias("loaded"),
            F.sum(F.when(F.col("conflict"), F.col("n"))).alias(REJECT_CONFLICT),
        )
    )

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return per_file.join(of_copies, "file_name", "left").select(
        "file_name", "batch_date", "rows",
        (F.col("valid") - count("copies") + count("loaded")).alias("loaded"),
        *[count(r).alias(r) for r in (*reasons, REJECT_CONFLICT)],
    )


def load_blacklist(staged_blacklist: DataFrame) -> DataFrame:
    """The blacklist fact: a passport enters with the first batch that lists it.

    ``entry_dt`` is the smallest entry date among that batch's rows; later
    batches never change it.  NULL passports are not loaded.
    """
    first = (
        staged_blacklist.where(F.col("passport").isNotNull())
        .groupBy("passport")
        .agg(
            F.min(
                F.struct(
                    F.col("batch_date").alias("b"),
                    F.col("entry_date").isNull().alias("n"),
                    F.col("entry_date").alias("d"),
                )
            ).alias("first")
        )
    )
    return first.select(F.col("passport").alias("passport_num"), F.col("first.d").alias("entry_dt"))


def blacklist_listing(staged_blacklist: DataFrame) -> DataFrame:
    """Per passport, the earliest entry date delivered in any file; this drives the blacklist rule."""
    return (
        staged_blacklist.where(F.col("passport").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("passport")
        .agg(F.min("entry_date").alias("listed_on"))
    )


def distinct_rows(master: DataFrame) -> DataFrame:
    """Master data loaded idempotently: exact repeats once, differing rows all kept."""
    return master.distinct()
