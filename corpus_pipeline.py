"""Prepares a corpus for training: from raw documents to token ids.

Every stage takes (spark, documents, folder of tables) and returns what goes on to
the next.  ``run`` applies all of them to the table ``documents`` and stores each
result, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import benchmarks, bpe, language, queries, repeats, simhash
from cardsentry.llm.common import read_documents
from cardsentry.session import stored


OWN_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def _others_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename further columns, so that none clashes with what an operator adds; and their old names."""
    names = {f"other{i}": c for i, c in enumerate(docs.columns) if c not in OWN_COLUMNS}
    return docs.withColumnsRenamed({c: new for new, c in names.items()}), names


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, such as those without letters."""
    model = language.train(docs, F.lit(True))
    rows, names = _others_apart(docs)
    kept = language.identify(rows, model).where(~F.col("lang_rejected")).select(*rows.columns)
    return kept.withColumnsRenamed(names)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest ``doc_id``, of each group of near-duplicates.

    Of repeated rows one stays.  Documents without a ``doc_id`` can't be told apart by it
    and all stay.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    first = stored(first, "group-heads")
    kept = docs.where("doc_id is null").unionByName(
        docs.join(first.where("copies = 1").hint("shuffle_hash"), "doc_id", "left_semi")
    )
    repeated = first.where("copies > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that occur earlier in the corpus out of the texts.

    A character that a passage's end cuts in two goes as a whole.  Documents stay, also
    those with nothing left.
    """
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept"))
    rows, names = _others_apart(docs)
    cleaned = repeats.remove_repeats(rows, whole_characters=True).withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.when(F.size("removed") == 0, F.col("n_chars")).otherwise(F.char_length("text"))
        )
    return cleaned.select(*rows.columns).withColumnsRenamed(names)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, also in edited form."""
    found = benchmarks.contaminated_passages(docs, read_documents(spark, folder, "benchmark"))
    found = found.select("doc_id").distinct().hint("shuffle_hash")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Append the token ids of every text, and whether they decode to the text again."""
    vocabulary = bpe.load_vocabulary(spark, queries.rank_file())
    encoded = bpe.encode_and_decode(docs, vocabulary)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.withColumn("round_trip", same).drop("decoded", "text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents that pass the stages."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
