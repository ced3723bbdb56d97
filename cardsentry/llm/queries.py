"""The training-data operators, each over a whole table: functions of (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm import (
    benchmarks, bpe, centroids, hosts, html, language, licences, packing, repeats, sharding,
    simhash, vector_codes, warc,
)
from cardsentry.llm.common import read_documents
from cardsentry.session import new_work_dir, stored

RANK_FILE = "byte_bpe_50k.tiktoken"


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group and the fingerprint of every document."""
    return simhash.near_duplicates(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs, ~held_out)
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_rejected"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these decode to."""
    vocabulary = bpe.load_vocabulary(spark, rank_file())
    docs = read_documents(spark, folder).select("doc_id", "text")
    tokens = bpe.encode_and_decode(docs, vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, each of similar documents."""
    return sharding.shard_documents(read_documents(spark, folder), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the archives that all pages were written to."""
    archives = new_work_dir(spark, "archives")
    warc.write_archives(read_documents(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(read_documents(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document and its source."""
    return hosts.host_quality(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("host").alias("source"), "failure_rate",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    size = F.octet_length(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    docs = read_documents(spark, folder).select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return benchmarks.contaminated_passages(
        read_documents(spark, folder), read_documents(spark, folder, "benchmark")
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents."""
    docs = read_documents(spark, folder)
    return licences.licence_notices(docs, licences.LicenceModel(licences.ordinary_paragraphs(docs)))


def _digest(numbers) -> str:
    """The SHA-256 of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with the clusters' inertia and a digest of their centroids."""
    found = centroids.cluster_vectors(read_documents(spark, folder, "embeddings").select("vec_id", "embedding"))
    assigned = stored(found.assigned, "clusters")
    # One row per cluster.
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(c, n, sum(sums.values()), _digest(found.centroids[c].tolist())) for c, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    found = vector_codes.compress_vectors(read_documents(spark, folder, "embeddings"))
    coded = stored(found.coded.select("vec_id", "label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(_digest(found.codebooks.ravel().tolist())).alias("codebooks_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, folder), rank_file(), with_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
