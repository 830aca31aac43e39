"""The operators of this package over a folder of stored tables.

Each function takes a session and the folder, runs one operator over a whole
table with production settings, and returns one row per document, page or
found match. Long outputs (texts, token ids) are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import decontamination, jaccard_join, licences, nearest_vectors, piece_tokens, repeated_strings, secrets, sharding, simhash, toxicity, warc, whitening
from ratinglab.llm.storage import new_folder
from ratinglab.sources.tables import read_table


def repeated_string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, what removing every repeated 100-byte string takes and leaves."""
    result = repeated_strings.remove_repeated_strings(read_table(spark, source_dir, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def random_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to 16 shards in random order and list where each one went."""
    path = new_folder(spark, "shards")
    sharding.write_shards(read_table(spark, source_dir, "documents"), path)
    written = spark.read.parquet(path)
    return written.select(
        "doc_id",
        (sharding.text_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list what each record holds."""
    path = new_folder(spark, "archives")
    warc.write_warc(read_table(spark, source_dir, "pages"), path)
    page_of = lambda column: F.regexp_extract(column, r"x-page:(-?\d+)", 1).cast("bigint")
    digest = F.regexp_replace("payload_digest", "^sha1:", "")
    responses = warc.read_warc(spark, path).where("warc_type = 'response'")
    revisits = warc.read_warc(spark, path, payload=False).where("warc_type = 'revisit'")
    return responses.select(
        page_of("record_id").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.lit(None).cast("bigint").alias("refers_to"),
    ).unionAll(
        revisits.select(
            page_of("record_id"), F.col("http_length"), digest, F.col("warc_type"), page_of("refers_to")
        )
    )


def piece_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents to piece ids and decode them again; digests of both."""
    encoded = piece_tokens.encode_texts(read_table(spark, source_dir, "documents"), piece_model(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the licence that it is and those that its lines name."""
    return licences.find_licences(read_table(spark, source_dir, "documents"), licences.known_digests(spark))


TOXIC_SCORE = 0.7


def toxicity_grammar(docs: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """The grammar learned from the labelled rows that are not held out."""
    return toxicity.learn(docs, labels.where(~toxicity.is_held_out()))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of all documents, learned from the labels that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    grammar = toxicity_grammar(docs, read_table(spark, source_dir, "labels"))
    return docs.select("doc_id", toxicity.score(F.col("text"), grammar).alias("score")).select(
        "doc_id",
        F.coalesce(toxicity.is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    docs, items = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    return decontamination.find_contamination(docs, items)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate for a secret in all documents with its verdict; the strings as digests."""
    found = secrets.find_secrets(read_table(spark, source_dir, "documents"), secrets.train(spark))
    return found.select(
        "doc_id",
        "start",
        F.length("found").alias("length"),
        F.sha2("found", 256).alias("found_sha256"),
        "probability",
        "is_secret",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return jaccard_join.similar_groups(read_table(spark, source_dir, "documents"))


def nearest_vectors_of_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by id."""
    return nearest_vectors.nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading whitened components of every vector, one row each, with how well the fit holds."""
    rows = whitening.whiten(read_table(spark, source_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "part.whitened",
        "part.explained",
        "identity_error",
    )


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    groups = simhash.similar_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
