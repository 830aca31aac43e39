"""Turn raw documents into token ids for training, in five stages.

1. Documents that the toxicity grammar rejects go.
2. Of each group of near duplicates the document with the smallest id stays.
3. Documents that contain benchmark items go.
4. Secrets in the remaining texts are masked.
5. Texts become piece ids.

Every stage is written to shared storage before the next one starts, so a run
survives lost executors. Rows that share an id are one document from stage 2 on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.llm import decontamination, jaccard_join, piece_tokens, secrets, toxicity
from ratinglab.llm.queries import TOXIC_SCORE, piece_model, toxicity_grammar
from ratinglab.llm.storage import stored
from ratinglab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold."""
    grammar = toxicity_grammar(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), grammar) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose shingles overlap."""
    first = jaccard_join.similar_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first_id"))
    first = first.distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    found = decontamination.find_contamination(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their length updated."""
    masked = secrets.mask_secrets(docs, secrets.train(spark))
    length = F.length("text").cast("bigint")
    return masked.withColumn("n_chars", length) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id and piece ids of every document."""
    return piece_tokens.encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
