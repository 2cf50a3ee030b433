"""Turn raw documents into tokenized training text, stage by stage.

Every stage takes the documents that the one before it kept, and all but the last
return the same columns. `run` writes each stage's result to the session's
shared checkpoint folder and reads it back, so a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm import mixing, near_duplicates, pieces, quality, repeated_passages
from daylake.llm.common import stored
from daylake.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    model = quality.train(docs, quality.good_labels(read_table(spark, tables_dir, "labels")))
    return quality.score_documents(docs, model).where("quality_score >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class."""
    repeats = near_duplicates.duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(stored(repeats, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that loses every word goes."""
    cut = repeated_passages.remove_repeats(docs).where("n_removed < n_words OR n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents to even out sources, languages and topics a little; those of small groups may repeat."""
    return mixing.mix_documents(docs.withColumn("topic", mixing.topic_of(F.col("text")))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
