"""Prepare a table of documents for training a language model, stage by stage.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet and read again, so a stopped run loses one stage at most
and no plan spans two stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import bpe, contamination, familiarity, language, near_duplicates, pii
from tabulon.operators.lineage import checkpoint_root
from tabulon.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in ``row``, where no working column of a stage can take their place."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go."""
    return familiarity.keep_familiar(docs, language.fit_language_model(docs), familiarity.fit_profiles(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = contamination.find_leaks(_packed(docs), read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select("row.*", "text").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data itself."""
    found = pii.find_personal_data(_packed(docs), pii.fit_detector(docs))
    clean = found.select("row.*", pii.redact(F.col("text"), F.col("private")).alias("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.default_vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; stage results stay in the checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
