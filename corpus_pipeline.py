"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the documents it keeps,
with the columns they came with; the last returns token sequences instead. A stage's result
is written as Parquet and read back as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.language_id import identify_languages, train_language_codes
from locusflow.llm.line_dedup import drop_repeated_lines
from locusflow.llm.mixture import mixed_documents
from locusflow.llm.near_duplicates import drop_near_duplicates
from locusflow.llm.packing import pack_documents
from locusflow.llm.tables import stored, table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages.

    If no document with a text is labelled, all that hold a letter are kept.
    """
    model = train_language_codes(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.withColumnRenamed("lang", "given"), model)
    kept = found.where("NOT ambiguous").drop("lang_pred", "score", "ambiguous").withColumnRenamed("given", "lang")
    return kept.select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that many documents repeat."""
    return drop_repeated_lines(docs, counts=False)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose shingle sets share 80 % of their union or more."""
    return drop_near_duplicates(docs, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source has its share of the words."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into token pieces and give each its place in a sequence."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate removal", one_of_each),
    ("source mixture", weighted_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
