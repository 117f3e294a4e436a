"""From raw documents to packed training sequences.

Texts in no known language go, one document of each group of near duplicates stays, secrets are masked, and
what is left is packed into sequences. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import language, near_text, packing, secret_scan
from tessera.llm.bpe import default_tokenizer
from tessera.llm.storage import stored
from tessera.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, by a model that learns from their own labels.

    Texts that are null, empty or without a letter go; repeated rows are judged alike. Without any labelled text there is
    nothing to learn from, so all documents stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    return language.with_language(docs, language.learn(docs)).where("not rejected").select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Of repeated rows one stays; null and empty texts resemble nothing and stay."""
    return near_text.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and their length in characters brought up to date.

    Null and empty texts and repeated rows stay as they are; a null text keeps its ``n_chars``.
    """
    masked = secret_scan.redacted(docs)
    return masked.selectExpr(*["coalesce(cast(length(text) as bigint), n_chars) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences, and their token ids.

    A null or empty text is one closing token, and repeated rows are packed each.
    """
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_each),
    ("secret_scan", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
