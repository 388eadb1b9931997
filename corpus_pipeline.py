"""From raw documents to token ids: five stages, each stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsops.llm.common import read_documents, staged
from obsops.llm.language import keep_identified
from obsops.llm.lines import drop_boilerplate
from obsops.llm.mixing import repeat_documents
from obsops.llm.ngrams import drop_near_duplicates
from obsops.llm.pieces import encode_with_model


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    return keep_identified(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that many sources share down to their first copy."""
    return drop_boilerplate(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources meet their target weights."""
    return repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_with_model(docs)


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", remove_shared_lines),
    ("n-gram Jaccard join", join_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last stage's result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
