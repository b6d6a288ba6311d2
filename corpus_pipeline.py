"""Prepare a training corpus from raw documents, one stored stage after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
applies them all to the documents of a data folder. Stages up to the mix return
the columns of the documents; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.llm.bpe import default_vocabulary, encode_texts
from reelscope.llm.exact_dedup import without_exact_copies
from reelscope.llm.frames import written
from reelscope.llm.language import train_language_model, with_known_language
from reelscope.llm.mixing import mixed
from reelscope.llm.near_dedup import without_near_copies
from reelscope.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognised language; the labelled ones teach the model."""
    return with_known_language(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, that of the largest id; a NULL text counts as empty."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that of the smallest id, and every text without words."""
    return without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its share of the mix."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ``ids``; texts without content have none."""
    return encode_texts(docs, default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
