"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept.  ``run`` writes every result as Parquet to the shared checkpoint folder and reads
it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm import language, lines, mixing, near_copies, packing
from plexus.llm.documents import SPACES, read_documents, stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line only in the first document that has it.

    A document that earlier ones leave without words, or with less than a fifth of its
    characters, was a copy of them and goes: its remains are fragments that no later stage
    could tell from texts of their own.
    """
    left = lines.drop_repeated_lines(docs.withColumn("_before", F.char_length("text")))
    whole = (F.char_length("text") * 5 >= F.col("_before")) & F.col("text").rlike(f"[^{SPACES}]")
    return left.where(whole).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more."""
    return near_copies.keep_one_of_each(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its place in a mix of the sources by target weight, and put them in that order."""
    return mixing.mix_sources(docs).orderBy("mix_block", "mix_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence; the sequences follow the mix, if there is one."""
    pack = packing.pack_in_mixed_order if "mix_block" in docs.columns else packing.pack_documents
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
