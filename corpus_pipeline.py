"""From raw documents to a token corpus for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables. Its result is written as Parquet and read again, so a later stage never repeats it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm import decontaminate, mixing, quality, simhash, tokens
from tradelake.llm.frames import STORED_ORDER, shared_folder, table
from tradelake.llm.jobs import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.clean_documents(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's weight asks."""
    return mixing.training_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The index of the token corpus, written in the order in which the documents are stored: that
    of the mix."""
    return tokens.tokenized(docs, tokenizer_file(), order=STORED_ORDER)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token corpus", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents in ``folder`` and return the token corpus' index."""
    docs = table(spark, folder, "documents")
    root = posixpath.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(root, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
