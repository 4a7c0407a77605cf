"""The text operators applied to whole tables, with the settings used in production.

Each job takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tradelake.llm import (alignment, decontaminate, language, licenses, manifest, mixing, pages, quality, repeats,
                           secrets, simhash, tokens, toxicity)
from tradelake.llm.frames import settled, table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def held_out():
    """One document in three, by its id, is never learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1


def tokenizer_file(name: str = TOKENIZER) -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words to take from each document to mix sources 3 : 1 : 2, and its places in the training order."""
    return mixing.with_places(mixing.mix(table(spark, folder, "documents")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a lexicon learned from labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    # Chosen by their labels alone, so that only the texts of a bounded sample are moved.
    chosen = F.broadcast(toxicity.sampled(labels.where(~held_out())))
    lexicon, boundary = toxicity.learn(docs.join(chosen, "doc_id"), sample=None)
    return toxicity.score(docs, lexicon, boundary).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeats.repeated_passages(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn(docs.where(~held_out()))
    return language.predict(docs, profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and list where each lies, read from the written corpus."""
    return tokens.tokenized(table(spark, folder, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with what they measure."""
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and passwords left in documents."""
    docs = table(spark, folder, "documents")
    found = settled(secrets.described(secrets.candidates(docs), secrets.common_words(docs)))
    return secrets.secrets(found, secrets.train(secrets.labelled_by_assignment(found)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of benchmark items."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or announces."""
    return licenses.licenses(table(spark, folder, "documents"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof that it belongs to the dataset, checked against a copy in which every other
    document, by its id, has lost its line breaks."""
    docs = table(spark, folder, "documents")
    altered = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(2)) == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    copy = manifest.leaf_hash([text if f == "text" else F.col(f) for f in manifest.FIELDS])
    proven = manifest.manifest(docs, also={"copy": copy}).withColumn("folded_root", manifest.fold(F.col("copy"), F.col("way")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("way")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    return alignment.digests(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER),
                             tokenizer_file(PIECE_TOKENIZER))
