"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams (one to three characters, words padded with a
space) in order. A document's own list is compared with each language's by the out-of-place
distance: the sum of the places by which each of its n-grams is off, at most the profile's length
for one that the language's list lacks. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tradelake.llm.frames import Plain, ship_by_value

ship_by_value(__name__)

PROFILE = 400  # N-grams in a language's profile.
OWN = 300  # N-grams of a document that are compared.
UNKNOWN = "und"
TO_SPACE = Plain(str.isalpha)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers, and their counts.

    Three characters are packed into one number, 21 bits each, with zeros in place of missing ones.
    """
    words = " ".join((text or "").lower().translate(TO_SPACE).split())
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    inner = codes[1:-1] != 32  # No n-gram reaches over the space between two words.
    every = np.concatenate((codes[codes != 32], pairs, triples[inner]))
    return np.unique(every, return_counts=True)


def top(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` most frequent, equal counts in the order of the n-grams."""
    return grams[np.lexsort((grams, -counts))[:n]]


class Profiles:
    """The languages' ranked n-grams in one table: a row per n-gram, a column per language."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.ranked = ranked
        self.names = sorted(ranked)
        self.grams = np.unique(np.array([g for r in ranked.values() for g in r], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int32)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, ranked[name]), k] = np.arange(len(ranked[name]))

    def __reduce__(self):
        return Profiles, (self.ranked,)

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language and how much nearer it is than the next, from 0 to 1."""
        own = top(*ngrams(text), OWN)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == own[known]
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        off = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        order = np.argsort(off, kind="stable")
        if len(order) == 1:
            return self.names[0], float(1 - off[0] / (PROFILE * len(own)))
        return self.names[order[0]], float(1 - off[order[0]] / off[order[1]]) if off[order[1]] else 0.0


def sampled(known: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` documents of each language, or all where it has fewer, chosen by a hash of the id."""
    sizes = known.groupBy("lang").agg(F.count("*").alias("_size"))
    chance = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return known.join(F.broadcast(sizes), "lang").where(chance * F.col("_size") < sample).drop("_size")


def learn(known: DataFrame, sample: int = 20_000) -> Profiles:
    """Profiles from the columns ``doc_id``, ``text`` and ``lang``; rows without a language don't count.

    About ``sample`` documents of each language are used at most, so a rare one is learned as well.
    """
    chosen = sampled(known.where("lang is not null").select("doc_id", "text", "lang"), sample)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                grams, counts = ngrams(" ".join(t for t in part["text"] if t))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (chosen.mapInPandas(spread, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PROFILE)
            .orderBy("lang", "rank").collect())
    ranked: dict[str, list[int]] = {}
    for row in rows:
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked)


def predict(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row.

    A text that is null or has no letter gets ``und`` and 0. Of equally near languages the first by
    name wins. Repeated rows are judged each. Other columns are ignored.
    """
    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", judge("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")
