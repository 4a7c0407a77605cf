"""Toxicity by a weighted lexicon.

Terms are found with an Aho-Corasick automaton after look-alike letters and digits are folded to
plain ones (``1d10t`` reads as ``idiot``). A term is a word or the beginning of one; a space before
and after marks where words begin and end. Hits inside a longer exception phrase don't count. The
weights of the hits, divided by the length of the text, give the score.

The lexicon is learned from labelled documents: the words and word beginnings that occur in toxic
documents far more often than in others, weighted by the logarithm of that ratio. Exception
phrases are learned too: words and pairs of words that hold a term but occur in clean documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import Plain, settled, ship_by_value

ship_by_value(__name__)

# Letters of other scripts that look like Latin ones, and digits and signs read as letters.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}

SHORTEST, LONGEST = 4, 12  # Of word beginnings; whole words have any length.
SAMPLE = 10_000  # Documents of each label that are learned from.
HALF_LENGTH = 50  # Words at which the length begins to count in full.


FOLDING = Plain(str.isalnum, {ord(a): b for a, b in HOMOGLYPHS.items()})
DIGIT_LETTERS = {ord(a): b for a, b in DIGITS.items()}


def folded(text: str | None) -> str:
    """Words in plain lower-case letters, a space around each. Digits and signs are read as
    letters only in words that have letters too."""
    text = unicodedata.normalize("NFKC", text or "").lower()
    if any(d in text for d in DIGITS):
        text = " ".join(w.translate(DIGIT_LETTERS) if w[:1].isalpha() and not w.isalpha()
                        or any(c.isalpha() for c in w[1:]) and w[:1] in DIGITS else w
                        for w in text.split())
    return f" {' '.join(text.translate(FOLDING).split())} "


class Lexicon:
    """Terms and exception phrases with the automaton that finds them.

    ``terms`` maps a folded word beginning, or a whole word with a space after it, to its weight.
    """

    def __init__(self, terms: dict[str, float], exceptions: tuple[str, ...] = ()):
        self.terms, self.exceptions = dict(terms), tuple(exceptions)
        self.automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            self.automaton.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.terms, self.exceptions)

    def hits(self, plain: str) -> dict[int, float]:
        """Where terms begin in a folded text, with the greatest weight there, exceptions left out."""
        if not len(self.automaton):
            return {}
        best: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(plain):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                best[start] = max(best.get(start, 0.0), weight)
        for start, end in excused:
            for at in [at for at in best if start <= at < end]:
                del best[at]
        return best

    def density(self, text: str | None) -> float:
        """The weight of the hits for each word."""
        plain = folded(text)
        return sum(self.hits(plain).values()) / (HALF_LENGTH + plain.count(" ") - 1)


def word_beginnings(text: str | None) -> set[str]:
    """The beginnings of a text's words, and its whole words with a space after them."""
    found = set()
    for word in set(folded(text).split()):
        found.add(f"{word} ")
        found.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return found


def phrases_at(plain: str, at: int) -> tuple[str, ...]:
    """The word of a hit, alone, with the word before it and with the word after it."""
    end = plain.index(" ", at + 1)
    word, before, after = plain[at + 1:end], plain[:at].rpartition(" ")[2], plain[end + 1:].partition(" ")[0]
    return (word, *([f"{before} {word}"] if before else []), *([f"{word} {after}"] if after else []))


def learn_exceptions(chosen: DataFrame, lexicon: Lexicon, bad: int, good: int,
                     most: int = 2_000) -> tuple[str, ...]:
    """Phrases around hits that are no more common in toxic documents than in others."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[tuple[str, int]] = Counter()
            for toxic, text in zip(batch["toxic"], batch["text"]):
                plain = folded(text)
                counts.update({(p, int(toxic)) for at in lexicon.hits(plain) for p in phrases_at(plain, at)})
            yield pd.DataFrame([(*x, n) for x, n in counts.items()], columns=["phrase", "toxic", "n"])

    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    rows = (chosen.mapInPandas(spread, "phrase string, toxic int, n long").groupBy("phrase")
            .agg(of(1).alias("bad"), of(0).alias("good"))
            .where((F.col("good") >= 3) & (F.col("bad") / bad <= F.col("good") / good))
            .orderBy(F.desc("good"), "phrase").limit(most).collect())
    return tuple(r["phrase"] for r in rows)


def surprise(bad, good, all_bad: int, all_good: int):
    """How unlikely a term's documents fall on the labels as they do if it has no bearing on them: the
    G statistic of a likelihood ratio test, from columns of counts."""
    share = all_bad / (all_bad + all_good)
    n = bad + good
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    return 2 * (part(bad, n * share) + part(good, n * (1 - share)))


def sampled(labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` rows of each label (1 or 0; others don't count), or all where it has fewer, chosen by a
    hash of ``doc_id``."""
    labels = labels.where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return labels.where(chance < F.when(F.col("toxic") == 1, sample / sizes.get(1, 1)).otherwise(
        sample / sizes.get(0, 1)))


def learn(labelled: DataFrame, sample: int | None = SAMPLE, terms: int = 20_000, min_documents: int = 5,
          min_surprise: float = 30.0, min_ratio: float = 5.0) -> tuple[Lexicon, float]:
    """The lexicon and the density at which a text is as likely toxic as not.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (1 or 0; others don't count). About ``sample``
    documents of each label are learned from; None takes all, for rows that were sampled before. A term must
    occur in ``min_documents`` toxic ones, be ``min_ratio`` times as common there as in others, and so seldom by
    chance as ``min_surprise`` says: at 30, for one term in twenty million. At most the ``terms`` most telling ones are learned, and 2,000 exception
    phrases. Where no document is toxic, the lexicon is empty.
    """
    labelled = labelled.where("toxic in (0, 1)").select("doc_id", "text", "toxic")
    chosen = settled(labelled if sample is None else sampled(labelled, sample))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, part in batch.groupby("toxic"):
                counts: dict[str, int] = {}
                for text in part["text"]:
                    for term in word_beginnings(text):
                        counts[term] = counts.get(term, 0) + 1
                yield pd.DataFrame({"term": counts.keys(), "toxic": int(toxic), "n": counts.values()})

    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Lexicon({}), 1.0
    counted = (chosen.mapInPandas(spread, "term string, toxic int, n long").groupBy("term")
               .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                    F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    ratio = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    rows = (counted.where(F.col("bad") >= min_documents).withColumn("ratio", ratio)
            .where(F.col("bad") / bad >= min_ratio * F.col("good") / good)
            .where(surprise(F.col("bad"), F.col("good"), bad, good) >= min_surprise)
            .orderBy(F.desc(F.col("bad") * F.log("ratio")), "term").limit(terms).collect())
    # A longer beginning adds nothing to a shorter one that is as telling.
    weights: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: len(r["term"])):
        term = row["term"]
        weight = float(math.log(row["ratio"]))
        if max((weights.get(term[:n], 0.0) for n in range(SHORTEST, len(term))), default=0.0) < weight:
            weights[term] = weight
    lexicon = Lexicon(weights)
    lexicon = Lexicon(weights, learn_exceptions(chosen, lexicon, bad, good))
    scored = density(chosen, lexicon).select("toxic", "density")
    return lexicon, _boundary(scored, bad, good)


def _boundary(scored: DataFrame, bad: int, good: int) -> float:
    """The density that best separates the labels, half-way between the texts beside it."""
    edges = scored.groupBy("toxic").agg(F.expr(
        "percentile(density, array(0.0, 0.01, 0.02, 0.05, 0.1, 0.5, 0.9, 0.95, 0.98, 0.99, 1.0))")
        .alias("q")).collect()
    low = {r["toxic"]: r["q"] for r in edges}
    cuts = sorted(set(low[0] + low[1]))
    between = [(a + b) / 2 for a, b in zip(cuts, cuts[1:])] or [cuts[0] + 1e-9]
    tried = scored.agg(*[F.sum(F.when((F.col("density") > c) == (F.col("toxic") == 1), F.when(
        F.col("toxic") == 1, 1 / bad).otherwise(1 / good)).otherwise(0)) for c in between]).first()
    return max(zip(tried, between), key=lambda x: (x[0], -x[1]))[1]


def density(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with the column ``density``, the lexicon's weight for each word of ``text``."""
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.density(t) for t in texts], dtype="float64")

    return docs.withColumn("density", weigh("text"))


def score(docs: DataFrame, lexicon: Lexicon, boundary: float) -> DataFrame:
    """``doc_id`` and ``score``: 0 for a text without hits, 0.7 at ``boundary``, towards 1 above.

    Null and empty texts score 0. Repeated rows are scored each. Other columns are ignored.
    """
    rate = F.lit(-float(math.log(0.3)) / max(boundary, 1e-9))
    return density(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", (1 - F.exp(-rate * F.col("density"))).alias("score"))
