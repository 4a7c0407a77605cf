"""Quality rules whose cutoffs carry a guarantee on the good documents they reject.

Two fixed rules come first: too few words, and too many words in repeated five-word windows.
The other rules compare one measure of the text with a cutoff. Cutoffs are chosen on labelled
documents, apart for each stratum of text length: going from the mildest to the strictest cutoff
of a rule, a cutoff is certified while a rule that rejects more than its limit of good documents
would show so few rejections only with a probability (the exact binomial tail) below ``risk``
divided by the number of rules and strata (going down an ordered list and stopping at the first failure needs
no further correction). Among the certified cutoffs the one that best separates the labels is
taken. A rule that can't be certified in a stratum, for want of labels, rejects nothing there.
Each rule may use an equal part of the stratum's limit, so the limit holds for all together.

All of it is DataFrame expressions: one pass over the texts, no exchange of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tradelake.llm.frames import SPACES, rows_with, settled, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# What rejecting a share of the good documents costs against the same share of the bad ones.
GOOD_WEIGHT = 20

# Upper word counts of the strata of text length; longer texts form the last stratum.
STRATA = (100, 1000)

# The measures with their cutoffs, mildest first. A text is rejected above the cutoff.
RULES = {
    "symbols_per_word": (2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1),
    "repeated_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_word_share": (0.18, 0.15, 0.12, 0.1, 0.08, 0.05),
    "mean_word_length": (40.0, 30.0, 20.0, 16.0, 14.0, 12.0, 11.0, 10.0),
}


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _windows(words: Column) -> Column:
    """A 64-bit hash of each window of five words, in text order."""
    hashes = F.transform(
        words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _covered(hashes: Column) -> Column:
    """Words that lie in windows found twice or more.

    Sorting the windows by hash brings equal ones together; the starts of those are then put
    back into text order, and each start adds the words up to the next start, five at most.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = _bound(placed, lambda p: F.sort_array(F.transform(F.filter(
        F.transform(p, lambda x, k: F.struct(
            x["i"].alias("i"),
            (F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
             | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))).alias("twice"))),
        lambda x: x["twice"]), lambda x: x["i"])))
    return _bound(starts, lambda s: F.aggregate(
        F.transform(s, lambda at, k: F.least(
            F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n))


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, word and character counts, symbols, repeated lines and words."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    counted = docs.select(
        F.col(key).alias("doc_id"),
        _bound(words_of(F.col(text)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _bound(_windows(words), lambda h: F.when(
                F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0))
            .cast("long").alias("n_repeat_words"))).alias("w"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"))
    return counted.select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
        "l.n_lines")


def _rated(measured: DataFrame) -> DataFrame:
    """The measures with the ratios of the rules, the stratum and the fixed rules' verdict."""
    words = F.greatest("n_words", F.lit(1))
    stratum = F.lit(len(STRATA))
    for i, most in reversed(list(enumerate(STRATA))):
        stratum = F.when(F.col("n_words") <= most, i).otherwise(stratum)
    return measured.withColumns({
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "stratum": stratum,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))})


def _tail(rejected: Column, good: Column, limit: float) -> Column:
    """The probability of at most ``rejected`` of ``good`` rejections at a true rate ``limit``.

    The terms are summed through their logarithms, so that large counts don't underflow.
    """
    odds = F.log(F.lit(limit / (1 - limit)))
    first = good * F.log(F.lit(1 - limit))
    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(
        F.array().cast("array<bigint>"))
    return F.when(rejected >= good * limit, F.lit(1.0)).otherwise(F.aggregate(
        steps, F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda acc, k: _bound(acc["log"] + F.log((good - k + 1) / k) + odds, lambda term: F.struct(
            term.alias("log"), (acc["sum"] + F.exp(term)).alias("sum"))),
        lambda acc: acc["sum"]))


def certified_cutoffs(rated: DataFrame, labels: DataFrame, max_false: float = 0.1,
                      risk: float = 0.05) -> DataFrame:
    """One row per stratum with a column per rule: its cutoff, or null where none is certified.

    Among certified cutoffs the one with the best gain is taken: the share of bad documents it
    rejects, less ``GOOD_WEIGHT`` times the share of good ones.
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with other labels don't count.
    """
    judged = rated.where("not base_failed").join(
        labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id")
    counts = [F.struct(
        F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cutoff).alias("cutoff"),
        F.count_if((F.col(rule) > cutoff) & (F.col("quality") == 1)).alias("lost"),
        F.count_if((F.col(rule) > cutoff) & (F.col("quality") == 0)).alias("caught"))
        for rule, cutoffs in RULES.items() for i, cutoff in enumerate(cutoffs)]
    tested = (judged.groupBy("stratum").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if(F.col("quality") == 0).alias("bad"), F.array(*counts).alias("c"))
        .select("stratum", "good", "bad", F.inline("c"))
        .withColumn("holds", _tail(F.col("lost"), F.col("good"), max_false / len(RULES))
                    <= risk / (len(RULES) * (len(STRATA) + 1))))
    milder = "partition by stratum, rule order by step"
    best = (tested.withColumn("holds", F.expr(f"every(holds) over ({milder})"))
            .where("holds and caught > 0")
            .withColumn("gain", F.expr(f"caught / bad - {GOOD_WEIGHT} * lost / good"))
            .withColumn("most", F.expr("max(gain) over (partition by stratum, rule)"))
            .where("gain = most and gain > 0"))
    return best.groupBy("stratum").agg(*[
        ((F.min(F.when(F.col("rule") == r, F.col("cutoff")))
          + F.max(F.when(F.col("rule") == r, F.col("cutoff")))) / 2).alias(f"{r}_cutoff")
        for r in RULES])


def judge(docs: DataFrame, labels: DataFrame, max_false: float = 0.1, risk: float = 0.05) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed`` and ``kept``.

    A null or blank text has no words and fails the fixed rules. Rows without an id are judged
    like others. Repeated rows are judged each. Labels may be empty: then only the fixed rules
    reject. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rated = _rated(settled(measures(docs)))
    cutoffs = certified_cutoffs(rated, labels, max_false, risk)
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(F.col(rule) > F.col(f"{rule}_cutoff"), F.lit(False))
    # At most one row per stratum, so the broadcast side has a fixed size.
    return rated.join(F.broadcast(cutoffs), "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~over).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep."""
    return rows_with(docs, judge(docs, labels).where("kept"))
