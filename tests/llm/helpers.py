"""Rows made up for the tests of the text operators."""

import random

# An extra column whose name clashes with ones the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(seed: int, n: int, letters: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def docs(spark, texts, ids=None, langs=None, sources=None):
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, langs[k] if langs else None, sources[k] if sources else None, None, "x")
         for k, (i, t) in enumerate(zip(ids, texts))], DOCS)
