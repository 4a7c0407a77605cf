"""License notices in documents, by an exact set-similarity join of text blocks with templates.

A template is the wording of a notice. A block matches it when the block holds at least a given share
of the template's distinct words (its containment). Blocks are stretches of twice the template's length that
overlap by half, so any stretch as long as the template lies whole in one.

Comparing all blocks with all templates is avoided by three filters that lose no match. Words are put
in one order, the rarest in the corpus first:

* prefix: if a block and a template share enough words, the first word they share is among the first few of both;
* length: a block with fewer words of the templates than must be shared can't match;
* position: what follows the first shared word in either must suffice for the rest.

Phrases are templates that must be held whole; their words must then also stand one after another.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import ship_by_value

ship_by_value(__name__)

# Names by which texts refer to licenses.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
# The sentences by which each license asks to be announced or begins.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
CONTAINMENT = 0.8

# Lower-case letters, and spaces for all other ASCII characters but digits.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

SCANNED = ("doc_id string, n_words long, phrases array<struct<label:string,start:long>>, "
           "notices array<struct<label:string,start:long,n_words:long,containment:double>>")


def words_in(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    is_phrase: bool
    needed: int  # Distinct words that a block must share.


def templates_of(phrases, notices, containment: float) -> list[Template]:
    made = []
    for texts, is_phrase, share in ((phrases, True, 1.0), (notices, False, containment)):
        for label, text in texts:
            words = tuple(words_in(text))
            if words:
                made.append(Template(label, words, is_phrase, math.ceil(share * len(set(words)) - 1e-9)))
    return made


class Index:
    """The templates' words in their order, and which templates begin with each."""

    def __init__(self, templates: list[Template], counts: dict[bytes, int]):
        self.templates = templates
        known = sorted({w for t in templates for w in t.words}, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(known)}
        self.sets = [frozenset(t.words) for t in templates]
        self.starts: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (t, own) in enumerate(zip(templates, self.sets)):
            for place, word in enumerate(sorted(own, key=self.rank.get)[:len(own) - t.needed + 1]):
                self.starts[word].append((k, place))
        self.first_words = frozenset(self.starts)

    def may_match(self, block: list[bytes], word: bytes, k: int, place: int) -> bool:
        """The filters, for a block and a template that share ``word``."""
        own = sorted({self.rank[w] for w in block if w in self.rank})
        needed, at = self.templates[k].needed, own.index(self.rank[word])
        return (len(own) >= needed and at <= len(own) - needed
                and min(len(own) - at, len(self.sets[k]) - place) >= needed)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int, float]]:
        """Template, start, length and containment of every matching block."""
        if self.first_words.isdisjoint(words):
            return
        tried: set[tuple[int, int, bytes]] = set()
        found: set[tuple[int, int]] = set()
        for at, word in enumerate(words):
            for k, place in self.starts.get(word, ()):
                step = len(self.templates[k].words)
                for start in {max(0, at // step - 1) * step, at // step * step}:
                    if (k, start) in found or (k, start, word) in tried:
                        continue
                    tried.add((k, start, word))
                    block = words[start:start + 2 * step]
                    if self.may_match(block, word, k, place):
                        shared = len(self.sets[k].intersection(block))
                        if shared >= self.templates[k].needed:
                            found.add((k, start))
                            yield k, start, len(block), shared / len(self.sets[k])

    def scan(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """The number of words, the places of phrases, and the notices."""
        words = words_in(text)
        phrases, notices = set(), []
        for k, start, size, containment in self.matches(words):
            t = self.templates[k]
            if t.is_phrase:
                n = len(t.words)
                phrases.update((at, t.label) for at in range(start, start + size - n + 1)
                               if tuple(words[at:at + n]) == t.words)
            else:
                notices.append({"label": t.label, "start": start, "n_words": size, "containment": containment})
        return (len(words), [{"label": label, "start": at} for at, label in sorted(phrases)],
                sorted(notices, key=lambda n: (n["start"], n["label"])))


def word_counts(texts: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """In how many texts each of the given words occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bytes, int] = dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch["text"]:
                for word in words.intersection(words_in(text)):
                    found[word] += 1
        yield pd.DataFrame({"word": found.keys(), "n": found.values()})

    rows = texts.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}  # One row for each word of the templates.


def scan(docs: DataFrame, phrases=PHRASES, notices=NOTICES, containment: float = CONTAINMENT, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``phrases`` (label and start in words of every place
    where a phrase stands) and ``notices`` (label, start, length and containment of every matching block).

    ``phrases`` and ``notices`` are pairs of a label and a text; every task holds them. Null and empty texts have no
    words. Repeated rows are scanned each. A table without rows gives none. Other columns are ignored.
    """
    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    texts = docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"))
    templates = templates_of(phrases, notices, containment)
    counts = word_counts(texts.select("text"), frozenset(w for t in templates for w in t.words))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Index(templates, counts)
        for batch in batches:
            yield pd.DataFrame([(d, *index.scan(t)) for d, t in zip(batch["doc_id"], batch["text"])],
                               columns=["doc_id", "n_words", "phrases", "notices"])

    return texts.mapInPandas(search, SCANNED).withColumn("doc_id", F.col("doc_id").cast("long"))


def licenses(docs: DataFrame, **options) -> DataFrame:
    """What ``scan`` finds, in one line per document: ``n_base`` places of phrases, the ``first_word`` and
    ``last_word`` at which one starts, their ``base_labels``, the ``labels`` of phrases and notices, and as ``score``
    the greatest containment (1 for a phrase, 0 for nothing)."""
    starts = F.transform("phrases", lambda p: p["start"])
    listed = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return scan(docs, **options).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
