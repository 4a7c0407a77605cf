"""License scans against a plain comparison of every block with every template."""

import random
import re

from tests.llm.helpers import docs, words
from tradelake.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_scan(text):
    """All phrase places and all blocks that hold enough of a notice, by trying each."""
    own = plain_words(text)
    phrases = {(i, label) for label, phrase in licenses.PHRASES for i in range(len(own))
               if own[i:i + len(phrase.split())] == phrase.split()}
    notices = set()
    for label, notice in licenses.NOTICES:
        wanted = plain_words(notice)
        for start in range(0, max(1, len(own)), len(wanted)):
            block = own[start:start + 2 * len(wanted)]
            held = len(set(wanted) & set(block)) / len(set(wanted))
            if held >= licenses.CONTAINMENT - 1e-9:
                notices.add((label, start, len(block), round(held, 9)))
    return len(own), phrases, notices


def made_texts():
    """Texts made up for the test: notices with words left out, changed or moved, between random words."""
    rng = random.Random(5)
    texts = [None, "", " \n", "MIT\n LICENSE", "the MIT-License, the mit license", "GNU General Public\tLicense v3", "mit",
             "mité license", "MIT İ license", "Released under the MIT License. " * 3000, "license mit " * 50]
    for n in range(150):
        own = rng.choice(licenses.NOTICES)[1].split()
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(len(own))] = rng.choice(["", "License", "the", "MIT", "Apache"])
        if n % 7 == 0:
            rng.shuffle(own)
        texts.append(" ".join(words(n, n) + own + words(n + 1, n % 9)))
    return texts


def test_scan_equals_trying_every_block(spark):
    texts = made_texts()
    ids = [None, (1 << 53) + 1, *range(2, len(texts))]
    found = {r.doc_id: r for r in licenses.scan(docs(spark, texts, ids)).collect()}
    hits = 0
    for i, text in zip(ids, texts):
        n, phrases, notices = plain_scan(text)
        row = found[i]
        assert row.n_words == n and {(p.start, p.label) for p in row.phrases} == phrases
        assert {(b.label, b.start, b.n_words, round(b.containment, 9)) for b in row.notices} == {
            b for b in notices if b[2]}
        hits += bool(notices)
    assert 50 < hits < 150


def test_one_line_per_document(spark):
    texts = ["Under the Apache License or the MIT License", "Licensed under CC BY-NC 4.0.", "nothing here"]
    found = sorted(tuple(r) for r in licenses.licenses(docs(spark, texts)).collect())
    assert found == [(0, 8, 2, 2, 6, "apache,mit", "apache,mit", 1.0), (1, 7, 0, None, None, "", "cc-by-nc", 1.0),
                     (2, 2, 0, None, None, "", "", 0.0)]
    assert licenses.licenses(docs(spark, [])).collect() == []
