"""Alignment of two tokenizers' tokens against a plain search over the tokens of whole texts."""

import functools
import hashlib
import os
import random
from collections import Counter

import pytest

from tests.llm.helpers import docs
from tradelake.llm import alignment

# Made-up snippets: white space of all kinds, characters of several bytes, names of special tokens.
SNIPPETS = ["a", "b", "the", " ", "  ", "\n", "\t", " \n", "é", "你", "😀", "'s", "<s>", "<|endoftext|>", "▁", "1", "23",
            ".", "Hello", "world", "\xa0", "\r\n", "token", "ization", "ﬁ"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@functools.cache
def loaded(a_file, b_file):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(a_file)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=b_file)


def plain_groups(text, a_file, b_file):
    """Each group's ids, from both tokenizers' own encodings of the whole text."""
    a, b = loaded(a_file, b_file)
    letters = alignment.byte_letters()
    spelled = [(i, bytes(letters[c] for c in a.id_to_token(i)))
               for i in a.encode(f" {text}", add_special_tokens=False).ids], [
        (i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
        for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in spelled):
        return []
    ends = []
    for side in spelled:
        at, own = 0, {}
        for i, token in side:
            at += len(token)
            own[at] = i
        ends.append(own)
    found, before = [], 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        found.append(tuple([own[e] for e in sorted(own) if before < e <= cut] for own in ends))
        before = cut
    return found


def test_digests_equal_a_plain_search(spark, files):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "x" * 3000, *("".join(rng.choices(SNIPPETS, k=rng.randint(1, 14))) for _ in range(250))]
    texts += texts[-5:]
    ids = [None, (1 << 53) + 1, *range(2, len(texts))]
    found = {r.doc_id: r for r in alignment.digests(docs(spark, texts, ids), *files).collect()}
    groups = [plain_groups(t or "", *files) for t in texts]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert len(found) == len(texts)
    assert sum(map(bool, groups)) > 100 and not all(groups[5:])
    for i, own in zip(ids, groups):
        held = [counts[a[-1], b[-1]] for a, b in own]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(n == most[b[-1]] for n, (_, b) in zip(held, own)), sum(held),
            hashlib.sha256(written.encode()).hexdigest() if own else "")


def test_links_share_bytes_and_groups(spark, files):
    text = "Tokenization of 你好 words"
    [row] = alignment.aligned(docs(spark, [text]), *files).collect()
    tokenizers = alignment.Tokenizers(*files)
    spans = []
    for ids, spelled in ((row.a_ids, tokenizers.a_bytes), (row.b_ids, tokenizers.b_bytes)):
        ends = [sum(len(spelled[k]) for k in ids[:n + 1]) for n in range(len(ids))]
        spans.append([(e - len(spelled[k]), e) for k, e in zip(ids, ends)])
    shared = {(i, j): min(a[1], b[1]) - max(a[0], b[0]) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1])}
    assert {(x.a, x.b): x.n_bytes for x in row.overlaps} == {k: n for k, n in shared.items() if n > 0}
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    group = [[sum(c < e for c in cuts) for _, e in side] for side in spans]
    assert {(x.a, x.b) for x in row.grouped} == {
        (i, j) for i, g in enumerate(group[0]) for j, h in enumerate(group[1]) if g == h}


def test_no_documents(spark, files):
    assert alignment.digests(docs(spark, []), *files).collect() == []
