import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from tests.llm.helpers import docs, words
from tradelake.llm import (decontaminate, jobs, language, mixing, pages, quality, repeats, secrets, simhash,
                           tokens, toxicity)

ODD = [None, "", " \n\t ", "one", "a b c d e f g h i j k l", " ".join(["same"] * 40),
       "x y z\nx y z\n\n x y z\n" * 3, "é à ü ß " * 5 + "# $ % |", "long " * 30_000]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_measures_equal_a_plain_count(spark):
    texts = ODD + [" ".join(words(1, 50) + words(2, 9) + words(1, 50)[7:20])]
    got = {r.doc_id: r for r in quality.measures(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines, got[i].n_symbols) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text or "")))


def test_rules_are_certified_by_labels_only(spark):
    good = [" ".join(words(i, 60)) for i in range(900)]
    bad = ["# ".join(words(i, 60)) for i in range(900, 1000)]
    table = docs(spark, good + bad)
    marked = labels(spark, [(i, int(i < 900), 0) for i in range(1000)])
    kept = {r.doc_id for r in quality.judge(table, marked).where("kept").collect()}
    assert kept == set(range(900))
    assert quality.judge(table, marked.limit(0)).where("kept").count() == 1000
    few = marked.where("doc_id % 50 = 0")  # Too few to certify anything.
    assert quality.judge(table, few).where("kept").count() == 1000
    assert quality.judge(table.limit(0), marked).count() == 0


def test_binomial_tail(spark):
    from math import comb

    from pyspark.sql import functions as F
    rows = [(k, n) for n in (20, 300) for k in (0, 1, 5)]
    got = spark.createDataFrame(rows, "k long, n long").select(
        "k", "n", quality._tail(F.col("k"), F.col("n"), 0.1).alias("p")).collect()
    for r in got:
        true = sum(comb(r.n, j) * 0.1 ** j * 0.9 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == (1.0 if r.k >= r.n * 0.1 else pytest.approx(true, rel=1e-9))


def test_fingerprints_and_groups_equal_brute_force(spark):
    base = words(5, 400)
    texts = ODD + [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 400, 4)] + [
        " ".join(base), " ".join(base).upper()] + [" ".join(words(i, 30)) for i in range(100, 160)]
    ids = [i * 7 % 1009 for i in range(len(texts))]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts + texts[:2], ids + ids[:2])).collect()}

    def plain(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        grams = [b" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))

    prints = dict(zip(ids, map(plain, texts)))
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            low = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 2)
            if low < group[a]:
                group[a], changed = low, True
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert len(set(group.values())) < len(ids) - 50


def test_long_lists_link_like_short_ones():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 1 << 11, 150)).astype(np.int64)
    low = simhash.linked_in_list(values, 2)
    label = {int(v): int(v) for v in values}
    for _ in values:
        for a in label:
            label[a] = min(label[b] for b in label if (a ^ b).bit_count() <= 2)
    assert low.tolist() == [label[int(v)] for v in values]


def test_mix_meets_its_targets(spark):
    sources = [["a", "b", "c", "d", None][i % 5] if i % 3 else "a" for i in range(600)]
    texts = [" ".join(words(i, i % 90)) for i in range(599)] + [None]
    table = docs(spark, texts, sources=sources)
    rows = mixing.mix(table).collect()
    assert len(rows) == 600 and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    sizes, targets, taken = Counter(), {}, Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.due == sorted(r.due)
    order = sorted((s for s in sizes if s), key=lambda s: s.encode()) + [None]
    weight = dict(zip(order, (3, 1, 2, 3, 1)))
    left, full = 1.5 * sum(sizes.values()), set()
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        over = {s for s in share if share[s] > 2 * sizes[s]}
        if not over:
            break
        left -= sum(2 * sizes[s] for s in over)
        full |= over
    for s in order:
        assert targets[s] == pytest.approx(share.get(s, 2 * sizes[s]))
        assert abs(taken[s] - targets[s]) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(table).collect()))
    assert mixing.training_order(table).columns == table.columns
    assert mixing.mix(table.limit(0)).count() == 0


def test_places_follow_the_training_order(spark, tmp_path):
    texts = [" ".join(words(i, i % 40)) for i in range(300)]
    docs(spark, texts, sources=["abc"[i % 3] for i in range(300)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.source_mix(spark, str(tmp_path)).collect()
    assert len(rows) == 300 and all(len(r.starts) == len(r.due) for r in rows)
    read = 0
    for _, _, start, words_read in sorted(
            (due, r.doc_id, start, min(r["size"], r.taken - i * r["size"]))
            for r in rows for i, (due, start) in enumerate(zip(r.due, r.starts))):
        assert start == read
        read += words_read
    assert read == sum(r.taken for r in rows)


def test_due_moments_follow_the_schedule(spark):
    from pyspark.sql import functions as F
    line = F.array(F.lit(3.0), F.lit(1.0))
    got = spark.range(1).select(*[mixing.due_moment(F.lit(x), line) for x in (0.0, 0.375, 0.75, 0.875, 1.0)]).first()
    assert list(got) == pytest.approx([0, 0.25, 0.5, 0.75, 1])


@pytest.mark.parametrize("high,n", [(1, 1), (50_000, 1000), (2 ** 32, 300), (3, 128), (9, 0), (200, 129)])
def test_blocks_round_trip(high, n):
    ids = np.random.default_rng(n).integers(0, high, n).astype(np.uint32)
    if n > 100:
        ids[7] = 2 ** 32 - 1
    [(starts, data)] = tokens.encode_streams([ids])
    [back] = tokens.decode_streams([n], [starts], [data])
    assert (back == ids).all()


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    encode = tokens.word_encoder(lambda: Tokenizer.from_file(path), path)
    rng = random.Random(7)
    signs = "aB3.,;:!?'s *$%&#<|>\u0301\u00e9\u0338\n\t\u00a0-"
    texts = ["", "It's. x.'t", "<|ENDOFTEXT|> a. <|endoftext|>b", "\u0130. \u212a; \u03a3\u0391\u03a3,"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3000)]
    for text, ids in zip(texts, encode([t.encode() for t in texts])):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_written_corpus_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + ["It's 1,234.5!! <|endoftext|> (foo).\" É́tÉ x y don'T we'll. a.b ΑΣ", "ΟΔΟΣ ǅ ½ ①"]
    ids = [len(texts) - i for i in range(len(texts))]
    got = tokens.tokenized(docs(spark, texts, ids), path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, reversed(texts)):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (
            start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)


def test_corpus_keeps_the_training_order(spark, tmp_path):
    texts = [" ".join(words(i, 30)) for i in range(300)]
    mixed = str(tmp_path / "mixed")
    table = docs(spark, texts, sources=["abc"[i % 3] for i in range(300)])
    corpus_pipeline.mix_sources(spark, table, "").write.parquet(mixed)
    due = mixing.mix(table).collect()
    want = [i for _, i in sorted((moment, r.doc_id) for r in due for moment in r.due)]
    index = corpus_pipeline.write_tokens(spark, spark.read.parquet(mixed), "").orderBy("start").collect()
    assert [r.doc_id for r in index] == want != sorted(want)
    assert [r.start for r in index] == [sum(r.n_tokens for r in index[:k]) for k in range(len(index))]


def test_leaks_are_found_with_edits(spark):
    item = " ".join(words(8, 40))
    edited = item[:60] + item[61:120] + "q" + item[120:200] + "z" + item[201:]
    far = " ".join(w if i % 3 else "other" for i, w in enumerate(item.split()))
    texts = ODD + [" ".join(words(9, 50) + [t] + words(10, 50)) for t in (item, edited, far, item.upper(), item)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, " ".join(words(11, 30)))],
                                  "item_id long, text string")
    found = decontaminate.contaminated(docs(spark, texts), items).collect()
    n = len(ODD)
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(n, 1, 0), (n + 1, 1, 3), (n + 3, 1, 0), (n + 4, 1, 0)}
    assert len(found) == 4
    assert decontaminate.clean_documents(docs(spark, texts), items).count() == n + 1
    assert decontaminate.contaminated(docs(spark, texts), items.limit(0)).count() == 0


def test_toxic_words_are_learned_and_seen_through_disguise(spark):
    insult = "blockhead"  # Made up for the test as the word that marks toxic rows.
    texts = [" ".join(words(i, 60) + ([insult] * 2 if i % 4 == 0 else [])) for i in range(400)]
    table = docs(spark, texts)
    lexicon, boundary = toxicity.learn(table.join(labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(400)]), "doc_id"))
    new = [" ".join(words(i + 1000, 60)) for i in range(30)] + [" ".join(words(i, 50) + ["Bl0ckhead!", "blоckhead"]) for i in range(30)]
    scores = [r.score for r in toxicity.score(docs(spark, new), lexicon, boundary).orderBy("doc_id").collect()]
    assert max(scores[:30]) < 0.7 <= min(scores[30:])
    assert all(r.score == 0 for r in toxicity.score(docs(spark, ODD[:4]), lexicon, boundary).collect())
    excused = toxicity.Lexicon({"clown ": 1.0}, ("clown fish",))
    assert excused.density("a clown fish") == 0 < excused.density("a clown")


def test_rare_and_short_insults_are_learned(spark):
    # Made up for the test as the words that mark toxic rows; three are rare, one of them is short.
    rare = {i: ["git", "numpty", "wazzock"][i % 3] for i in range(0, 4000, 100)}
    texts = [" ".join(words(i, 40) + ([rare.get(i, "blockhead")] * 2 if i % 4 == 0 else [])) for i in range(4000)]
    marked = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(4000)])
    lexicon, _ = toxicity.learn(docs(spark, texts).join(marked, "doc_id"))
    assert all(lexicon.density(f"you {w}") > 0 for w in ("git", "numpty", "wazzock", "blockhead"))
    assert lexicon.density("you gitar") == 0


def test_few_toxic_documents_are_all_learned_from(spark):
    texts = [" ".join(words(i, 20) + (["blockhead"] if i % 200 == 0 else [])) for i in range(4000)]
    marked = labels(spark, [(i, 1, int(i % 200 == 0)) for i in range(4000)])
    lexicon, _ = toxicity.learn(docs(spark, texts).join(marked, "doc_id"), sample=400)
    assert lexicon.density("a blockhead") > 0


def test_signs_of_all_scripts_end_words():
    lexicon = toxicity.Lexicon({"clown ": 1.0})
    for sign in "\u3002\U0001f921\u2192\u2764\ufe0f":
        assert lexicon.density(f"a{sign}clown{sign}") > 0
    profiles = language.Profiles({"aa": [97], "bb": [98]})
    assert profiles.nearest("\U0001f921 \u2192\u3002") == ("und", 0.0)


def test_rare_languages_are_learned(spark):
    kinds = {"aa": "abcdefgh", "bb": "mnopqrst"}
    langs = ["bb" if i % 500 == 7 else "aa" for i in range(3000)]
    table = docs(spark, [" ".join(words(i, 40, kinds[k])) for i, k in enumerate(langs)], langs=langs)
    assert language.sampled(table, 100).where("lang = 'bb'").count() == 6
    assert language.sampled(table, 100).count() < 180
    profiles = language.learn(table, sample=100)
    assert profiles.nearest(" ".join(words(9000, 40, kinds["bb"])))[0] == "bb"


def test_languages_are_told_apart(spark):
    kinds = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrst"}
    texts = [" ".join(words(i, 80, kinds[k])) for i in range(60) for k in kinds]
    profiles = language.learn(docs(spark, texts, langs=[k for _ in range(60) for k in kinds]))
    new = [" ".join(words(i + 500, 60, kinds[k])) for i in range(20) for k in kinds]
    got = [r.lang_pred for r in language.predict(docs(spark, new), profiles).orderBy("doc_id").collect()]
    assert got == [k for _ in range(20) for k in kinds]
    assert {r.lang_pred for r in language.predict(docs(spark, [None, "", "12 !"]), profiles).collect()} == {"und"}


def test_shared_passages(spark):
    long, short, copy = words(20, 60), words(21, 49), words(22, 300)
    parts = [words(1, 100) + long + words(2, 30), long + words(3, 200), words(4, 10) + short + words(5, 80),
             words(6, 100) + short, copy, copy, words(7, 20) + long, words(8, 60) + copy[100:155] + words(9, 40),
             words(30, 70) + words(31, 5) + words(30, 70)]
    texts = [" ".join(p) for p in parts] + ODD[:5]
    got = {(r.doc_id, r.start, r.n_words) for r in repeats.repeated_passages(docs(spark, texts)).collect()}
    assert got == {(0, 100, 60), (1, 0, 60), (4, 0, 300), (5, 0, 300), (6, 20, 60), (7, 60, 55)}


def test_one_passage_in_very_many_documents(spark):
    shared = words(40, 70)
    texts = [" ".join(words(i, 29) + [f"x{i}"] + shared + [f"y{i}"] + words(i + 5000, 29)) for i in range(700)]
    got = repeats.repeated_passages(docs(spark, texts)).collect()
    assert sorted(r.doc_id for r in got) == list(range(700))
    # Contexts hold 16 bits of each word, so among 700 a few neighbours seem to share one more word.
    assert all(r.start in (29, 30) and r.start + r.n_words in (100, 101) for r in got)
    assert sum((r.start, r.n_words) != (30, 70) for r in got) < 35


def test_passages_that_end_in_a_widespread_notice(spark):
    notice = words(50, 45)
    parts = [words(i, 60) + notice + words(i + 5000, 60) for i in range(400)]
    own = [words(60 + k, 5 + k) for k in range(20)]
    for k, lead in enumerate(own):  # Two documents each have the same words before the notice.
        for i in (k, 399 - k):
            parts[i] = words(i, 60) + lead + notice + words(i + 5000, 60)
    got = repeats.repeated_passages(docs(spark, [" ".join(p) for p in parts])).collect()
    assert {(r.doc_id, r.start, r.n_words) for r in got} == {
        (i, 60, 50 + k) for k in range(20) for i in (k, 399 - k)}


def test_main_text():
    html = """<html><head><title>t</title><style>p{}</style></head><body><div id="top-menu"><a>Home</a></div>
      <div class="notice">We use cookies on this site</div><div class="content"><h2>Title &eacute;</h2>
      <p>First   paragraph with <b>bold</b> text that goes on for quite some while.<p>Short.
      <ul><li>one<li>two</ul><p>Another long paragraph that goes on for quite some while again.</div>
      <div class="comments"><p>A reader says that this is a rather long comment on it all.</div></body></html>"""
    assert pages.main_text(html) == "\n".join([
        "Title é", "First paragraph with bold text that goes on for quite some while.", "Short.", "one", "two",
        "Another long paragraph that goes on for quite some while again."])
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""


def test_main_text_in_several_containers():
    lead, body = "A lead of some length that opens the story.", "The body goes on and on for a while. " * 20
    assert pages.main_text(f"""<body><div><a>Home</a></div><article><div class=lead><p>{lead}</p></div>
      <div class=body><p>{body}</p></div></article></body>""") == f"{lead}\n{body.strip()}"
    parts = [f"Section {i} has a paragraph of the usual length, no more than that." for i in range(10)]
    parts[6] = "One very long paragraph. " * 900
    page = "".join(f"<div><h2>Part</h2><p>{p}</p></div>" for p in parts)
    got = pages.main_text(f"<body><div><ul><li><a>Home</a><li><a>News</a></ul></div><div>{page}</div></body>")
    assert got == "\n".join(f"Part\n{p.strip()}" for p in parts)


@pytest.mark.parametrize("names", ["content with-sidebar", "post no-comments", "page-header widget", "sidebar-right"])
def test_wrappers_named_after_other_parts_keep_the_text(names):
    text = "The story is told in a paragraph of quite some length, longer than others."
    side = "<div class=sidebar><p>Something else that is also worth your time to read.</p></div>"
    talk = f"<div class=comments>{'<article><p>A reader has a long opinion on this story, too.</p></article>' * 9}</div>"
    html = f"<body><div class='{names}'><article><p>{text}</p><p>{text}</p></article>{side}</div>{talk}</body>"
    assert pages.main_text(html) == f"{text}\n{text}"
    blocks = f"<div class='page-widget'><p>{text}</p></div>" * 4
    assert pages.main_text(f"<body>{blocks}{talk}</body>") == "\n".join([text] * 4)


def test_secrets_are_told_from_long_words(spark):
    def key(i):  # Made up for the test; no real credential.
        return xxhash.xxh128_hexdigest(str(i))

    texts = [" ".join(words(i, 20) + ([f'token = "{key(i)}"'] if i % 2 else [f"see www.example{i}.com/page/{i}"]))
             for i in range(200)]
    found = secrets.described(secrets.candidates(docs(spark, texts + ODD)), [])
    model = secrets.train(secrets.labelled_by_assignment(found))
    assert {r.doc_id for r in secrets.secrets(found, model).collect()} == set(range(1, 200, 2))
    assert secrets.secrets(found, secrets.train(secrets.labelled_by_assignment(found.limit(0)))).count() == 0


def test_short_and_plain_passwords_are_found(spark):
    # Keys and passwords are made up for the test.
    kinds = [lambda i: f"token = {xxhash.xxh128_hexdigest(str(i))}", lambda i: f"note: {words(i, 1)[0]}",
             lambda i: f"the secret {words(i, 1)[0]}", lambda i: f"see www.example{i}.com/page/{i}"]
    texts = [" ".join(words(i, 20) + [kinds[i % 4](i)] + words(-i, 5)) for i in range(400)]
    texts += ["we log in with password: Winter2024! as always", "passwd: correcthorsebatterystaple is set", "use pwd=hunter2 here"]
    found = secrets.described(secrets.candidates(docs(spark, texts)), [])
    got = {r.doc_id for r in secrets.secrets(found, secrets.train(secrets.labelled_by_assignment(found))).collect()}
    assert got == {*range(0, 400, 4), 400, 401, 402}


def test_known_keys_need_no_name(spark):
    # Keys and passwords are made up for the test.
    kinds = [lambda i: f"token = {xxhash.xxh128_hexdigest(str(i))}", lambda i: f"see www.example{i}.com/page/{i}"]
    texts = [" ".join(words(i, 20) + [kinds[i % 2](i)]) for i in range(400)]
    keys = ["ghp_" + "a1B2c3D4e5" * 4, "AKIA" + "Q7W8E9R0" * 2, "MIIEow" + "x8Kd+/0aB" * 7]
    texts += [f"left in the text {k} by mistake" for k in keys]
    texts += [f"the form says {t} and so on" for t in ("password: required", "auth: none", "secret: nobody")]
    found = secrets.described(secrets.candidates(docs(spark, texts)), [])
    got = {r.doc_id for r in secrets.secrets(found, secrets.train(secrets.labelled_by_assignment(found))).collect()}
    assert got == {*range(0, 400, 2), 400, 401, 402}


def test_interruptions_go_and_parts_of_the_article_stay():
    story = "The story is told in a short paragraph."
    notice = "We and our partners use cookies for many purposes, which you can read about here at length. " * 9
    for names in ("cookie-notice", "ad-slot", "newsletter"):
        for page in (f"<article><p>{story}</p></article><div class='{names}'><p>{notice}</p></div>",
                     f"<article><p>{story}</p><div class='{names}'><p>{notice}</p></div></article>",
                     f"<div class=content><p>{story}</p></div><div class='{names}'><p>{notice}</p></div>"):
            assert pages.main_text(f"<body>{page}</body>") == story
    assert pages.main_text(f"""<body><header><h1>The paper</h1></header><article><header><h1>Title</h1></header>
        <p>{story}</p><div class=legal><p>What the law says on it.</p></div><p class=notice>An earlier version was wrong.</p>
        </article></body>""") == f"Title\n{story}\nWhat the law says on it.\nAn earlier version was wrong."


def plain_distance(item, text):
    """The fewest edits that turn ``item`` into any stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_among_repeated_signs_equal_a_plain_search():
    rng = random.Random(11)
    parts = ["_" * 30, "=" * 25, "ha " * 9, "what is", "the name of", "this thing", "q", " "]
    made = lambda n: decontaminate.normal("".join(rng.choices(parts, k=n))).decode()
    items = [(str(i), t) for i, t in enumerate({made(rng.randint(2, 5)) for _ in range(25)}) if len(t) >= 40]
    index = decontaminate.Items(items)
    for _ in range(60):
        text = made(rng.randint(0, 6)) + rng.choice(items)[1][rng.randint(0, 3):] + made(rng.randint(0, 3))
        text = decontaminate.normal(text).decode()
        found = {i for i, *_ in index.search(text)}
        assert found == {i for i, t in items if plain_distance(t, text) <= decontaminate.allowed_edits(len(t))}


def test_long_runs_are_searched_in_stretches():
    item = "fill in the blank: " + "_" * 60 + " is the capital of this country"
    index = decontaminate.Items([("1", item), ("2", "=" * 60)])
    text = "=" * 100_000 + item + " and " + "x" * 70_000 + item
    found = list(index.search(text))
    # A start may be off by the edits that are allowed.
    near = decontaminate.allowed_edits(len(item))
    starts = [start for i, start, _, _ in found if i == "1"]
    assert len(starts) == 2 and all(abs(a - b) <= near for a, b in zip(starts, (100_000, 170_005 + len(item))))
    assert any(i == "2" for i, *_ in found)


def test_null_ids_leave_others_alone(spark):
    big = (1 << 53) + 1
    text = " ".join(words(80, 90))
    table = docs(spark, [text, text, text], [None, big, big - 1])
    assert {r.doc_id for r in repeats.repeated_passages(table).collect()} == {None, big, big - 1}
    items = spark.createDataFrame([(None, text[:200]), (big, text[200:400])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(table, items).collect()} == {
        (d, i) for d in (None, big, big - 1) for i in (None, big)}


def test_insults_that_clean_texts_have_too_are_learned(spark):
    # Made up for the test as the word that marks toxic rows; one clean row in a hundred has it.
    texts = [" ".join(words(i, 30) + (["blockhead"] if i % 4 == 0 and i % 5 < 3 or i % 400 == 1 else [])) for i in range(2000)]
    marked = labels(spark, [(i, 1, int(i % 4 == 0)) for i in range(2000)])
    lexicon, boundary = toxicity.learn(docs(spark, texts).join(marked, "doc_id"))
    [row] = toxicity.score(docs(spark, ["you are a blockhead and " + " ".join(words(5000, 25))]), lexicon, boundary).collect()
    assert row.score >= 0.7
