"""Long passages that occur in more than one document, by a sparse suffix array.

Of the suffixes of a text (everything from one word on) only those at minimisers are kept: the
words whose following ``GRAM`` words have the smallest hash in a window. A passage of ``GRAM +
window - 1`` words or more holds the same minimisers wherever it occurs, so its copies keep the same
suffixes. The suffixes of all documents are sorted by their words' hashes and each is compared with
its neighbours from other documents. A match is then extended left and right, word by word, over
less than a window; beyond that the passage has another minimiser, whose match joins this one.

Where more than two suffixes begin alike, the neighbour is not always the one with the longest match:
the order looks at the words after the gram first. Such suffixes are compared once more by every
stretch of the passage's least length around the gram, so no shared stretch is missed.

Sorting deals suffixes out by ranges, so a passage in very many documents is spread over many
tasks. Each task compares the suffixes in its range; those at the edges are compared once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tradelake.llm.frames import settled, ship_by_value

ship_by_value(__name__)

# Multiplies a word's hash by its place in a gram; odd, so that powers can be undone.
BASE = 0x9E3779B97F4A7C15
# Stands for a null id: pandas would turn a column with nulls into floating-point numbers.
NO_ID = -(1 << 63)
SUFFIXES = "gram long, after binary, before binary, doc_id long, place int"
MATCHES = f"{SUFFIXES}, begins int, ends int, other_id long, edge boolean, unsure boolean"


def powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(
        max(0, n - 1), base % (1 << 64), np.uint64))))[:n]


def suffixes(text: str | None, gram: int, window: int) -> Iterator[tuple[int, bytes, bytes, int]]:
    """The hash of the first ``gram`` words, the words after and (nearest first) before them, two
    bytes each, and the place of every kept suffix."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    n = len(words) - gram + 1
    if n < window:
        return
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    # Sums of hash * BASE**place; a difference of two sums is a gram, brought to a common power.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(words), BASE))))
    grams = (sums[gram:] - sums[:-gram]) * powers(n, pow(BASE, -1, 1 << 64))
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    least = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    short = hashes.astype("<u2")
    back = short[::-1]
    for at in places.tolist():
        yield (int(grams[at].view(np.int64)), short[at + gram:at + gram + window - 1].tobytes(),
               back[len(words) - at:len(words) - at + window - 1].tobytes(), at)


def common(a: bytes, b: bytes) -> int:
    """Words that two contexts share from their beginning on."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // 2
    x, y = np.frombuffer(a, "<u2", n // 2), np.frombuffer(b, "<u2", n // 2)
    return int((x != y).argmax())


def compare(rows: pd.DataFrame, gram: int, reach: int) -> pd.DataFrame:
    """Sorted suffixes with the match they have with the nearest ones of other documents, or with any
    others that share ``gram + reach`` words."""
    keys, docs = rows["gram"].to_numpy(), rows["doc_id"].to_numpy()
    n = len(rows)
    first = np.ones(n, bool)
    first[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    starts = np.flatnonzero(first)
    block = np.cumsum(first) - 1
    before = starts[block] - 1
    after = np.append(starts[1:], n)[block]
    begins, ends, other = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
    right, left, place = rows["after"].to_numpy(), rows["before"].to_numpy(), rows["place"].to_numpy()
    for near, there in ((before, before >= 0), (after, after < n)):
        for i in np.flatnonzero(there & (keys[np.clip(near, 0, n - 1)] == keys)):
            j = near[i]
            low, high = place[i] - common(left[i], left[j]), place[i] + gram + common(right[i], right[j])
            if high - low > ends[i] - begins[i]:
                begins[i], ends[i], other[i] = low, high, docs[j]
    # A gram's first or last rows may lie outside these, so its longer matches are sought later.
    known = ends >= 0
    run = np.cumsum(np.append(True, keys[1:] != keys[:-1])) - 1
    # A match that already covers all the words around the gram can't grow.
    open_end = np.zeros(n, bool)
    for i in np.flatnonzero(known) if reach else ():
        open_end[i] = begins[i] > place[i] - len(left[i]) // 2 or ends[i] < place[i] + gram + len(right[i]) // 2
    unsure = open_end & ((run == 0) | (run == run[-1]))
    open_end &= ~unsure
    more = (np.bincount(run) > 2) & (np.bincount(run, open_end) > 0)
    at = np.flatnonzero(more[run] & known & ~unsure)
    if len(at):
        found, row, before = stretches(keys[at], left[at], right[at], reach)
        row = at[row]
        order = np.lexsort((docs[row], found))
        found, row, before = found[order], row[order], before[order]
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(found))))
        low, high = docs[row[starts]][group], docs[row[np.append(starts[1:], len(found)) - 1]][group]
        shared = low != high
        row, before, low, high = row[shared], before[shared], low[shared], high[shared]
        short = np.unique(row[(ends - begins)[row] < gram + reach])
        begins[short], ends[short] = place[short] + gram, place[short]
        np.minimum.at(begins, row, place[row] - before)
        np.maximum.at(ends, row, place[row] - before + gram + reach)
        other[row] = np.where(low == docs[row], high, low)
    return rows.assign(begins=begins, ends=ends, other_id=other, unsure=unsure)


def stretches(keys: np.ndarray, left, right, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of every stretch that holds a suffix's gram and ``reach`` words around it, with the
    suffix's row and the number of the words that are before the gram."""
    n = len(keys)
    around = np.frombuffer(b"".join(
        b.ljust(2 * reach, b"\0") + a.ljust(2 * reach, b"\0") for b, a in zip(left, right)), "<u2")
    around = around.reshape(n, 2 * reach).astype(np.uint64)
    around[:, :reach] = around[:, :reach][:, ::-1].copy()  # In the order of the text.
    around = (around + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    around ^= around >> np.uint64(29)
    sums = np.zeros((n, 2 * reach + 1), np.uint64)
    np.cumsum(around * powers(2 * reach, BASE), axis=1, out=sums[:, 1:])
    before = np.arange(reach, -1, -1)
    hashes = sums[:, reach:] - sums[:, :reach + 1]
    hashes = (hashes ^ keys.view(np.uint64)[:, None]) + before.astype(np.uint64)
    hashes *= np.uint64(BASE)
    hashes ^= hashes >> np.uint64(31)
    known_before, known_after = (np.array([len(x) // 2 for x in side])[:, None] for side in (left, right))
    row, k = np.nonzero((before <= known_before) & (reach - before <= known_after))
    return hashes[row, k].view(np.int64), row, before[k]


def compare_sorted(gram: int, reach: int, whole: bool = True):
    """Compares a range of suffixes as it streams by. Where the rows are not the ``whole`` of their grams,
    every match is unsure. The last document's suffixes of a batch wait
    for the next batch; suffixes at the edges of the range are returned too."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        fresh = 0  # Rows of ``held`` before this one were returned already.
        begun = False

        def out(done: pd.DataFrame, edge: bool) -> pd.DataFrame:
            keep = done if edge else done[done["ends"] >= 0]
            keep = keep.assign(edge=edge)
            if not whole:
                keep = keep.assign(unsure=keep["ends"] >= 0)
            if not edge:
                keep = keep.assign(after=keep["after"].where(keep["unsure"], b""),
                                   before=keep["before"].where(keep["unsure"], b""))
            return keep

        for batch in batches:
            if not len(batch):
                continue
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            same = ((held["gram"] == held["gram"].iloc[-1]) & (held["doc_id"] == held["doc_id"].iloc[-1])).to_numpy()
            tail = len(held) - int(np.argmin(same[::-1])) if not same.all() else 0
            if not tail:
                continue
            done = compare(held, gram, reach)
            if not begun:
                yield out(done.iloc[:1], True)
                begun = True
            yield out(done.iloc[fresh:tail], False)
            held, fresh = held.iloc[tail - 1:].reset_index(drop=True), 1
        if held is not None:
            done = compare(held, gram, reach)
            if not begun:
                yield out(done.iloc[:1], True)
            yield out(done.iloc[fresh:], False)
            yield out(done.iloc[-1:], True)

    return work


def matches(kept: DataFrame, gram: int, reach: int) -> DataFrame:
    """The suffixes that another document has too, with the match."""
    order = ["gram", "after", "before", "doc_id", "place"]
    found = settled(kept.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInPandas(compare_sorted(gram, reach), MATCHES))
    # At most two suffixes for each range, so one task can compare them.
    edges = (found.where("edge").select(*order).coalesce(1).sortWithinPartitions(*order)
             .mapInPandas(compare_sorted(gram, reach, whole=False), MATCHES))
    return found.where("not edge").unionByName(edges.where("not edge"))


def repeated_passages(docs: DataFrame, least_words: int = 50, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages of ``least_words`` words or more that another document has too.

    One row per passage: ``doc_id``, ``start`` and ``n_words``, counted in words, and ``other_id``,
    one of the documents that share it. Words are compared as they are; white space doesn't count.
    Null and short texts have none. Rows that share an id are one document. Other columns are
    ignored. The words at either end of a match are compared by 16 bits of their hash. Where very many
    documents share a passage, some of them therefore report one word too many at an end.
    """
    gram = least_words // 2 + 1
    window = least_words - gram + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(g, a, b, d, at) for d, t in zip(batch["doc_id"], batch["text"])
                    for g, a, b, at in suffixes(t, gram, window)]
            yield pd.DataFrame(rows, columns=["gram", "after", "before", "doc_id", "place"])

    def cut_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                rows = batch.iloc[at:at + 2_000]
                keys, row, before = stretches(rows["gram"].to_numpy(), rows["before"], rows["after"], window - 1)
                yield pd.DataFrame({"gram": keys, "after": b"", "before": b"", "doc_id": rows["doc_id"].to_numpy()[row],
                                    "place": rows["place"].to_numpy()[row] - before})

    kept = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    kept = kept.mapInPandas(cut, SUFFIXES)
    found = matches(kept, gram, window - 1)
    again = found.where("unsure").select("gram", "after", "before", "doc_id", "place").mapInPandas(cut_again, SUFFIXES)
    spans = (found.unionByName(matches(again, least_words, 0))
             .where(F.col("ends") - F.col("begins") >= least_words)
             .select("doc_id", "begins", "ends", "other_id"))
    along = Window.partitionBy("doc_id").orderBy("begins", "ends")
    joined = (spans.withColumn("reach", F.max("ends").over(along.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("part", F.sum(F.when(F.col("begins") < F.col("reach"), 0).otherwise(1)).over(
                  along.rowsBetween(Window.unboundedPreceding, 0))))
    return (joined.groupBy("doc_id", "part").agg(
                F.min("begins").cast("long").alias("start"), F.max("ends").cast("long").alias("end"),
                F.min("other_id").alias("other_id"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "start",
                    (F.col("end") - F.col("start")).alias("n_words"),
                    F.nullif("other_id", F.lit(NO_ID)).alias("other_id")))
