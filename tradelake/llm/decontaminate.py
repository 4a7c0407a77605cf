"""Finding passages of benchmark items in documents by shared character q-grams.

An item of ``m`` characters that occurs in a document with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its q-grams with it (the q-gram lemma), on diagonals (place in the document
less place in the item) at most ``k`` apart. For each document the shared q-grams are counted in
bands of diagonals that overlap by half, so that every such stretch lies whole in one band. Only
bands that reach the bound are aligned, along the band's diagonals.

Text is compared in lower case with white space runs as one space, in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import rows_with, ship_by_value

ship_by_value(__name__)

Q = 12
EDIT_RATE = 0.05
TABLE_BITS = 22
STRETCH = 1 << 16  # Bytes of a text that are searched at a time, if no item is long.
LONGEST = 1 << 24  # Above the bytes of any item; keeps diagonals positive.
# Items are held by every task. A larger collection is searched in several passes.
ITEM_BYTES_PER_PASS = 16_000_000
# Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
MATCHES = "doc_id string, item_id string, start long, length long, edits long"


def normal(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").split())


def grams(data: bytes) -> np.ndarray:
    """A 64-bit number for each run of ``Q`` bytes."""
    n = len(data) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    return (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (
        eight[Q - 8:] * np.uint64(0xC2B2AE3D27D4EB4F))


def slot(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def allowed_edits(length: int) -> int:
    """The edit budget: a twentieth of the item, as far as the lemma still gives a bound."""
    return max(0, min(int(length * EDIT_RATE), (length - Q) // Q))


def banded_distance(item: np.ndarray, part: np.ndarray, budget: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a stretch of ``part`` and the place after it.

    ``part`` begins ``budget`` bytes (and half a band) before the expected place; the stretch may
    begin and end anywhere in it. Rows are whole diagonals' cells, so work is length times band.
    """
    n = len(part)
    if n < len(item) - budget:
        return budget + 1, 0  # Too short for the item at the end of a text.
    row = np.zeros(n + 1, np.int32)
    steps = np.arange(n + 1, dtype=np.int32)
    width = n - len(item)
    for i, c in enumerate(item, 1):
        lo, hi = max(1, i - budget), min(n, i + width + budget)
        new = np.full(n + 1, budget + 1, np.int32)
        new[lo:hi + 1] = np.minimum(row[lo - 1:hi] + (part[lo - 1:hi] != c), row[lo:hi + 1] + 1)
        if lo == 1:
            new[0] = i
        # Insertions run along the row: the least of earlier cells plus the steps since.
        span = slice(lo - 1, hi + 1)
        new[span] = np.minimum.accumulate(new[span] - steps[span]) + steps[span]
        row = new
    end = int(row.argmin())
    return int(row[end]), end


class Items:
    """The items' q-grams, sorted for lookup."""

    def __init__(self, items: list[tuple[str | None, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [normal(t) for _, t in items]
        found = [grams(t) for t in self.texts]
        keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(items)), [len(g) for g in found])
        place = np.concatenate([np.arange(len(g)) for g in found]) if found else keys.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.table = np.zeros(1 << TABLE_BITS, np.bool_)
        self.table[slot(keys)] = True
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.array([allowed_edits(n) for n in lengths], np.int64)
        self.bound = lengths - Q + 1 - self.budget * Q

        self.longest = int(lengths.max(initial=0))

    def search(self, text: str | None) -> Iterator[tuple[str | None, int, int, int]]:
        """``item_id``, start, length and edits of the items' occurrences in a text.

        A long text is searched in stretches, so that one sign or word repeated all along it takes no more memory.
        They overlap by more than an occurrence; one that ends in the overlap is left to the next stretch.
        """
        data = normal(text)
        overlap = 3 * self.longest
        size = max(STRETCH, 2 * overlap)
        found: dict[tuple[int, int], int] = {}  # By item and cell of ``budget + 1`` bytes.
        for begin in range(0, max(1, len(data) - overlap), size - overlap):
            is_last = begin + size >= len(data)
            for i, stop, edits in self.occurrences(data[begin:begin + size]):
                stop += begin
                budget = int(self.budget[i])
                cell = stop // (budget + 1)
                near = (found.get((i, c), -size) for c in (cell - 1, cell, cell + 1))
                if (is_last or stop <= begin + size - self.longest) and all(abs(stop - s) > budget for s in near):
                    found[i, cell] = stop
                    yield self.ids[i], max(0, stop - len(self.texts[i])), len(self.texts[i]), edits

    def occurrences(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Number, end and edits of the items in normalised text; near ends may come several times."""
        hashes = grams(data)
        at = np.flatnonzero(self.table[slot(hashes)])
        if not len(at):
            return
        low = np.searchsorted(self.keys, hashes[at], "left")
        count = np.searchsorted(self.keys, hashes[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.item[entry]
        # Two rows of bands, shifted by half a band: any ``budget + 1`` neighbouring diagonals lie
        # whole in a band of one of them.
        half = self.budget[item] + 1
        diagonal = np.repeat(at, count) - self.place[entry] + LONGEST
        span = 2 * (len(data) + LONGEST)
        posted = np.concatenate([item * span + 2 * ((diagonal + shift * half) // (2 * half)) + shift
                                 for shift in (0, 1)])
        bands, shared = np.unique(posted, return_counts=True)
        codes = np.frombuffer(data, np.uint8)
        for band in bands[shared >= self.bound[bands // span]]:
            i, place = divmod(int(band), span)
            own, budget = self.texts[i], int(self.budget[i])
            first = (place // 2 * 2 - place % 2) * (budget + 1) - LONGEST
            begin = max(0, first - budget)
            end = min(len(data), first + 2 * (budget + 1) + len(own) + budget)
            exact = data.find(own, begin, end)
            edits, stop = ((0, exact + len(own) - begin) if exact >= 0 else banded_distance(
                np.frombuffer(own, np.uint8), codes[begin:end], budget))
            if edits <= budget:
                yield i, begin + stop, edits


def passes(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items in lists of a bounded size."""
    held, size = [], 0
    for row in items.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        if row[1] and len(normal(row[1])) >= Q:
            held.append((row[0], row[1]))
            size += 4 * len(row[1])
            if size > ITEM_BYTES_PER_PASS:
                yield held
                held, size = [], 0
    if held:
        yield held


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per occurrence of an item in a document: ``doc_id``, ``item_id``, ``start`` and
    ``length`` in the normalised text's bytes, and ``edits``.

    Null and empty texts have none, nor have items shorter than a q-gram. Repeated documents or
    items are reported each. No items give no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text"))
    found = None
    for held in passes(items, item_key, item_text):
        index = spark.sparkContext.broadcast(Items(held))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(d, *m) for d, t in zip(batch["doc_id"], batch["text"])
                        for m in index.value.search(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "length", "edits"])

        part = texts.mapInPandas(search, MATCHES)
        found = part if found is None else found.unionByName(part)
    found = spark.createDataFrame([], MATCHES) if found is None else found
    return found.withColumns({name: F.col(name).cast("long") for name in ("doc_id", "item_id")})


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item occurs."""
    hit = contaminated(docs, items).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs.doc_id.eqNullSafe(F.col("_hit")), "left_anti")
