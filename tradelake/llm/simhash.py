"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set when more than half of its word shingles have that bit
set in their hash. Documents link when their fingerprints differ in few bits.

Links are found with an inverted index on the fingerprint's eight bytes, each in its position.
Fingerprints at most ``d`` bits apart share at least ``8 - d`` positional bytes, so pairs that
share fewer are no candidates. Lists of one byte would hold a 256th of all documents each, and
tallying every pair in them would grow with the square of the corpus. The index therefore posts
each fingerprint under every choice of ``8 - d`` positions: two fingerprints meet in a list
exactly when their tally of shared bytes reaches the guaranteed minimum. In a list only the other
``d`` bytes vary, which bounds its length whatever the size of the corpus, and its members are
verified by their differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tradelake.llm.components import connected
from tradelake.llm.frames import rows_with, settled, ship_by_value

ship_by_value(__name__)

SEED = 42
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; a text without words has 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([words])
        total = 1
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        total = len(words) - shingle_words + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.dtype("<u8"), total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = hashes[at:at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a long, for every row."""
    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(key).alias("doc_id"), hashed(F.col(text)).alias("bits"))


def position_masks(max_distance: int) -> list[int]:
    """Masks, as signed longs, that keep every choice of ``8 - max_distance`` bytes."""
    masks = []
    for positions in combinations(range(8), 8 - max_distance):
        mask = sum(0xFF << (8 * p) for p in positions)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def linked_in_list(members: np.ndarray, max_distance: int) -> np.ndarray:
    """For each member, the smallest one it reaches by steps of at most ``max_distance`` bits."""
    members = members.astype("<i8").view("<u8")
    order = np.argsort(members)
    values = members[order]
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    bits = [b for b in range(64) if varying >> b & 1]
    hops = []
    if len(values) <= 64:
        for i in range(len(values) - 1):
            near = np.bitwise_count(values[i + 1:] ^ values[i]) <= max_distance
            other = np.flatnonzero(near) + i + 1
            hops.append((np.full(len(other), i), other))
    else:
        for size in range(1, max_distance + 1):
            for flips in combinations(bits, size):
                other = values ^ np.uint64(sum(1 << b for b in flips))
                at = np.minimum(np.searchsorted(values, other), len(values) - 1)
                found = np.flatnonzero(values[at] == other)
                hops.append((found, at[found]))
    label = np.arange(len(values))
    left, right = (np.concatenate(x).astype(np.int64) for x in zip(*hops))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    out = np.empty_like(values)
    out[order] = values[label]
    return out.view("<i8")


def fingerprint_links(distinct_bits: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a`` - ``b`` that connect all fingerprints at most ``max_distance`` bits apart."""
    @pandas_udf("array<long>")
    def nearest(lists: pd.Series) -> pd.Series:
        return pd.Series([linked_in_list(np.asarray(m), max_distance) for m in lists])

    masks = F.array(*[F.lit(m) for m in position_masks(max_distance)])
    posted = distinct_bits.select("bits", F.posexplode(masks).alias("list", "mask"))
    lists = (posted.groupBy("list", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"))
             .agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1))
    return (lists.select("members", nearest("members").alias("low"))
            .select(F.explode(F.arrays_zip("members", "low")).alias("x"))
            .select(F.col("x.members").alias("a"), F.col("x.low").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest id that the
    document reaches over links of at most ``max_distance`` (0 to 3) differing bits.

    Null and blank texts have fingerprint 0 and link like any other. Repeated rows share their
    component. A row without an id joins its component but never names it; a component of such
    rows only has a null ``component_id``. Other columns are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    hashed = settled(fingerprints(docs, shingle_words, key, text))
    groups = settled(hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    if max_distance:
        roots = connected(fingerprint_links(groups.select("bits"), max_distance))
        rooted = (groups.join(roots, groups.bits == roots.node, "left")
                  .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
        lowest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
        groups = rooted.join(lowest, "component").select("bits", "component_id")
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return (hashed.select("doc_id", hexed).join(groups.select(hexed, "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without their near duplicates: of each component the smallest id stays."""
    found = near_duplicates(docs, shingle_words, max_distance)
    return rows_with(docs, found.where(F.col("component_id").eqNullSafe(F.col("doc_id"))))
