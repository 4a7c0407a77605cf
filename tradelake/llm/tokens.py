"""Token ids of a corpus in a compact binary form.

A written corpus is a table of token streams, one row per document, in ascending id order or in
the order asked for. A stream is cut into blocks of 128 ids, each stored as a patched frame of reference:

* the block's minimum, subtracted from every id;
* a bit width that nine in ten of the remaining values fit into, at which all are packed;
* for the others an exception: the position in the block, and the bits above the width.

``block_starts`` has the byte at which each block begins, so any part of a stream can be read
alone. A block is, in little-endian order: minimum (4 bytes), width (1), number of exceptions (1),
128 packed values (16 bytes per bit of width), exception positions (1 byte each), exception values
(4 bytes each). The last block is padded with its minimum.

The table is written by Spark, which commits a task's file only once it is whole and reaches any
file system that the cluster does.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import types
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tradelake.llm.frames import STORED_ORDER, shared_folder, ship_by_value

ship_by_value(__name__)

BLOCK = 128
HEAD = 6
PACKED_PERCENTILE = 90
# Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
AS_LONG, AS_TEXT = "doc_id long", "doc_id string"
STREAMS = "doc_id long, n_tokens long, block_starts array<int>, blocks binary"

# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# Punctuation right after a letter or digit.
AFTER_WORD = re.compile(rb"[.,;:!?*$%&#](?<=[A-Za-z0-9].)")


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below ``2 ** width`` as rows of ``16 * width`` bytes."""
    columns = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    out = np.zeros((width, columns.shape[1]), np.uint64)
    for i in range(64 if width else 0):
        at, shift = divmod(i * width, 64)
        out[at] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            out[at + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).astype("<u8").view(np.uint8).reshape(len(values), 16 * width)


def unpack(packed: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    rows = len(packed)
    if not width:
        return np.zeros((rows, BLOCK), np.uint32)
    words = np.ascontiguousarray(
        np.ascontiguousarray(packed).view("<u8").reshape(-1, width).T.astype(np.uint64))
    out = np.empty((64, words.shape[1]), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        at, shift = divmod(i * width, 64)
        value = words[at] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[at + 1] << np.uint64(64 - shift)
        out[i] = value & mask
    return np.ascontiguousarray(out.T).reshape(rows, BLOCK)


def encode_streams(streams: list[np.ndarray]) -> list[tuple[list[int], bytes]]:
    """The block starts and bytes of each stream of ids (unsigned 32-bit numbers)."""
    counts = [-(-len(s) // BLOCK) for s in streams]
    table = np.zeros((sum(counts), BLOCK), np.uint32)
    row = 0
    for stream, n in zip(streams, counts):
        if n:
            flat = table[row:row + n].reshape(-1)
            flat[:len(stream)] = stream
            flat[len(stream):] = stream[(n - 1) * BLOCK:].min()
            row += n
    low = table.min(axis=1) if len(table) else np.zeros(0, np.uint32)
    table -= low[:, None]
    place = BLOCK * PACKED_PERCENTILE // 100
    usual = np.partition(table, place, axis=1)[:, place] if len(table) else low
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.int64)
    pieces: list[bytes] = [b""] * len(table)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values = table[rows]
        packed = pack(values & np.uint32((1 << int(width)) - 1), int(width))
        high = values >> np.uint32(width) if width < 32 else np.zeros_like(values)
        at_row, at = np.nonzero(high)
        extra = high[at_row, at].astype("<u4")
        edges = np.searchsorted(at_row, np.arange(len(rows) + 1))
        for i, r in enumerate(rows):
            a, b = edges[i], edges[i + 1]
            pieces[r] = b"".join((
                int(low[r]).to_bytes(4, "little"), bytes((int(width), b - a)), packed[i].tobytes(),
                at[a:b].astype(np.uint8).tobytes(), extra[a:b].tobytes()))
    out, row = [], 0
    for n in counts:
        own = pieces[row:row + n]
        sizes = np.cumsum([0] + [len(p) for p in own])
        out.append((sizes[:-1].tolist(), b"".join(own)))
        row += n
    return out


def decode_streams(lengths: list[int], starts: list, blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of each stream."""
    data = np.frombuffer(b"".join(blocks), np.uint8)
    offsets = np.cumsum([0] + [len(b) for b in blocks])[:-1]
    at = (np.concatenate([np.asarray(s, np.int64) + o for s, o in zip(starts, offsets)])
          if len(blocks) else np.zeros(0, np.int64))
    low = data[at[:, None] + np.arange(4)].astype(np.uint32) @ np.array(
        [1, 1 << 8, 1 << 16, 1 << 24], np.uint32) if len(at) else np.zeros(0, np.uint32)
    table = np.empty((len(at), BLOCK), np.uint32)
    for width in np.unique(data[at + 4]) if len(at) else ():
        rows = np.flatnonzero(data[at + 4] == width)
        begin, size = at[rows] + HEAD, 16 * int(width)
        values = unpack(data[begin[:, None] + np.arange(size)], int(width))
        patches = data[at[rows] + 5].astype(np.int64)
        row = np.repeat(np.arange(len(rows)), patches)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(patches) - patches, patches)
        position = data[begin[row] + size + nth]
        value_at = begin[row] + size + patches[row] + 4 * nth
        high = data[value_at[:, None] + np.arange(4)].astype(np.uint32) @ np.array(
            [1, 1 << 8, 1 << 16, 1 << 24], np.uint32) if len(row) else np.zeros(0, np.uint32)
        values[row, position] |= high << np.uint32(width) if width < 32 else np.uint32(0)
        table[rows] = values
    table += low[:, None]
    out, row = [], 0
    for length in lengths:
        n = -(-int(length) // BLOCK)
        out.append(table[row:row + n].reshape(-1)[:int(length)])
        row += n
    return out


def word_encoder(load: Callable, name: str) -> Callable[[list[bytes]], list[np.ndarray]]:
    """Encodes texts word by word, for a byte-level tokenizer that lowers letters and drops white
    space.

    Such a tokenizer never joins characters across white space, nor a letter or digit with the punctuation
    after it, so the ids of a text are those of its pieces in turn. A worker process remembers
    the ids of the pieces it has met, also from one task to the next. When its memory is full, it forgets
    those not met since the memory was last half full. Pieces of plain letters need no normalising or
    splitting and go to the tokenizer's model at once.
    """
    memory = sys.modules.setdefault("_tokenizer_memory", types.ModuleType("_tokenizer_memory"))
    if getattr(memory, "name", None) != name:
        memory.name, memory.tokenizer, memory.known, memory.older = name, load(), {}, {}
    tokenizer = memory.tokenizer
    split = tokenizer.model.tokenize

    def learn(new: set[bytes]) -> None:
        known, older = memory.known, memory.older
        other = []
        for piece in new:
            if piece in older:
                known[piece] = older[piece]
            elif piece.isalpha():  # Of bytes: ASCII letters only.
                known[piece] = array("I", [t.id for t in split(piece.lower().decode())]).tobytes()
            else:
                other.append(piece)
        for piece, found in zip(other, tokenizer.encode_batch_fast(
                [p.decode() for p in other], add_special_tokens=False)):
            known[piece] = array("I", found.ids).tobytes()

    def pieces(text: bytes) -> list[bytes]:
        # Special tokens are told by their case, so texts that may hold some keep theirs.
        return AFTER_WORD.sub(rb" \g<0>", text if b"<|" in text else text.lower()).split()

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        if len(memory.known) > REMEMBERED_WORDS // 2:
            memory.known, memory.older = {}, memory.known
        cut = [pieces(t) for t in texts]
        learn(set().union(*cut).difference(memory.known))
        ids_of = memory.known.__getitem__
        return [np.frombuffer(b"".join(map(ids_of, c)), np.uint32) for c in cut]

    return encode


def encode_corpus(docs: DataFrame, tokenizer_file: str, end_id: int = 1, key: str = "doc_id",
                  text: str = "text", order: tuple[str, ...] = ()) -> DataFrame:
    """The token streams of ``docs``, sorted by the columns or expressions ``order``, partition after partition.

    Without ``order`` they are in ascending id order, where a null id sorts first. Every text is
    encoded whole and ends with ``end_id``; null and empty texts have that id only. Repeated rows are
    written each. Other columns are ignored.
    """
    def load():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        return Tokenizer.from_file(tokenizer_file)

    def streams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(load, tokenizer_file)
        end = np.array([end_id], "<u4")
        for batch in batches:
            # A few megabytes at a time: the decoded ids of a batch take several times its text.
            sizes = batch["text"].str.len().fillna(0).cumsum() // 4_000_000
            for _, part in batch.groupby(sizes, sort=False):
                ids = [np.concatenate((i, end)) for i in encode(
                    [(t or "").encode() for t in part["text"]])]
                packed = encode_streams(ids)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_tokens": [len(i) for i in ids],
                                    "block_starts": [p[0] for p in packed],
                                    "blocks": [p[1] for p in packed]})

    places = [f"_order_{i}" for i in range(len(order))]
    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                          *[F.expr(c).alias(p) for c, p in zip(order, places)])
    # Texts decide between rows that share an id, so that each run writes the same corpus.
    ordered = (ordered.repartitionByRange(*(places or ["doc_id"]))
               .sortWithinPartitions(*places, "doc_id", "text").select(F.col("doc_id").cast("string"), "text"))
    return ordered.mapInPandas(streams, AS_TEXT + STREAMS.removeprefix(AS_LONG)).withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def write_corpus(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, **columns) -> None:
    """Write the token streams as a table in ``path``; packed bytes are not compressed again."""
    (encode_corpus(docs, tokenizer_file, end_id, **columns)
     .write.option("compression", "none").parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of a written corpus."""
    def ids(batches):
        for b in batches:
            found = decode_streams(b["n_tokens"].tolist(), b["block_starts"].tolist(), b["blocks"].tolist())
            yield pd.DataFrame({"doc_id": b["doc_id"], "ids": found})

    return spark.read.parquet(path).withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        ids, "doc_id string, ids array<long>").withColumn("doc_id", F.col("doc_id").cast("long"))


def corpus_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a written corpus: ``doc_id``, ``start`` (the ids of all documents written before
    it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit numbers.

    Ids are decoded from the packed blocks. Starts are summed in two steps, within the files and
    over them, so no task reads the lengths of all documents.
    """
    def checked(batches):
        for b in batches:
            found = decode_streams(b["n_tokens"].tolist(), b["block_starts"].tolist(), b["blocks"].tolist())
            yield pd.DataFrame({"file": b["file"], "row": b["row"], "doc_id": b["doc_id"],
                                "n_tokens": [len(i) for i in found],
                                "ids_crc32": [zlib.crc32(i.astype("<u4").tobytes()) for i in found]})

    number = F.expr(STORED_ORDER[0]).alias("file")
    rows = (spark.read.parquet(path).withColumn("doc_id", F.col("doc_id").cast("string"))
            .select("*", number, F.expr(STORED_ORDER[1]).alias("row"))
            .mapInPandas(checked, "file long, row long, doc_id string, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.col("doc_id").cast("long")))
    files = (spark.read.parquet(path).select("n_tokens", number)
             .groupBy("file").agg(F.sum("n_tokens").alias("total"))
             .withColumn("before", F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(
                 Window.unboundedPreceding, -1)), F.lit(0))))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files, "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int = 1, **columns) -> DataFrame:
    """Write ``docs`` as a new token corpus in the shared folder and return its index."""
    spark = docs.sparkSession
    path = posixpath.join(shared_folder(spark), f"tokens-{uuid.uuid4().hex}")
    write_corpus(docs, path, tokenizer_file, end_id, **columns)
    return corpus_index(spark, path).withColumn("path", F.lit(path))
