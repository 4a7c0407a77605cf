"""Aligning the tokens that two tokenizers cut the same text into.

Which token covers which bytes is a sparse matrix of tokens by bytes, kept in compressed rows. The
product of one tokenizer's matrix with the other's transpose links the tokens that overlap, with the
bytes that they share. Where linked tokens end at the same byte, both tokenizers cut the text, and
these cuts divide it into groups. The product of the matrices of tokens by groups links all tokens of
a group.

Both tokenizers cut before a space that follows another character, so a text is aligned piece by
piece, and each distinct piece once. Ids linked at a common end are the same bytes there: the shorter
token is the end of the longer one. The distinct pairs are therefore no more than the letters of both
vocabularies, however large the corpus, and their counts fit on every worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tradelake.llm.frames import settled, ship_by_value

ship_by_value(__name__)

CUT = re.compile(r"(?<=\S) ")
SPACE = "▁"  # Stands for a space in pieces.
# How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES, REMEMBERED_BYTES = 300_000, 100_000_000
BATCH_CHARS = 4_000_000

LINKED = ("doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")
TOKENS = ("doc_id long, a_ids array<int>, b_ids array<int>, overlaps array<struct<a:int,b:int,n_bytes:int>>, "
          "grouped array<struct<a:int,b:int>>")


@dataclass
class Rows:
    """A sparse matrix of ones in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=self.width)
        return Rows(np.concatenate(([0], np.cumsum(sizes))), self.row_numbers()[order], len(self.starts) - 1)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def covered(ends: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens that follow each other up to ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate(([0], ends)), np.arange(size), size)


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``left`` times ``right``, by Gustavson's method: a row of the product adds up the
    rows of ``right`` that the row of ``left`` names. Returns rows, columns and values."""
    sizes = np.diff(right.starts)[left.columns]
    first = right.starts[left.columns]
    entry = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    keys, values = np.unique(np.repeat(left.row_numbers(), sizes) * max(1, right.width) + right.columns[entry],
                             return_counts=True)
    return keys // max(1, right.width), keys % max(1, right.width), values


def links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens that overlap, with the number of bytes they share."""
    return product(covered(a_ends), covered(b_ends).transposed())


def groups(a_ends: np.ndarray, b_ends: np.ndarray, cuts: np.ndarray) -> tuple[Rows, Rows]:
    """Tokens by groups, for each tokenizer; a group reaches up to a cut."""
    return tuple(Rows(np.arange(len(ends) + 1), np.searchsorted(cuts, ends), len(cuts)) for ends in (a_ends, b_ends))


class Tokenizers:
    """A byte-level tokenizer ``a`` and a piece tokenizer ``b``, each with the bytes of its ids.

    The ids of a byte-level tokenizer follow the order in which it merges bytes, so its vocabulary is all
    that an encoder needs. Names of special tokens in a text are plain text.
    """

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        letters = byte_letters()
        a = Tokenizer.from_file(a_file)
        self.a_bytes = [b""] * a.get_vocab_size()
        for token, i in a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[i] = bytes(map(letters.__getitem__, token))
        for i in a.get_added_tokens_decoder():
            self.a_bytes[i] = b""
        self.a = Encoding("a", pat_str=WORDS, special_tokens={},
                          mergeable_ranks={token: i for i, token in enumerate(self.a_bytes) if token})
        self.b = SentencePieceProcessor(model_file=b_file)
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(self.b.id_to_piece(list(range(self.b.vocab_size()))))]
        self.b_space = [self.b.piece_to_id(SPACE)]

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each piece with a space before it. Tokenizer ``b`` adds that space, but to nothing."""
        return ([self.a.encode_ordinary(f" {p}") for p in pieces],
                [ids or self.b_space for ids in self.b.encode(pieces, num_threads=1)])


def byte_letters() -> dict[str, int]:
    """The letters that byte-level tokenizers write bytes as: printable ones stand for themselves, the
    others for the characters from 256 on, in turn."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Pieces:
    """What is known of each distinct piece of text: the number of tokens, groups and links, the linked pairs
    of ids, and the groups written out. Forgets all when it holds too much.

    A pair is one number: the first id times the second vocabulary's size, plus the second id.
    """

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in own]) for own in (
            tokenizers.a_bytes, tokenizers.b_bytes))
        self.pair_type = "<u4" if len(self.a_sizes) * len(self.b_sizes) < 1 << 32 else "<u8"
        # Ids as written: inside a group, at its end, and at a piece's end.
        self.signs = [b"%d%s" % (i, end) for i in range(len(self.a_sizes)) for end in (b",", b"|")]
        self.b_signs = len(self.signs)
        self.signs += [b"%d%s" % (i, end) for i in range(len(self.b_sizes)) for end in (b",", b";", b"\n")]
        self.forget()

    def forget(self) -> None:
        self.at: dict[str, int] = {}
        self.totals = np.zeros((0, 4), np.int64)
        self.fits = np.zeros(0, bool)
        self.pairs = np.zeros(0, self.pair_type)
        self.first_pair = np.zeros(0, np.int64)
        self.written: list[bytes] = []
        self.held = 0

    def places(self, texts: list[str]) -> list[np.ndarray]:
        """Where each text's pieces are in ``totals``, ``fits`` and ``written``."""
        if len(self.at) > REMEMBERED_PIECES or self.held > REMEMBERED_BYTES:
            self.forget()
        cut = [CUT.split(t) for t in texts]
        new = list(set().union(*cut).difference(self.at))
        if new:
            self.learn(new)
        find = self.at.__getitem__
        return [np.fromiter(map(find, c), np.int64, len(c)) for c in cut]

    def learn(self, new: list[str]) -> None:
        """Aligns new pieces, laid end to end. Pieces that a tokenizer changes don't fit and have no tokens."""
        t, before = self.tokenizers, len(self.at)
        a, b = t.encode(new)
        a_of, b_of = t.a_bytes.__getitem__, t.b_bytes.__getitem__
        fits = np.array([b"".join(map(a_of, x)) == b"".join(map(b_of, y)) == f" {piece}".encode()
                         for piece, x, y in zip(new, a, b)])
        self.at.update(zip(new, range(before, before + len(new))))
        (n_a, a), (n_b, b) = (
            (np.array([len(x) if ok else 0 for x, ok in zip(ids, fits)]),
             np.fromiter((i for x, ok in zip(ids, fits) if ok for i in x), np.int64)) for ids in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        left, right, _ = links(a_ends, b_ends)
        together = a_ends[left] == b_ends[right]
        left, right = left[together], right[together]
        pairs = (a[left] * len(self.b_sizes) + b[right]).astype(self.pair_type)
        cuts = np.unique(a_ends[left])
        piece_of_a = np.repeat(np.arange(len(new)), n_a)
        n_groups, n_links = (np.bincount(piece_of_a[tokens], minlength=len(new))
                             for tokens in (np.searchsorted(a_ends, cuts), left))
        written = iter(self.write(a, b, *groups(a_ends, b_ends, cuts), np.cumsum(n_b)[fits] - 1))
        self.written += [next(written) if ok else b"" for ok in fits]
        self.first_pair = np.concatenate((self.first_pair, len(self.pairs) + np.cumsum(n_links) - n_links))
        self.totals = np.concatenate((self.totals, np.stack((n_a, n_b, n_groups, n_links), axis=1)))
        self.fits, self.pairs = np.concatenate((self.fits, fits)), np.concatenate((self.pairs, pairs))
        self.held += pairs.nbytes + sum(map(len, self.written[before:]))

    def write(self, a: np.ndarray, b: np.ndarray, of_a: Rows, of_b: Rows, last: np.ndarray) -> list[bytes]:
        """Each piece's groups written out; ``last`` are the last ``b`` tokens of the pieces."""
        a_until, b_until = (np.cumsum(np.bincount(m.columns, minlength=m.width)) for m in (of_a, of_b))
        signs = np.zeros(len(a) + len(b), np.int64)
        ends = np.zeros(len(a), np.int64)
        ends[a_until - 1] = 1
        signs[np.arange(len(a)) + np.concatenate(([0], b_until))[of_a.columns]] = 2 * a + ends
        ends = np.zeros(len(b), np.int64)
        ends[b_until - 1] = 1
        ends[last] = 2
        signs[np.arange(len(b)) + a_until[of_b.columns]] = self.b_signs + 3 * b + ends
        return b"".join(map(self.signs.__getitem__, signs.tolist())).split(b"\n")[:-1]

    def row(self, places: np.ndarray) -> tuple:
        """A text's numbers of tokens, groups and links, its groups' checksum and its links."""
        n = self.totals[places, 3]
        at = np.repeat(self.first_pair[places] - np.cumsum(n) + n, n) + np.arange(n.sum())
        written = b";".join([self.written[i] for i in places.tolist()])
        return (*self.totals[places].sum(axis=0).tolist(), hashlib.sha256(written).hexdigest(), self.pairs[at].tobytes())


def parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of a few megabytes of text."""
    sizes = batch["text"].str.len().fillna(0).cumsum() // BATCH_CHARS
    for _, part in batch.groupby(sizes, sort=False):
        yield part


def linked(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Each document's tokens, groups and links counted, with the pairs of ids that are linked."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(Tokenizers(a_file, b_file))
        for batch in batches:
            for part in parts(batch):
                texts = [t or "" for t in part["text"]]
                yield pd.DataFrame([
                    (doc, *(pieces.row(at) if text and pieces.fits[at].all() else (0, 0, 0, 0, "", b"")))
                    for doc, text, at in zip(part["doc_id"], texts, pieces.places(texts))],
                    columns=[c.split()[0] for c in LINKED.split(", ")])

    return docs.mapInPandas(link, LINKED)


def pairs_in(links: bytes, n: int) -> np.ndarray:
    return np.frombuffer(links, f"<u{len(links) // n}" if n else "<u4")


def pair_counts(found: DataFrame) -> DataFrame:
    """How many links of all documents hold each linked ``pair``: ``n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, n = np.unique(np.concatenate([pairs_in(*x) for x in zip(batch["links"], batch["n_links"])] or [
                np.zeros(0, "<u4")]), return_counts=True)
            yield pd.DataFrame({"pair": pairs.astype(np.int64), "n": n.astype(np.int64)})

    return found.select("links", "n_links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))


def digests(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers align in each document, in figures.

    ``a_file`` is a byte-level tokenizer, ``b_file`` a piece tokenizer that puts a space before a text;
    ``a`` gets one too. One row per row of ``docs``: ``doc_id``, the tokens ``n_a`` and ``n_b``,
    ``n_groups``, and ``n_links``, the pairs of tokens that end together. A pair of ids counts as often
    as the corpus links it: ``count_sum`` adds that up over the links, and ``n_best`` are the links to the
    first id that the second one is linked to most, ties included. ``groups_sha256`` is the checksum of the
    groups, written ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a tokenizer changes, have no tokens: zeros and an empty
    checksum. They count for nothing elsewhere. Repeated rows count each. A table without rows gives none.
    Other columns are ignored.
    """
    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    found = settled(linked(docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text")),
                           a_file, b_file))
    known = pair_counts(found).toPandas().sort_values("pair")  # Bounded by the vocabularies, see above.
    pairs, counts = known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    second = pairs % vocabulary_size(b_file)
    most = np.zeros(int(second.max(initial=-1)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    table = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[second]))

    @F.pandas_udf("n_best long, count_sum long")
    def counted(links: pd.Series, n_links: pd.Series) -> pd.DataFrame:
        pairs, counts, best = table.value
        at = [np.searchsorted(pairs, pairs_in(*x)) for x in zip(links, n_links)]
        return pd.DataFrame({"n_best": [int(best[i].sum()) for i in at], "count_sum": [int(counts[i].sum()) for i in at]})

    return found.withColumn("c", counted("links", "n_links")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "c.n_best", "c.count_sum",
        "groups_sha256")


def vocabulary_size(b_file: str) -> int:
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=b_file).vocab_size()


def aligned(docs: DataFrame, a_file: str, b_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each document by two tokenizers, with all their links.

    One row per row of ``docs``: ``doc_id``, ``a_ids`` and ``b_ids``; ``overlaps``, the tokens (by their
    place) that share bytes, and how many; ``grouped``, all pairs of tokens that lie in the same group.
    Texts without tokens (see ``digests``) have empty lists.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = Tokenizers(a_file, b_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                a, b = ([x for ids in side for x in ids] for side in tokenizers.encode(CUT.split(text or "")))
                a_parts, b_parts = [tokenizers.a_bytes[k] for k in a], [tokenizers.b_bytes[k] for k in b]
                if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
                    rows.append((doc, [], [], [], []))
                    continue
                a_ends, b_ends = (np.cumsum([len(p) for p in own]) for own in (a_parts, b_parts))
                left, right, shared = links(a_ends, b_ends)
                cuts = np.intersect1d(a_ends, b_ends)
                of_a, of_b = groups(a_ends, b_ends, cuts)
                with_a, with_b, _ = product(of_a, of_b.transposed())
                rows.append((doc, a, b, [{"a": i, "b": j, "n_bytes": n} for i, j, n in zip(
                    left.tolist(), right.tolist(), shared.tolist())], [{"a": i, "b": j} for i, j in zip(
                        with_a.tolist(), with_b.tolist())]))
            yield pd.DataFrame(rows, columns=["doc_id", "a_ids", "b_ids", "overlaps", "grouped"])

    return docs.select(F.col(key).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        align, TOKENS.replace("doc_id long", "doc_id string")).withColumn("doc_id", F.col("doc_id").cast("long"))
