"""The manifest against a plain tree built in memory."""

import hashlib
import zlib

from tests.llm.helpers import DOCS
from tradelake.llm import manifest
from tradelake.llm.manifest import FIELDS


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root over ``nodes`` and each node's siblings, level by level as (left, right)."""
    ways = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in below[at]:
                    ways[i].append(([nodes[k] for k in run if k < at], [nodes[k] for k in run if k > at]))
        below = [[i for at in run for i in below[at]] for run in runs]
        nodes = [sha(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], ways


def plain_manifest(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r)))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = [[r for r in rows if r[1] == s] for s in sources]
    trees = [climb([leaf_of(r) for r in part]) for part in own]
    root, above = climb([t[0] for t in trees])
    return [(r[0], leaf_of(r), tree[0], root, way + top)
            for part, tree, top in zip(own, trees, above) for r, way in zip(part, tree[1])]


def made_rows(sizes):
    """Rows made up for the test: source names of several scripts, nulls, a repeated row and a repeated id."""
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 1000003, source, None if n % 5 == 0 else "pt", n if n % 3 else None,
                         None if n % 11 == 0 else "" if n % 13 == 0 else f"café {n}\nlinha"))
    return rows


def found_rows(spark, rows):
    table = spark.createDataFrame([(d, t, lang, s, n, "x") for d, s, lang, n, t in rows], DOCS)
    return [(r.doc_id, r.leaf, r.subroot, r.root, [
        ([x.hex() for x in step.left], [x.hex() for x in step.right]) for step in r.way])
        for r in manifest.manifest(table, FIELDS).collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: (str(r[0]), r[1], str(r[4])))


def test_proofs_equal_a_plain_tree(spark):
    rows = made_rows({None: 4, "": 1, "b": 95, "é": 10, "z": 27, "日": 3, "a b": 2})
    rows += [rows[7], (rows[8][0], *rows[9][1:]), (None, "b", None, None, None)]
    assert ordered(found_rows(spark, rows)) == ordered(plain_manifest(rows))


def test_one_source_one_row_and_none(spark):
    for sizes in ({"a": 1}, {"a": 10}, {"a": 1, "b": 1}, {}):
        rows = made_rows(sizes)
        assert ordered(found_rows(spark, rows)) == (ordered(plain_manifest(rows)) if rows else [])


def test_altered_documents_fail(spark, tmp_path):
    from tradelake.llm import jobs

    rows = made_rows({"a": 30, None: 5, "c": 9})
    spark.createDataFrame([(d, t, lang, s, n, "x") for d, s, lang, n, t in rows], DOCS).write.parquet(
        str(tmp_path / "documents.parquet"))
    plain = {r[0]: r for r in plain_manifest(rows)}
    texts = {r[0]: r[4] for r in rows}
    found = jobs.dataset_proofs(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        altered = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified is not altered and (r.folded_root == r.root) is r.verified
        assert r.proof_sha256 == sha(*(d for left, right in plain[r.doc_id][4] for d in left + right))
