"""Merkle proofs against trees built node by node."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from logweave.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    paths, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        parents, under = [], []
        for i in range(0, len(nodes), 2):
            pair, members = nodes[i : i + 2], below[i : i + 2]
            if len(pair) == 2:
                for own, other in ((0, 1), (1, 0)):
                    for leaf in members[own]:
                        paths[leaf].append(pair[other])
            parents.append(digest(*pair))
            under.append([leaf for m in members for leaf in m])
        nodes, below = parents, under
    return nodes[0], paths


def expected(docs: list) -> dict[int, tuple]:
    groups: dict = {}
    for row in sorted(docs, key=lambda r: r.doc_id):
        groups.setdefault(row.lang, []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    fields = lambda r: (r.doc_id, r.source, r.lang, r.n_chars, r.text)
    trees = {lang: tree([row_digest(*fields(r)) for r in groups[lang]]) for lang in langs}
    root, onwards = tree([trees[lang][0] for lang in langs])
    found = {}
    for lang, above in zip(langs, onwards):
        subroot, paths = trees[lang]
        for row, path in zip(groups[lang], paths):
            hit = zlib.crc32(str(row.doc_id).encode()) % 7 == 0 and row.n_chars is not None
            found[row.doc_id] = (row_digest(*fields(row)), subroot, root, digest(*path, *above), not hit)
    return found


def check(spark, folder: str) -> None:
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = manifest.document_proofs(spark, folder).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == expected(docs)
    assert len(got) == len(docs) and all(r.verified == (r.folded_root == r.root) for r in got)


def test_proofs_equal_a_plain_tree(spark, sf001):
    check(spark, sf001)


def test_proofs_of_odd_rows(spark, tmp_path):
    # Made-up rows: NULLs everywhere, an empty group name, a group of one, and a tree of over 1,024 leaves.
    rows = [(i, None, "en", i, f"t{i}") for i in range(1500)]
    rows += [(2000, None, None, None, None), (2001, "s", "", 5, ""), (2002, "s", "é", None, "x"), (-7, "s", None, 3, "é" * 9)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    check(spark, str(tmp_path))


@pytest.mark.parametrize("block_levels", [1, 2])
def test_proofs_do_not_depend_on_blocks(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    rows = [(i, "s", "ab"[i % 9 == 0], i, "text") for i in range(45)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    check(spark, str(tmp_path))


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a")] * 3 + [(None, "b"), (2, None)], "id long, lang string")
    rows = rows.withColumns({"digest": F.sha2(F.lit("x"), 256), "place": F.lit(7), "n": F.lit("kept")})
    proven = manifest.prove(rows, "lang", "id").withColumn("folded", manifest.refold(F.col("digest"))).collect()
    assert len(proven) == 5 and all(r.folded == r.root and (r.place, r.n) == (7, "kept") for r in proven)
    assert manifest.prove(rows.where("false"), "lang", "id").count() == 0
