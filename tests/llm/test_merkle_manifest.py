"""Merkle proofs against a tree built row by row in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from recflow.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf string"


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root and every leaf's steps: its place in the run and the others."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf].append((k - run[0], [nodes[o] for o in run if o != k]))
        nodes, below = [_h(*(nodes[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a large group, groups of one and of nine, the null group, an empty name, nulls and repeated rows."""
    langs = ["en"] * 150 + ["de"] * 9 + ["fr", "", "é"] + [None] * 3
    made = [(i * 3 % 1000, None if i % 7 == 0 else f"s{i % 4}", lang, i, None if i % 11 == 0 else f"Text {i}", "other", "x")
            for i, lang in enumerate(langs)]
    return [*made, made[0], made[0]]


@pytest.mark.parametrize("digits", [1, 2, 4])
def test_proofs_equal_a_plain_tree(spark, rows, digits):
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], _leaf(*row[:5])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, top = _tree([trees[g][0] for g in names])
    expected = [(doc_id, leaf, trees[g][0], root, str([(k, o) for k, o in trees[g][1][i] + top[j]]))
                for j, g in enumerate(names) for i, (doc_id, leaf) in enumerate(sorted(groups[g]))]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = merkle_manifest.leaf_of("doc_id", "source", "lang", "n_chars", "text")
    got = merkle_manifest.prove_rows(docs, "lang", "doc_id", leaf, digits=digits).collect()
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], r["root"], str([tuple(s) for s in r["proof"]])) for r in got
                  ) == sorted(expected)


def test_altered_copies_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    same = docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.col("text")).otherwise(F.lit("altered")))
    got = merkle_manifest.check_received(same).collect()
    assert len(got) == len(rows)
    assert all(r["verified"] == (r["doc_id"] % 2 == 0) for r in got)


def test_one_row_and_none(spark, rows):
    docs = spark.createDataFrame(rows[:1], SCHEMA).withColumn("received", F.col("text"))
    only = merkle_manifest.check_received(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["verified"]
    assert only["proof_sha256"] == _h()
    assert merkle_manifest.check_received(docs.limit(0)).collect() == []
