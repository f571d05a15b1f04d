"""The manifest against a tree built in memory (rows are made up for the tests)."""

from __future__ import annotations

import hashlib

from adcast.llm import manifest
from pyspark.sql import functions as F


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k:k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, k):
    for nodes in levels[:-1]:
        start = k - k % 16
        yield "".join(nodes[start:k]), "".join(nodes[k + 1:start + 16])
        k //= 16


def in_memory(rows):
    """(doc_id, leaf, subroot, root, proof, root of the version with the later text) of every row."""
    groups = {}
    for doc_id, source, text, later in rows:
        groups.setdefault(source, []).append((doc_id or -1, sha(field(doc_id), field(text)), doc_id, sha(field(doc_id), field(later))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf, *_ in sorted(groups[s], key=lambda r: r[:2])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    for at, s in enumerate(names):
        for k, (_, leaf, doc_id, later) in enumerate(sorted(groups[s], key=lambda r: r[:2])):
            proof = [*siblings(trees[s], k), *siblings(top, at)]
            for left, right in proof:
                later = sha(left, later, right)
            yield doc_id, leaf, trees[s][-1][0], top[-1][0], tuple(proof), later


def test_proofs_equal_a_tree_in_memory(spark):
    rows = [(k, "hot" if k % 9 else f"s{k % 63}", f"Text {k}", f"text {k}" if k % 5 == 0 else f"Text {k}") for k in range(1, 5200)]
    rows += [(None, None, None, None), (7, "", "é", "é"), (7, "", "é", "é"), (7, "", "e", "E"), (9, None, "", ""), (1, "alone", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, later string").withColumn("tree", F.lit(1))
    found = manifest.prove_rows(docs, ["doc_id", "text"], "source", "doc_id", {"text": "later"}).collect()
    found = [(*r[:4], tuple(map(tuple, r["proof"])), r["later_root"]) for r in found]
    assert sorted(found, key=str) == sorted(in_memory(rows), key=str)
    changed = {r[0] for r in found if r[5] != r[3]}
    assert changed == {k for k, _, text, later in rows if text != later}


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, text string")
    row = manifest.verify_rows(docs, ["text"], "source", "doc_id", {}).first()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:a") and row["proof_sha256"] == sha("") and row["verified"]
    assert manifest.verify_rows(docs.limit(0), ["text"], "source", "doc_id", {}).collect() == []
