"""Dataset manifests against trees built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import merkle

ROWS = "doc_id long, lang string, text string, leaf string, size long"  # with columns whose names the operator uses


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves):
    """``(top, siblings of every leaf)``, level by level."""
    found, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for own, place in zip(found, at):
            own += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [place >> 1 for place in at]
    return nodes[0], found


def manifest_of(docs, levels=2):
    leaf = merkle.leaf_digest([F.col("doc_id"), F.col("lang"), F.col("text")])
    return merkle.build_manifest(docs, F.col("lang"), F.col("doc_id"), leaf, keep=F.col("text"), levels=levels)


def expected(rows):
    def text(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(text, row[:3]))))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    made = [whole_tree([leaf for *_, leaf in sorted(trees[n])]) for n in names]
    root, above = whole_tree([top for top, _ in made])
    return sorted((leaf, top, root, "".join(own + up)) for n, (top, found), up in zip(names, made, above)
                  for (*_, leaf), own in zip(sorted(trees[n]), found))


def proofs(found):
    columns = ("leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("s"), merkle.fold(F.col("leaf"), F.col("proof")).alias("f"))
    rows = found.select(*columns).collect()
    assert all(r.f == r.root for r in rows)
    return sorted((r.leaf, r.subroot, r.root, r.s) for r in rows)


def test_manifest_and_proofs_match_plain_trees(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["en", "en", "en", "é", "de", ""]), rng.choice(["a", "é" * 9, "", None]), "x", 1) for i in range(150)]
    rows += [(None, "en", "no id", None, 1), (9, "en", "twice", "x", 1), (9, "en", "twice", "x", 1), (3, None, "alone", "x", 1)]
    assert proofs(merkle.prove(manifest_of(spark.createDataFrame(rows, ROWS)))) == expected(rows)


@pytest.mark.parametrize("count", [1, 2, 5])
def test_small_datasets(spark, count):
    rows = [(i, "en", "t", "x", 1) for i in range(count)]
    assert proofs(merkle.prove(manifest_of(spark.createDataFrame(rows, ROWS)))) == expected(rows)


def test_an_empty_table_has_no_proofs(spark):
    assert merkle.prove(manifest_of(spark.createDataFrame([], ROWS))).count() == 0


def test_proofs_of_a_few_leaves_fetch_what_they_lack(spark):
    rows = [(i, "en" if i % 3 else "de", f"text {i}", "x", 1) for i in range(60)]
    manifest = manifest_of(spark.createDataFrame(rows, ROWS), levels=3)
    few = merkle.prove(manifest, manifest.leaves.filter(F.col("key").isin(0, 7, 8, 40)))
    leaves = {r.leaf for r in few.select("leaf").collect()}
    assert len(leaves) == 4 and proofs(few) == [e for e in expected(rows) if e[0] in leaves]


def test_missing_nodes_are_the_fewest():
    """Every missing node is needed: neither a leaf in question nor anything above one lies below it."""
    for size in range(1, 20):
        for asked in range(1, 1 << min(size, 9)):
            places = [i for i in range(size) if asked >> i & 1]
            if not places:
                continue
            covered = [set(range(p << level, min((p + 1) << level, size))) for level, p in merkle.missing_nodes(np.array(places), size)]
            assert sorted([*places, *[leaf for c in covered for leaf in c]]) == list(range(size))
            own = set(places)
            for c in covered:  # two missing nodes are never halves of one
                assert all(len(c) != len(d) or min(c | d) // (2 * len(c)) != max(c | d) // (2 * len(c)) for d in covered if d is not c) and not c & own
