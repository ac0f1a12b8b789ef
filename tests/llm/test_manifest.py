"""Merkle manifests against a plain Python tree; all documents are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from chisel.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int, path int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _root_and_paths(digests):
    """The root over a list of digests, and for each the siblings from it to the root."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for leaf, place in enumerate(at):
            run, digit = runs[place // 16], place % 16
            paths[leaf].append(("".join(run[:digit]), "".join(run[digit + 1:])))
            at[leaf] = place // 16
        level = [_h(*run) for run in runs]
    return level[0], paths


def _expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_root_and_paths([_leaf(r) for r in own])))
    root, above = _root_and_paths([subroot for _, subroot, _ in trees])
    return root, [(r[0], _leaf(r), subroot, path + upper) for (own, subroot, paths), upper in zip(trees, above)
                  for r, path in zip(own, paths)]


@pytest.mark.parametrize("sizes", [(1,), (2, 1), (300, 17, 16, 1), (1,) * 20])
def test_manifest_and_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(1000 * s + i, f"Text {i} é" * (i % 3), "en", f"source-{s}" if s else None, i, 1, 1)
            for s, size in enumerate(sizes) for i in range(size)]
    table = spark.createDataFrame(rows[::-1], SCHEMA)
    built = manifest.build_manifest(table)
    root, leaves = _expected(rows)
    assert built.root == root
    got = manifest.verify_documents(built, table).collect()
    assert all(r["verified"] and r["root"] == r["folded_root"] == root for r in got)
    assert sorted((r["doc_id"], r["leaf"], r["subroot"], [tuple(s) for s in r["path"]]) for r in got) == sorted(leaves)


def test_changed_unknown_and_repeated_documents(spark):
    rows = [(1, "a", "en", "s", 1, 1, 1), (1, "a", "en", "s", 1, 1, 1), (1, "b", "en", "s", 1, 1, 1),
            (None, None, None, None, None, None, None), (3, "x" * 1_000_000, "en", "s", 1, 1, 1)]
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    assert built.root == _expected(rows)[0]
    delivered = rows + [(3, "x", "en", "s", 1, 1, 1), (9, "new", "en", "s", 1, 1, 1)]
    checked = manifest.verify_documents(built, spark.createDataFrame(delivered, SCHEMA))
    found = {(r["doc_id"], r["leaf"], r["verified"]) for r in checked.collect()}
    assert found == {(r[0], _leaf(r), True) for r in rows} | {(3, _leaf(rows[4]), False), (9, None, False)}
    assert checked.count() == len(delivered)


def test_empty_manifest(spark):
    empty = spark.createDataFrame([], SCHEMA)
    built = manifest.build_manifest(empty)
    assert built.root is None
    assert manifest.verify_documents(built, empty).count() == 0
    one = manifest.verify_documents(built, spark.range(1).select(
        F.col("id").alias("doc_id"), *[F.lit(None).cast("string").alias(c) for c in manifest.FIELDS[1:]])).first()
    assert one["verified"] is False and one["root"] is None
