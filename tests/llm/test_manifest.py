import random
from hashlib import sha256

from pyspark.sql import functions as F

from accessflow.llm import manifest as mf

DOCS = "doc_id long, source string, lang string, n_chars long, text string, node string, tree long, keep string"


def h(text):
    return sha256(text.encode()).hexdigest()


def slow_leaf(values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(nodes):
    """Top node and the witness of every node, level by level over the whole list."""
    witnesses, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                part = tuple("".join(nodes[j] for j in run if side(j, at)) for side in (int.__lt__, int.__gt__))
                for i in below[at]:
                    witnesses[i].append(part)
        nodes = [h("".join(nodes[j] for j in run)) for run in runs]
        below = [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], witnesses


def slow_manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in langs:
        keyed = [(r[0] is not None, r[0] or 0, slow_leaf(r[:5])) for r in rows if r[2] == lang]
        leaves = sorted(keyed)
        trees.append((leaves, *slow_tree([leaf for _, _, leaf in leaves])))
    root, upper = slow_tree([subroot for _, subroot, _ in trees])
    return sorted(
        (leaf, known and doc_id, subroot, root, tuple(witness + above))
        for (leaves, subroot, witnesses), above in zip(trees, upper)
        for (known, doc_id, leaf), witness in zip(leaves, witnesses)
    )


def manifest_rows(docs, levels):
    return sorted(
        (r.leaf, r.doc_id is not None and r.doc_id, r.subroot, r.root, tuple((w.before, w.after) for w in r.witness))
        for r in mf.manifest(docs, levels=levels).collect()
    )


def test_manifest_matches_trees_built_level_by_level(spark):
    rng = random.Random(1)
    sizes = {"en": 600, None: 9, "": 1, "de": 8, "é": 65, "=": 2}
    sizes |= {f"x{i}": 1 for i in range(20)}
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            doc_id = rng.choice([None, 2**60 + rng.randint(0, 99), rng.randint(-5, 10**6)])
            text = rng.choice([None, "", "Tiếng\nViệt", "a" * 100_000, str(rng.random())])
            rows.append((doc_id, rng.choice([None, "web"]), lang, rng.choice([None, 3]), text, "node", 5, "keep"))
    rows += rows[:20]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    # Blocks of 8, so that a few rows already need blocks of blocks.
    assert manifest_rows(docs, levels=1) == slow_manifest(rows)


def test_full_blocks_and_their_neighbours():
    for size in (1, 2, 7, 8, 9, 63, 64, 65, 511, 513, 4095, 4096):
        nodes = [h(str(i)) for i in range(size)]
        tree = mf.Tree()
        for node in nodes:
            tree.append(node)
        top = tree.top(mf._height(size))
        assert (top, [[tuple(p) for p in w] for w in tree.witnesses]) == slow_tree(nodes)


def test_only_changed_rows_fail(spark):
    rows = [(i, "web", "en" if i % 3 else "de", i, f"Text {i}", "", 0, "") for i in range(50)]
    docs = spark.createDataFrame(rows, DOCS)
    text = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    received = mf.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    root = mf.folded_root(F.col("keep"), F.col("witness"))
    checked = mf.manifest(docs, keep=received).select("doc_id", (root == F.col("root")).alias("ok")).collect()
    assert {r.doc_id: r.ok for r in checked} == {i: i % 5 != 0 for i in range(50)}


def test_empty_table(spark):
    assert mf.manifest(spark.createDataFrame([], DOCS)).count() == 0
