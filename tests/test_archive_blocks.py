"""Merges into the archive of offset blocks, on made-up documents."""

import os
import tempfile

from accessflow.operators import archive_blocks as blocks
from accessflow.plans import jobs

ARCHIVE = "doc_id string, doc string, indexed_at timestamp"


def files(root):
    found = {}
    for folder, _, names in os.walk(root):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if "part-" in n}
    return found


def report(spark, root):
    return {(r.topic, r.partition, r.first_offset): tuple(r)[3:] for r in blocks.blocks_report(spark, root).collect()}


def documents(spark, root):
    rows = blocks.read_blocks(spark, root).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: (r.doc, r.indexed_at) for r in rows}


def test_a_merge_writes_only_the_blocks_it_changes(spark):
    root = tempfile.mkdtemp(prefix="blocks-test-")
    held = [(f"a+b+{p}+{o}", f"text {o}", None) for p in (0, 1) for o in range(25)] + [("a+b+0+3", "old", None)]
    archive = spark.createDataFrame(held, ARCHIVE).selectExpr(
        "doc_id", "doc", "if(doc = 'old', timestamp '2025-01-01', timestamp '2026-01-01') AS indexed_at"
    )
    blocks.start_blocks(archive, root, size=10)
    first = documents(spark, root)
    assert report(spark, root) == {("a+b", p, o): (10 if o < 20 else 5, 0, 0) for p in (0, 1) for o in (0, 10, 20)}

    def merge(rows):
        return blocks.merge_into_blocks(spark, root, spark.createDataFrame(rows, "doc_id string, doc string"), size=10)

    news = [("a+b+0+3", "changed"), ("a+b+0+12", "text 12"), ("a+b+1+29", "added"), ("c+0+7", "added")]
    assert merge(news) == 3
    second, changes = documents(spark, root), report(spark, root)
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()} | dict(news)
    assert all(second[k] == first[k] for k in first if k != "a+b+0+3")
    assert changes == {
        ("a+b", 0, 0): (10, 0, 1), ("a+b", 0, 10): (10, 0, 0), ("a+b", 0, 20): (5, 0, 0),
        ("a+b", 1, 0): (10, 0, 0), ("a+b", 1, 10): (10, 0, 0), ("a+b", 1, 20): (6, 1, 0), ("c", 0, 0): (1, 1, 0),
    }
    stored = files(root)
    assert merge(news) == 0 and files(root) == stored

    # The next merge is still compared with the first version, also where it takes a change back.
    assert merge([("a+b+0+3", "text 3"), ("c+0+8", "added")]) == 2
    assert report(spark, root) == changes | {("a+b", 0, 0): (10, 0, 0), ("c", 0, 0): (2, 2, 0)}
    assert stored.items() <= files(root).items()


def test_the_job_meets_its_earlier_output(spark, sf0001):
    first = sorted(jobs.archive_offset_blocks(spark, sf0001).collect())
    assert sorted(jobs.archive_offset_blocks(spark, sf0001).collect()) == first
