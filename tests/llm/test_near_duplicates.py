import random

import xxhash

from accessflow.llm import near_duplicates as nd

DOCS = "doc_id long, text string, root string"


def slow_simhash(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits=4):
    """Smallest index reachable for each fingerprint, by comparing all pairs."""
    low = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "One", "ONE", "é É", "word " * 50]
    for _ in range(6):
        base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        texts += [edited(rng, base, n) for n in (0, 0, 1, 1, 2, 2, 3, 6, 12, 40)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in nd.near_duplicate_groups(docs.repartition(5)).collect()}
    prints = [slow_simhash(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == slow_groups(prints)


def test_links_of_random_and_dense_fingerprints_keep_every_group(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(100)}
    for centre in list(prints)[:6]:
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in set(rng.choices(range(64), k=rng.randrange(1, 8)))))
    prints = sorted(prints, key=nd._signed)
    rows = spark.createDataFrame([(nd._signed(p), i) for i, p in enumerate(prints)], "fingerprint long, doc_id long")
    got = {r.fingerprint: r.component_id for r in nd.fingerprint_groups(rows, 4).collect()}
    assert [got[nd._signed(p)] for p in prints] == slow_groups(prints)


def test_a_bucket_split_into_cells_keeps_every_group(spark):
    rng = random.Random(6)
    # All share their upper 44 bits, so they meet in the same buckets.
    prints = sorted({(0xABCDE << 44) | rng.getrandbits(14) for _ in range(60)})
    rows = spark.createDataFrame([(p if p < 1 << 63 else p - (1 << 64), 1) for p in prints], "fingerprint long, copies long")
    close = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4}
    for together in (7, 4096):
        links = nd.fingerprint_links(rows, together=together).distinct().collect()
        found = {tuple(sorted((r.a % (1 << 64), r.b % (1 << 64)))) for r in links}
        assert found <= close
        low = {p: p for p in prints}
        for _ in prints:
            for a, b in found:
                low[a] = low[b] = min(low[a], low[b])
        assert [prints.index(low[p]) for p in prints] == slow_groups(prints)


def test_rows_per_join_key_are_not_broadcast(spark, monkeypatch):
    plans = []

    def stored(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(nd, "stored", stored)
    rows = spark.createDataFrame([(i, 1) for i in range(9)], "fingerprint long, copies long")
    stored(nd.fingerprint_links(rows), "links")
    assert len(plans) == 2
    assert all("SortMergeJoin" in plan and "BroadcastHashJoin" not in plan for plan in plans)


def test_one_document_of_each_group_stays(spark):
    text = "some longer text that is repeated as it stands " * 3
    rows = [(7, text, "x"), (3, text, "y"), (3, text, "y"), (None, text, "n"), (None, "alone here", "n"), (9, None, None)]
    kept = nd.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "root"]
    assert sorted(kept.collect(), key=str) == sorted([(3, text, "y"), (None, "alone here", "n"), (9, None, None)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert nd.near_duplicate_groups(docs).collect() == []
    assert nd.drop_near_duplicates(docs).collect() == []


def test_every_close_pair_shares_a_chain_key():
    keys = nd.chain_keys(4, nd.SEGMENTS, nd.CHAIN)
    rng = random.Random(1)
    for _ in range(3000):
        x = nd._signed(sum(1 << b for b in rng.sample(range(64), 4)))
        assert any(
            x & mask == 0 and all(((x & m) % (1 << 64)).bit_count() <= n for m, n in chains) for mask, chains in keys
        )
