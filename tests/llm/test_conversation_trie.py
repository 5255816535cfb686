import random
from hashlib import sha256

from accessflow.llm import conversation_trie as ct
from accessflow.llm.list_sums import sums_to_end

TURNS = "conv_id long, turn long, role string, text string, depth long, node string"


def slow_trie(conversations):
    """The trie's nodes from a dictionary of all beginnings; maps conv_id to its turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for start, inside in members.items():
        below = [s for s in members if s[: len(start)] == start]
        leaves = [s for s in below if not any(len(t) == len(s) + 1 and t[: len(s)] == s for t in below)]
        ends = sorted(c for c in inside if len(conversations[c]) == len(start))
        rows.append(
            (
                min(inside),
                len(start),
                min(members[start[:-1]]) if start else None,
                len(inside),
                sum(len(s) == len(start) + 1 for s in below),
                len(leaves),
                sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s),
                sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=lambda r: r[:2])


def trie_rows(*args, **kwargs):
    return sorted((tuple(r) for r in ct.prefix_trie(*args, **kwargs).collect()), key=lambda r: r[:2])


# The chat turns in this file are made up for the tests.
def test_trie_matches_a_dictionary_of_beginnings(spark):
    rng = random.Random(2)
    conversations = {}
    for i in range(150):
        turns = [(rng.choice(["user", "bot"]), rng.choice(["", "hi", "Grüße", "a\nb"])) for _ in range(rng.randint(0, 5))]
        conversations[i * 10_007 - 300] = turns
    conversations |= {9_000_000 + i: [("user", "hi"), ("bot", "")] for i in range(60)}
    rows = []
    for conv_id, turns in conversations.items():
        numbers = sorted(rng.sample(range(-9, 20_000), len(turns)))
        numbers[:1] = [None] * len(numbers[:1])
        for number, (role, text) in zip(numbers, turns):
            rows.append((conv_id, number, role, text or rng.choice([None, ""]), 7, "clash"))
    rows.append((None, 1, "user", "no conversation", 7, "clash"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    # A short last list, so that the tour is shortened several times.
    assert trie_rows(spark.createDataFrame(rows, TURNS), ids, one_task=100) == slow_trie(conversations)


def test_a_long_conversation_is_hashed_in_parts(spark):
    n = 3 * ct.TOGETHER + 5
    rows = [(c, i, "user", "x" * (i % 3), 0, "") for c in (1, 2) for i in range(n)] + [(2, n, "bot", "end", 0, "")]
    rows.sort(key=lambda r: r[1] * 7919 % 10_007)
    found = trie_rows(spark.createDataFrame(rows, TURNS))
    assert [r[:6] for r in found] == [(1, d, 1 if d else None, 2, 1, 1) for d in range(n + 1)] + [(2, n + 1, 1, 1, 0, 1)]
    assert found[0][6] == sum(i % 3 for i in range(n))


def test_nulls_repeated_turns_and_no_conversations(spark):
    rows = [(1, None, None, None, 0, ""), (1, 0, "user", "hi", 0, ""), (1, 0, "user", "hi", 0, ""), (2, 3, "", "", 0, "")]
    turns = spark.createDataFrame(rows, TURNS)
    assert trie_rows(turns) == slow_trie({1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", "")]})
    assert trie_rows(turns.limit(0)) == []
    assert trie_rows(turns.limit(0), turns) == slow_trie({1: [], 2: []})


def test_sums_along_a_list(spark):
    rng = random.Random(4)
    order = rng.sample(range(10**12), 3_000)
    weights = [rng.randint(-5, 5) for _ in order]
    rows = list(zip(order, [*order[1:], None], weights))
    items = spark.createDataFrame(rng.sample(rows, len(rows)), "id long, next long, w long")
    sums = {r.id: r.w for r in sums_to_end(items, ["w"], one_task=200).collect()}
    assert sums == {item: sum(weights[i:]) for i, item in enumerate(order)}
