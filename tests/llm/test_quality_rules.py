import random
import re

from accessflow.llm import quality_rules as qr

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    inside = set()
    for i in range(len(words) - 7):
        if any(words[i : i + 8] == words[j : j + 8] for j in range(len(words) - 7) if j != i):
            inside.update(range(i, i + 8))
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(inside)


def test_counts_and_verdicts(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("été one two, three four# five six".split()) + rng.choice(["", "\n", " \n"]) for _ in range(n))
    passage = text(12)
    texts = [None, "", " \n\n \t", "a b", passage + " x " + passage, "w " * 5_000]
    texts += [text(rng.randrange(60)) + passage * rng.randrange(3) for _ in range(80)]
    clean = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=60)) for _ in range(300)]
    junk = [" | ".join(f"{w}%%%" for w in t.split()) for t in clean[:9]]
    rows = [(i // 2, t, None, f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    rows += [(1000 + i, t, "en", "big" if i % 50 else "small", None) for i, t in enumerate(clean)]
    rows += [(2000 + i, t, "en", "big", None) for i, t in enumerate(junk)]
    got = qr.apply_rules(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    expected = [(r[0], *(slow_counts(r[1]) if r[1] != texts[5] else (5000, 5000, 0, 0, 5000))) for r in rows]
    assert sorted(map(tuple, (r[:6] for r in got)), key=str) == sorted(expected, key=str)
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
        if r.doc_id >= 1000:
            assert r.kept == (r.doc_id < 2000)


def test_verdicts_change_little_as_a_source_grows(spark):
    clean = [f"word{i % 7} " * 3 + " ".join(f"plain{i}x{j}" for j in range(30)) for i in range(400)]
    junk = [" ".join(f"j{i}x{j}|||||||" for j in range(30)) for i in range(40)]
    kept = []
    for size in (98, 99, 100, 101):
        rows = [(i, t, "en", "large", None) for i, t in enumerate(clean)]
        rows += [(1000 + i, t, "en", "mixed", None) for i, t in enumerate([*junk, *clean][:size])]
        found = qr.apply_rules(spark.createDataFrame(rows, DOCS))
        kept.append(found.where("kept and doc_id between 1000 and 1039").count())
    assert max(kept) - min(kept) <= 1


def test_limits_match_exact_quartiles(spark):
    rng = random.Random(8)
    values = {("en", "a"): [rng.random() for _ in range(50)], ("en", "b"): [5 + rng.random() for _ in range(300)]}
    rows = [(*key, v, v, v) for key, found in values.items() for v in found]
    ranges = qr.usual_ranges(spark.createDataFrame(rows, ["lang", "source", *qr.MEASURES])).collect()
    everything = sorted(v for found in values.values() for v in found)
    for r in ranges:
        own = sorted(values[r.lang, r.source])
        low, high = (
            (len(own) * own[int(q * len(own))] + 100 * everything[int(q * len(everything))]) / (len(own) + 100)
            for q in (0.25, 0.75)
        )
        for measure, (_, slack) in qr.MEASURES.items():
            assert abs(r[f"least_{measure}"] - (low - 4 * (high - low) - slack)) < 0.3
            assert abs(r[f"most_{measure}"] - (high + 4 * (high - low) + slack)) < 0.3


def test_empty_table(spark):
    assert qr.apply_rules(spark.createDataFrame([], DOCS)).collect() == []
