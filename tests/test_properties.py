"""Window counts and episodes against brute force on random small logs (all values made up).

The generated logs include a hot client holding over half of the rows, a
null client, repeated timestamps and bursts across hour boundaries.
"""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from accessflow.operators import episodes, monitors

T = 1704067200
CLIENTS = ["hot", "a", "b", None]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "hot", "a", "b", None]),
        # Seconds clustered around hour boundaries, where runs cross buckets.
        st.one_of(st.integers(0, 30), st.integers(3580, 3625), st.integers(7170, 7215)),
    ),
    min_size=1,
    max_size=150,
)


def typed_df(spark, rows):
    data = [(c, dt.datetime.fromtimestamp(T + s, tz=dt.timezone.utc)) for c, s in rows]
    return spark.createDataFrame(data, "client_ip string, event_time timestamp")


def brute_counts(rows, size=20):
    out = Counter()
    for c, s in rows:
        for start in range(s - size + 1, s + 1):
            out[(T + start, c)] += 1
    return out


def brute_episodes(counts, above=10, size=20):
    by_key = defaultdict(list)
    for (start, c), n in counts.items():
        if n > above:
            by_key[c].append((start, n))
    out = set()
    for c, wins in by_key.items():
        wins.sort()
        first, last, k, peak = wins[0][0], wins[0][0], 1, wins[0][1]
        for start, n in wins[1:]:
            if start - last > size:
                out.add((c, first, last + size, k, peak))
                first, k, peak = start, 0, 0
            last, k, peak = start, k + 1, max(peak, n)
        out.add((c, first, last + size, k, peak))
    return out


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy)
def test_window_counts_and_episodes_match_brute_force(spark, rows):
    df = typed_df(spark, rows)
    got = {
        (int(r.window_start.timestamp()), r.client_ip): r.request_count
        for r in monitors.client_window_counts(df).collect()
    }
    want = brute_counts(rows)
    assert got == dict(want)
    panes = {
        (int(r.window_start.timestamp()), r.client_ip): r.request_count
        for r in monitors.client_window_counts(df, panes=True).collect()
    }
    assert panes == dict(want)
    eps = {
        (r.client_ip, int(r.episode_start.timestamp()), int(r.episode_end.timestamp()), r.windows, r.peak_count)
        for r in episodes.burst_episodes(monitors.client_bursts(df)).collect()
    }
    assert eps == brute_episodes(want)


session_rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "a", None]),
        # Gaps near the 1800 s session threshold and across hour buckets.
        st.one_of(st.integers(0, 60), st.integers(1850, 1900), st.integers(3590, 3610),
                  st.integers(5400, 5420), st.integers(9000, 9005)),
        st.sampled_from(["h1", "h2", None]),
    ),
    min_size=1,
    max_size=80,
)


def brute_sessions(rows, gap=1800):
    by_client = defaultdict(list)
    for c, s, h in rows:
        if c is not None:
            by_client[c].append((s, h))
    out = set()
    for c, items in by_client.items():
        items.sort(key=lambda x: x[0])
        start = prev = items[0][0]
        n, hosts = 0, set()
        for s, h in items:
            if s - prev > gap:
                out.add((c, start, prev, n, len(hosts)))
                start, n, hosts = s, 0, set()
            n += 1
            if h is not None:
                hosts.add(h)
            prev = s
        out.add((c, start, prev, n, len(hosts)))
    return out


@settings(max_examples=15, deadline=None)
@given(rows=session_rows)
def test_sessions_match_brute_force(spark, rows):
    data = [(c, dt.datetime.fromtimestamp(T + s, tz=dt.timezone.utc), h) for c, s, h in rows]
    df = spark.createDataFrame(data, "client_ip string, event_time timestamp, host string")
    got = {
        (r.client_ip, int(r.session_start.timestamp()) - T, int(r.session_end.timestamp()) - T, r.requests, r.hosts)
        for r in episodes.client_sessions(df).collect()
    }
    assert got == brute_sessions(rows)


arrival_rows = st.lists(
    st.tuples(st.integers(0, 500), st.integers(0, 3), st.integers(-300, 300)),
    min_size=1,
    max_size=120,
)


@settings(max_examples=10, deadline=None)
@given(rows=arrival_rows, slice_s=st.sampled_from([1, 60, 3600]))
def test_watermark_simulation_matches_brute_force(spark, rows, slice_s):
    from accessflow.operators import reports

    # Made-up arrivals: broker second, partition, and event time relative to arrival.
    data = []
    for i, (arrive, part, skew) in enumerate(rows):
        data.append(
            (
                dt.datetime.fromtimestamp(T + arrive, tz=dt.timezone.utc),
                part,
                i,
                dt.datetime.fromtimestamp(T + 3600 + arrive + skew, tz=dt.timezone.utc),
            )
        )
    df = spark.createDataFrame(data, "timestamp timestamp, partition int, offset bigint, event_time timestamp")
    ordered = sorted(data, key=lambda r: (r[0], r[1], r[2]))
    seen = None
    want = Counter()
    late = Counter()
    for ts, _, _, ev in ordered:
        e = int(ev.timestamp())
        hour = e - e % 3600
        want[hour] += 1
        if seen is not None and e < seen - 60:
            late[hour] += 1
        seen = e if seen is None else max(seen, e)
    got = {int(r.hour_start.timestamp()): (r.rows, r.too_late)
           for r in reports.watermark_drop_count(df, slice_s=slice_s).collect()}
    assert got == {h: (n, late[h]) for h, n in want.items()}
