"""Event-time window aggregation shared by every monitor.

One function, ``windowed_aggregate``, covers hopping and tumbling windows,
any grouping keys, any aggregate measures, a row filter before the window
and a strict threshold after it.  It is a pure DataFrame transform, so the
same call runs on a Parquet table or a streaming source.

Windows are ``[start, start + size)`` aligned to the epoch and stepped by
``hop``.  Grouping is always on (window, keys): a hot key is spread over
its many windows, and partial aggregation before the shuffle absorbs
repeated rows of one key in one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def window_column(time_col: str, size_s: int, hop_s: int | None = None) -> Column:
    """Spark's event-time window; hopping when ``hop_s`` is smaller than ``size_s``."""
    if hop_s is None or hop_s == size_s:
        return F.window(time_col, _duration(size_s))
    return F.window(time_col, _duration(size_s), _duration(hop_s))


def epoch_floor_seconds(time_col: str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(time_col) / F.lit(1_000_000.0))


def window_starts(time_col: str, size_s: int, hop_s: int | None = None) -> Column:
    """Epoch-second starts of every window containing the row's time.

    A hopping window of ``size_s`` stepped by ``hop_s`` has ``ceil(size/hop)``
    starts per row, returned as an array; a tumbling window has one start,
    returned as a plain value.
    """
    hop = size_s if hop_s is None else hop_s
    if not 0 < hop <= size_s:
        raise ValueError("hop must be positive and at most the window size")
    sec = epoch_floor_seconds(time_col).cast("bigint")
    last = sec - F.pmod(sec, F.lit(hop))
    steps = -(-size_s // hop)
    if steps == 1:
        return last
    starts = F.sequence(last - F.lit((steps - 1) * hop), last, F.lit(hop).cast("bigint"))
    if size_s % hop:
        starts = F.filter(starts, lambda s: s + F.lit(size_s) > sec)
    return starts


def windowed_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Column],
    *,
    time_col: str = "event_time",
    size_s: int,
    hop_s: int | None = None,
    where: Column | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Aggregate ``measures`` (name -> aggregate expression) per (window, keys).

    Output columns: window_start, window_end, the keys, then the measures.
    ``where`` filters rows before windowing (so it reaches the scan when it
    can); ``having`` filters groups after aggregation.

    On a stream the window is Spark's ``window`` expression, which carries
    the event-time watermark into the state store.  On a table each row is
    expanded to its window starts (``explode`` of a short integer sequence,
    inside the same codegen stage as the partial aggregate), which is
    cheaper than building a window struct per copy; both give the same rows.
    """
    if where is not None:
        df = df.where(where)
    aggregates = [expr.alias(name) for name, expr in measures.items()]
    if df.isStreaming:
        w = window_column(time_col, size_s, hop_s).alias("window")
        out = df.groupBy(w, *keys).agg(*aggregates).select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            *measures,
        )
    else:
        starts = window_starts(time_col, size_s, hop_s)
        hopping = hop_s is not None and hop_s < size_s
        start = (F.explode(starts) if hopping else starts).alias("_start")
        expanded = df.select(start, *keys, *_referenced(df, keys, time_col))
        out = expanded.groupBy("_start", *keys).agg(*aggregates).select(
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + F.lit(size_s)).alias("window_end"),
            *keys,
            *measures,
        )
    if having is not None:
        out = out.where(having)
    return out


def hopping_counts(
    df: DataFrame,
    keys: Sequence[str],
    counts: dict[str, Column],
    *,
    time_col: str = "event_time",
    size_s: int,
    hop_s: int,
    where: Column | None = None,
) -> DataFrame:
    """Records that meet each condition in ``counts`` (name -> condition) per hopping window and keys.

    Gives the rows of ``windowed_aggregate``.  On a stream neighbouring
    windows share one row of state, a block of as many windows as a record
    is in, so that a record updates two rows at most instead of one per
    window.  There the column ``changed_at`` is added, the time of the
    micro-batch in which the window last got a record, since all windows of a
    block come out when one of them changes.  Under a watermark the windows
    of a block are final together, when the last of them is.
    """
    steps = size_s // hop_s
    if not df.isStreaming or size_s % hop_s or steps == 1:
        measures = {name: F.count_if(met) for name, met in counts.items()}
        if df.isStreaming:
            df = df.withColumn("_now", F.current_timestamp())
            measures["changed_at"] = F.max("_now")
        return windowed_aggregate(
            df, keys, measures, time_col=time_col, size_s=size_s, hop_s=hop_s, where=where
        )
    if where is not None:
        df = df.where(where)
    stretch = steps * hop_s
    block = F.window(time_col, _duration(stretch - hop_s + size_s), _duration(stretch)).alias("_block")
    met = [condition.alias(f"_met_{name}") for name, condition in counts.items()]
    rows = df.select(block, time_col, *keys, *met, F.current_timestamp().alias("_now"))
    since = F.unix_micros(time_col) - F.unix_micros("_block.start")
    rows = rows.withColumn("_step", F.floor(since / (hop_s * 1e6)))
    aggregates = []
    windows = []
    for i in range(steps):
        inside = F.col("_step").between(i, i + steps - 1)
        aggregates += [F.count_if(inside & F.col(f"_met_{name}")).alias(f"_{name}_{i}") for name in counts]
        aggregates.append(F.max(F.when(inside, F.col("_now"))).alias(f"_changed_{i}"))
        start = F.unix_seconds("_block.start") + i * hop_s
        windows.append(
            F.struct(
                F.timestamp_seconds(start).alias("window_start"),
                F.timestamp_seconds(start + size_s).alias("window_end"),
                *(F.col(f"_{name}_{i}").alias(name) for name in counts),
                F.col(f"_changed_{i}").alias("changed_at"),
            )
        )
    return (
        rows.groupBy("_block", *keys)
        .agg(*aggregates)
        .select(*keys, F.inline(F.array(*windows)))
        .where(F.col("changed_at").isNotNull())
        .select("window_start", "window_end", *keys, *counts, "changed_at")
    )


def _referenced(df: DataFrame, keys: Sequence[str], time_col: str) -> list[str]:
    """Columns kept next to the window start: everything but the keys and the time."""
    return [c for c in df.columns if c not in keys and c != time_col]


def pane_counts(
    df: DataFrame,
    keys: Sequence[str],
    count_name: str,
    *,
    time_col: str = "event_time",
    size_s: int,
    hop_s: int,
    where: Column | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Hopping-window counts computed from per-pane partial counts.

    Rows are first counted per (pane of ``hop_s`` seconds, keys); each pane
    count is then added to the ``size_s / hop_s`` windows that contain the
    pane.  The result equals ``windowed_aggregate`` with a count, but the
    window expansion runs over panes instead of raw rows, which pays off
    when keys repeat within a pane (crawlers, scanners).  Batch only:
    streaming aggregations cannot be chained in update mode.
    """
    if size_s % hop_s:
        raise ValueError("size must be a multiple of hop for pane counting")
    if where is not None:
        df = df.where(where)
    sec = F.unix_seconds(time_col)
    pane = (sec - F.pmod(sec, F.lit(hop_s))).alias("_pane")
    panes = df.groupBy(pane, *keys).agg(F.count(F.lit(1)).alias("_n"))
    steps = size_s // hop_s
    start = F.explode(
        F.sequence(F.col("_pane") - F.lit((steps - 1) * hop_s), F.col("_pane"), F.lit(hop_s))
    ).alias("_start")
    out = (
        panes.select(start, *keys, "_n")
        .groupBy("_start", *keys)
        .agg(F.sum("_n").alias(count_name))
        .select(
            F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + F.lit(size_s)).alias("window_end"),
            *keys,
            count_name,
        )
    )
    if having is not None:
        out = out.where(having)
    return out
