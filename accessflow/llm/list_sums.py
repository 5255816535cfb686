"""Sums along a linked list that is spread over the whole cluster."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.llm.storage import stored

# One in so many items is a stop.
STOP_EVERY = 6
# So many items are a few hundred kilobytes for the task that walks along them.
ONE_TASK = 20_000


def sums_to_end(items: DataFrame, values: Sequence[str], one_task: int = ONE_TASK, level: int = 0) -> DataFrame:
    """For every item of a linked list, the sums of ``values`` from it to the list's end.

    ``items`` has the columns id (a number), next (the id that follows, null
    at the end) and the values.  Returns id and the sums.

    A random part of the items are stops.  Every item jumps along the list to
    the next stop, twice as far each time, and adds up what it passes.  The
    stops alone form a shorter list, which is treated in the same way until
    one task can walk along it; then every item adds the sums of its stop.
    """
    items = stored(items.select("id", "next", *values), "list_sums")
    if items.count() <= one_task:
        schema = items.drop("next").schema
        return items.groupBy().applyInArrow(lambda part: _walked(part, values), schema)
    items = _jumped(items, values, level)
    stops = items.where(_is_stop(F.col("id"), level))
    beyond = sums_to_end(stops, values, one_task, level + 1)
    beyond = beyond.select(F.col("id").alias("next"), *(F.col(v).alias(f"beyond_{v}") for v in values))
    sums = [(F.col(v) + F.coalesce(f"beyond_{v}", F.lit(0))).alias(v) for v in values]
    return items.join(beyond, "next", "left").select("id", *sums)


def _is_stop(item: Column, level: int) -> Column:
    return F.pmod(F.xxhash64(item, F.lit(level)), F.lit(STOP_EVERY)) == 0


def _jumped(items: DataFrame, values: Sequence[str], level: int) -> DataFrame:
    """Items whose ``next`` is a stop or the end, with the sums of all items before it."""
    on_way = F.col("next").isNotNull() & ~_is_stop(F.col("next"), level)
    while not items.where(on_way).isEmpty():
        passed = items.where(~_is_stop(F.col("id"), level)).select(
            F.col("id").alias("next"), F.col("next").alias("far"), *(F.col(v).alias(f"passed_{v}") for v in values)
        )
        sums = [(F.col(v) + F.coalesce(f"passed_{v}", F.lit(0))).alias(v) for v in values]
        # Stops aren't among the passed items, so those that have arrived stay where they are.
        ahead = F.when(on_way, F.col("far")).otherwise(F.col("next")).alias("next")
        items = stored(items.join(passed, "next", "left").select("id", ahead, *sums), "list_sums")
    return items


def _walked(items: pa.Table, values: Sequence[str]) -> pa.Table:
    """The same sums for a list that fits one task, from its end to its start."""
    ids, following = items["id"].to_pylist(), items["next"].to_pylist()
    before = {follower: place for place, follower in enumerate(following)}
    order, place = [], before.get(None)
    while place is not None:
        order.append(place)
        place = before.get(ids[place])
    backwards = items.drop_columns("next").take(order)
    for value in values:
        backwards = backwards.set_column(
            backwards.column_names.index(value), value, pc.cumulative_sum(backwards[value])
        )
    return backwards
