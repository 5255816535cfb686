"""Hourly loads of the typed log table, each of which counts once.

The table is partitioned by event hour and, within it, by the load that
brought the rows: the UTC hour in which they reached the topic.  A late record
thus joins its event hour in a part of its own, and a load touches nothing
that another one has stored.  The partitions are the journal of all loads:
what a load has stored already is not written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessflow.operators import records
from accessflow.plans.workspace import materialize, path_exists

EVENT_HOUR = ("event_date", "event_hour")
LOAD = ("load_date", "load_hour")


def _date_and_hour(time: str, names: tuple[str, str]) -> list[Column]:
    hours = F.floor(F.unix_seconds(time) / 3600)
    return [
        F.date_from_unix_date(F.floor(hours / 24).cast("int")).alias(names[0]),
        F.pmod(hours, F.lit(24)).cast("int").alias(names[1]),
    ]


def _hour_start(names: tuple[str, str]) -> Column:
    return F.timestamp_seconds(F.unix_date(names[0]).cast("bigint") * 86400 + F.col(names[1]) * 3600)


def add_loads(messages: DataFrame, path: str) -> None:
    """Add the typed rows of one or more hours of messages to the table at ``path``.

    Each topic position is stored once.  Only partitions that gain rows are
    written, with the rows they held before, so repeating a load changes no
    file, and a load repeated over more messages adds just the new ones.
    """
    spark, parts = messages.sparkSession, [*EVENT_HOUR, *LOAD]
    typed = records.distinct_positions(records.typed_log(messages, keep=("timestamp",))).select(
        *records.POSITION_COLUMNS,
        *records.TYPED_COLUMNS,
        *_date_and_hour("event_time", EVENT_HOUR),
        *_date_and_hour("timestamp", LOAD),
    )
    rows = typed
    if path_exists(spark, path):
        typed = materialize(typed)
        held = spark.read.schema(typed.schema).parquet(path)
        held = held.join(typed.select(*parts).distinct(), parts, "left_semi").select(*typed.columns)
        new = typed.join(held, [*parts, *records.POSITION_COLUMNS], "left_anti").select(*typed.columns)
        kept = held.join(new.select(*parts).distinct(), parts, "left_semi").select(*typed.columns)
        # Written elsewhere first: partitions can't be replaced while they are read.
        rows = materialize(new.unionByName(kept))
    (
        rows.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def loads_report(spark: SparkSession, path: str) -> DataFrame:
    """Rows that each load added to each event hour, and the rows the hour held right after it.

    Columns: load_hour, hour_start, rows_added, rows_held.  Counts come from
    the files' footers and the partitions' names; no row is read.
    """
    added = spark.read.parquet(path).groupBy(*EVENT_HOUR, *LOAD).agg(F.count(F.lit(1)).alias("rows_added"))
    so_far = Window.partitionBy("hour_start").orderBy("load_hour").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        _hour_start(LOAD).alias("load_hour"), _hour_start(EVENT_HOUR).alias("hour_start"), "rows_added"
    ).withColumn("rows_held", F.sum("rows_added").over(so_far))


# Reference SQL (DuckDB) for the report.
TYPED_LOG_HOURLY_LOADS_SQL = records.TYPED_LOG_CTE_SQL + """
, added AS (
  SELECT date_trunc('hour', "timestamp") AS load_hour, to_timestamp(event_sec // 3600 * 3600) AS hour_start,
    count(DISTINCT (topic, "partition", "offset")) AS rows_added
  FROM typed_log GROUP BY ALL)
SELECT *, CAST(sum(rows_added) OVER (PARTITION BY hour_start ORDER BY load_hour) AS BIGINT) AS rows_held FROM added
"""
