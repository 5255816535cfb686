"""Landed JSON-lines log files: typing, rejects, duplicate files and topic backfill.

Input rows are (path, modified, line_no, line), one per line of a file in
the landing folder, as ``sources.landing`` reads them.  Lines are typed by
the same rules as topic messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions import wire
from accessflow.operators import records

LINE_COLUMNS = ("path", "line_no")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Lines with typed fields and, for unusable ones, a reason (blank, not_object, no_event_time)."""
    staged = lines.select(*LINE_COLUMNS, "line", wire.strip_line("line").alias("_clean"))
    decoded = records.decode_json_text(
        staged, F.col("_clean"), [*LINE_COLUMNS, "line", "_clean"]
    )
    reason = (
        F.when(F.btrim(F.col("_clean"), F.lit(wire.JSON_WHITESPACE)) == "", F.lit("blank"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("event_time").isNull(), F.lit("no_event_time"))
    )
    return decoded.withColumn("reason", reason).drop("_is_object")


def landed_files_ingest(lines: DataFrame) -> DataFrame:
    """Typed rows of landed lines: path, line_no and the eight typed fields."""
    return (
        decode_lines(lines)
        .where(F.col("reason").isNull())
        .select(*LINE_COLUMNS, *records.TYPED_COLUMNS)
    )


def landed_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become typed records, with the reason and the raw line."""
    return (
        decode_lines(lines)
        .where(F.col("reason").isNotNull())
        .select(*LINE_COLUMNS, "reason", "line")
    )


def landed_files_to_topic(lines: DataFrame) -> DataFrame:
    """Usable lines as wire messages: path, line_no and the cleaned line as UTF-8 bytes."""
    return (
        decode_lines(lines)
        .where(F.col("reason").isNull())
        .select(*LINE_COLUMNS, F.encode("_clean", "UTF-8").alias("value"))
    )


def landed_duplicate_files(lines: DataFrame) -> DataFrame:
    """Files repeating the full content of an earlier file, with the original's path.

    A file's content is fingerprinted without gathering its lines: line
    count plus two independent sums of per-line hashes of (line_no, line).
    Files sharing a fingerprint are then verified line by line with a join,
    so the result is exact.  The original of a group is the file with the
    earliest modified time, ties to the smallest path.
    """
    rows = lines.select("path", "modified", "line_no", "line")
    h1 = F.pmod(F.xxhash64("line_no", "line"), F.lit(2147483647))
    h2 = F.pmod(F.hash("line", "line_no").cast("bigint"), F.lit(2147483647))
    files = rows.groupBy("path").agg(
        F.min("modified").alias("modified"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    )
    fingerprint = ["lines", "_h1", "_h2"]
    originals = files.groupBy(*fingerprint).agg(
        F.min_by("path", F.struct("modified", "path")).alias("original_path"),
        F.count(F.lit(1)).alias("_files"),
    ).where(F.col("_files") > 1)
    candidates = files.join(originals, fingerprint).where(F.col("path") != F.col("original_path"))
    pairs = candidates.select("path", "original_path", "lines")
    mine = rows.select("path", "line_no", "line")
    originals_only = rows.join(
        pairs.select(F.col("original_path").alias("path")).distinct(), "path", "left_semi"
    )
    theirs = originals_only.select(
        F.col("path").alias("original_path"), "line_no", F.col("line").alias("_orig_line")
    )
    mismatched = (
        pairs.join(mine, "path")
        .join(theirs, ["original_path", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("_orig_line")))
        .select("path")
        .distinct()
    )
    return pairs.join(mismatched, "path", "left_anti").select(
        "path", "original_path", F.col("lines").cast("bigint")
    )


# Reference SQL (DuckDB) for the landed-file jobs, used by tests.
LANDED_TEXT_SQL = r"""
  SELECT path, line_no, line,
    regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', '') AS _txt
  FROM landed_lines"""

LANDED_TYPED_CTE_SQL = records.typed_log_cte(LANDED_TEXT_SQL, "path, line_no")

LANDED_FILES_INGEST_SQL = LANDED_TYPED_CTE_SQL + """
SELECT path, line_no, server, client_ip, method, status, request_time, host, country, event_time
FROM typed_log
"""

LANDED_BAD_LINES_SQL = LANDED_TYPED_CTE_SQL + r"""
SELECT m.path, m.line_no,
  CASE WHEN regexp_matches(m._txt, '^[ \t\r\n]*$') THEN 'blank'
       WHEN d._j IS NULL THEN 'not_object' ELSE 'no_event_time' END AS reason,
  m.line
FROM _msg m JOIN _doc d ON m.path = d.path AND m.line_no = d.line_no
LEFT JOIN typed_log t ON m.path = t.path AND m.line_no = t.line_no
WHERE t.path IS NULL
"""

LANDED_CLIENT_BURSTS_SQL = LANDED_TYPED_CTE_SQL + """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 20) AS window_end, client_ip,
  count(*) AS request_count
FROM (SELECT client_ip, event_sec - i AS s FROM typed_log, range(20) r(i))
GROUP BY s, client_ip HAVING count(*) > 10
"""

LANDED_DUPLICATE_FILES_SQL = """
WITH f AS (
  SELECT path, min(modified) AS modified, count(*) AS lines,
    string_agg(CAST(line_no AS VARCHAR) || ':' || CAST(length(line) AS VARCHAR) || ':' || line, chr(10)
      ORDER BY line_no) AS content
  FROM landed_lines GROUP BY path),
g AS (
  SELECT *, first(path ORDER BY modified, path) OVER (PARTITION BY content) AS original_path,
    count(*) OVER (PARTITION BY content) AS n
  FROM f)
SELECT path, original_path, lines FROM g WHERE n > 1 AND path <> original_path
"""
