"""JSON-lines log files dropped into a landing folder.

Files are read in splits, so that no task holds a whole one; lines get their
numbers from the lines counted in the splits before.  Lines end at line
feeds, which are left out, and a final line feed does not start an empty line.
Undecodable bytes become U+FFFD.  Batch reads give path, modified, line_no and
line; streams give what ``number_lines`` turns into that, batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDING_GLOB = "*.jsonl"


def _split_lines(text: DataFrame) -> DataFrame:
    """Lines of Spark's text source with their file and the place where their split of it starts."""
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        (F.octet_length("value") + 1).alias("bytes"),
        F.make_valid_utf8("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines by split to lines by number; a split's lines must stand together, in order, as they are read.

    Spark takes a byte order mark off the start of a file.  Such a file has
    more bytes than its lines, and its first line gets the mark back.
    """
    placed = lines.withColumn("_at", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_lines"), F.sum("bytes").alias("_bytes")
    )
    of_file = Window.partitionBy("path")
    earlier = of_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path",
        "split",
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.sum("_bytes").over(of_file).alias("_read"),
    )
    line_no = (F.col("_at") + F.col("_shift")).cast("int")
    # The last line may lack its line feed, so one byte less than the mark's three is missing.
    marked = (line_no == 1) & (F.col("size") - F.col("_read") >= 2)
    line = F.when(marked, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return placed.join(splits, ["path", "split"]).select(
        "path", "modified", line_no.alias("line_no"), line.alias("line")
    )


def read_landing(spark: SparkSession, folder: str, glob: str = LANDING_GLOB) -> DataFrame:
    """All landed files under ``folder`` (recursively) as lines."""
    text = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return number_lines(_split_lines(text))


def read_landing_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 100, glob: str = LANDING_GLOB
) -> DataFrame:
    """Landed files as a stream: all of a file enters at once, oldest modification time first.

    The file source records processed paths in the checkpoint, so no path
    is read twice across restarts.
    """
    text = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    return _split_lines(text)
