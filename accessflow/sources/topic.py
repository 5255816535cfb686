"""Message topics: Kafka when a broker is deployed, a Parquet folder otherwise.

Both expose the same columns (key, value, topic, partition, offset,
timestamp), so every operator and streaming job is written once against
that envelope.  The folder-backed topic appends one or more Parquet
segment files per publish; a file stream over it delivers segments in the
order they were written, which is how replays and tests drive several
micro-batches without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def kafka_reader(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataStreamReader:
    """A Kafka stream reader subscribed to ``topic``, replaying it from the start on first run.

    Needs the ``spark-sql-kafka-0-10`` package matching the Spark version.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    return kafka_reader(spark, bootstrap_servers, topic, **options).load()


def kafka_writer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``format("kafka")`` sinks publishing unkeyed messages to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``value`` column of a batch DataFrame to a Kafka topic, without a key."""
    df.select("value").write.format("kafka").options(
        **kafka_writer_options(bootstrap_servers, topic)
    ).save()


def read_file_topic_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the messages of a folder-backed topic, oldest segment first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def spread_over_cores(messages: DataFrame, offsets_a_block: int = 1024) -> DataFrame:
    """Deal the messages of each micro-batch to all cores, whatever number of tasks reads them.

    Blocks of neighbouring offsets stay together, so that counts per window
    are still mostly added up before they are shuffled.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    block = F.floor(F.col("offset") / offsets_a_block)
    return messages.repartition(cores, "topic", "partition", block)


def publish_file_topic(messages: DataFrame, folder: str, segments: int = 1) -> None:
    """Append messages to a folder-backed topic as ``segments`` Parquet files.

    Segments are ranges of (timestamp, partition, offset), so each topic
    partition stays in offset order across segments.  Tasks finish them in any
    order; they are dated in theirs afterwards, as streams read them by date.
    """
    before = {path.getName() for path, _ in _segment_files(messages.sparkSession, folder)}
    envelope = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )
    (
        envelope.repartitionByRange(segments, "timestamp", "partition", "offset")
        .sortWithinPartitions("timestamp", "partition", "offset")
        .write.mode("append")
        .parquet(folder)
    )
    written = [x for x in _segment_files(messages.sparkSession, folder) if x[0].getName() not in before]
    last = max((modified for _, modified in written), default=0)
    storage = _storage(messages.sparkSession, folder)
    for i, (path, _) in enumerate(sorted(written, key=lambda x: x[0].getName())):
        storage.setTimes(path, last + i, -1)


def _storage(spark: SparkSession, folder: str):
    return spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())


def _segment_files(spark: SparkSession, folder: str) -> list[tuple]:
    """Path and modification time (ms) of every segment in the folder."""
    storage, root = _storage(spark, folder), spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not storage.exists(root):
        return []
    files = [(status.getPath(), status.getModificationTime()) for status in storage.listStatus(root)]
    return [(path, modified) for path, modified in files if path.getName().startswith("part-")]
