"""Read records from Kafka or a captured broker log into the bronze schema, and publish to Kafka.

Kafka requires the spark-sql-kafka connector on the classpath.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

BRONZE_SCHEMA = """
    kafka_key string, raw_event string, source_topic string, source_partition int, source_offset bigint,
    source_kafka_timestamp timestamp"""

EARLIEST, LATEST = "earliest", "latest"
BATCH_RECORDS_PER_CORE = 500_000


def from_log(topic_records: DataFrame) -> DataFrame:
    """Map a captured broker log, batch or streaming, to the bronze schema."""
    return topic_records.selectExpr(
        "record_key AS kafka_key",
        "record_value AS raw_event",
        "topic AS source_topic",
        "partition_no AS source_partition",
        "record_offset AS source_offset",
        "broker_time AS source_kafka_timestamp",
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Decode rows from Spark's Kafka source into the bronze schema."""
    return messages.selectExpr(
        "CAST(key AS string) AS kafka_key",
        "CAST(value AS string) AS raw_event",
        "topic AS source_topic",
        "partition AS source_partition",
        "offset AS source_offset",
        "timestamp AS source_kafka_timestamp",
    )


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = EARLIEST,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics. ``starting_offsets`` only applies when the query has no checkpoint.

    Micro-batch size is capped in proportion to the cluster's cores, and a high-volume Kafka partition
    is split across multiple tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE * cores,
        "minPartitions": cores,
    }
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**{**default_options, **(options or {})})
        .load()
    )


def send_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) rows with at-least-once delivery; the silver layer deduplicates them."""
    messages.select("topic", "key", "value").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
