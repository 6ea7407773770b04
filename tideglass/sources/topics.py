"""Stream topics from Kafka or a folder, using the ``topic_records`` schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from tideglass.session import shuffle_partitions
from tideglass.sources.tables import (
    TriggerConfig,
    repartition_if_small,
    stream_table,
    table_path,
)

# Writer options for a topic folder: one JSON object per line, with null fields included.
TOPIC_FORMAT = {
    "format": "json",
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class TopicSource:
    """The source of a topic: Kafka, a topic folder or, by default, the ``topic_records`` table."""

    kafka_servers: str | None = None
    topic_dir: str | None = None

    def stream(
        self, spark: SparkSession, data_dir: str, topic: str, trigger: TriggerConfig
    ) -> DataFrame:
        """Stream records from the earliest offset, repartitioned for parsing if needed."""
        if self.kafka_servers:
            return _read_kafka_records(spark, self.kafka_servers, topic)
        if self.topic_dir:
            reader = spark.readStream.options(**trigger.source_options())
            records = _read_folder_records(reader, self.topic_dir, topic)
        else:
            records = stream_table(spark, data_dir, "topic_records", trigger)
        path = self.topic_dir or table_path(data_dir, "topic_records")
        return repartition_if_small(records, path, "partition_no", "record_offset")


def _read_kafka_records(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Allows a skewed topic partition to be split across several tasks.
        "minPartitions": shuffle_partitions(spark),
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_records`` schema."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def _read_folder_records(
    reader: DataStreamReader, folder: str, topic: str
) -> DataFrame:
    """Read a folder that a feed is published to. A record's message id serves as its offset."""
    lines = reader.text(folder, recursiveFileLookup=True)
    metadata = from_json(
        "value", "message_id bigint, state_no bigint, received_at timestamp"
    )
    return lines.select(
        lit(topic).alias("topic"),
        zeroifnull(metadata.state_no).alias("partition_no"),
        metadata.message_id.alias("record_offset"),
        metadata.received_at.alias("received_at"),
        col("value").alias("payload"),
    )
