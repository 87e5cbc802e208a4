"""The message topic, backed by Kafka or a folder of Parquet files. Both return ``(seq, sent_at, payload)`` rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import instant_to_local_time
from newsflow.schemas import TOPIC_MESSAGES
from newsflow.sources.dataset import read_rows, stream_rows

_MAX_PARTITIONS = 4096


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder. Batch reads also support an outbox table."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_rows(spark, self.path, TOPIC_MESSAGES)

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic, reading at most ``batch_limit`` files per micro-batch."""
        return stream_rows(spark, self.path, TOPIC_MESSAGES, batch_limit)

    def send(self, messages: DataFrame) -> None:
        messages.select("seq", "sent_at", "payload").write.mode("append").parquet(
            self.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic backed by Kafka. Requires the ``spark-sql-kafka`` package on the cluster."""

    servers: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic, reading at most ``batch_limit`` messages per micro-batch."""
        rate_limit = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self._subscription(), **rate_limit)
            .load()
        )

    def send(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


def open_topic(address: str) -> FolderTopic | KafkaTopic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other address."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, not {address}")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique in the topic and preserves order within each partition."""
    partition = F.when(
        F.col("partition") < _MAX_PARTITIONS, F.col("partition")
    ).otherwise(
        F.raise_error(f"A topic may have at most {_MAX_PARTITIONS} partitions.")
    )
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + partition).alias("seq"),
        instant_to_local_time(F.col("timestamp")).alias("sent_at"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by link, so all versions of an article stay ordered in one partition."""
    return messages.select(F.col("link").alias("key"), F.col("payload").alias("value"))
