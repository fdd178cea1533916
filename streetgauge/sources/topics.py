"""Topics of ``(msg_id, msg_key, msg_value)`` messages, backed by Kafka or a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.types import StructType

from streetgauge import schemas
from streetgauge.functions.messages import message_id
from streetgauge.sources.files import Folder, resolve_delivery_name

_KAFKA_PREFIX = "kafka://"


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under a folder, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def publish_to_folder(
    df: DataFrame, path: str, schema: str, delivery: str | None = None
) -> None:
    """Atomically append rows to a folder for :func:`stream_folder` to read. Idempotent per named delivery."""
    folder = Folder(df.sparkSession, path)
    name = f"delivery-{resolve_delivery_name(delivery)}"
    if folder.exists(name):
        return
    with folder.staging() as staging_dir:
        df.to(StructType.fromDDL(schema)).write.parquet(
            folder / staging_dir, mode="append"
        )
        folder.rename(staging_dir, name)


class FolderTopic:
    """A topic stored as Parquet files. A named delivery is published exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def create(self) -> None:
        """Create the topic folder, so that consumers can start before the first message arrives."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Read all stored messages."""
        return self.spark.read.schema(schemas.TOPIC).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages, reading at most ``batch_size`` files per micro-batch."""
        return stream_folder(self.spark, self.folder.path, schemas.TOPIC, batch_size)

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        """Append messages atomically."""
        publish_to_folder(messages_df, self.folder.path, schemas.TOPIC, delivery)


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers}

    def create(self) -> None:
        """Do nothing, as Kafka topics are created on the broker."""

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return parse_kafka_records(
            self.spark.read.load(format="kafka", subscribe=self.name, **self.options)
        )

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages, reading at most ``batch_size`` per micro-batch."""
        reader = self.spark.readStream.options(
            subscribe=self.name, startingOffsets="earliest", **self.options
        )
        if batch_size:
            reader = reader.option("maxOffsetsPerTrigger", batch_size)
        return parse_kafka_records(reader.load(format="kafka"))

    def publish(self, messages_df: DataFrame, delivery: str | None = None) -> None:
        """Publish messages. ``delivery`` is ignored because Kafka cannot deduplicate a retried batch."""
        records_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records_df.write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose ids sort by Kafka timestamp, partition and offset."""
    return records_df.select(
        message_id(unix_millis("timestamp"), col("partition"), col("offset")).alias(
            "msg_id"
        ),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def open_topic(spark: SparkSession, location: str) -> FolderTopic | KafkaTopic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/topic``, or a folder topic for any other location."""
    if not location.startswith(_KAFKA_PREFIX):
        return FolderTopic(spark, location)
    bootstrap_servers, _, name = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {location!r}")
    return KafkaTopic(spark, bootstrap_servers, name)
