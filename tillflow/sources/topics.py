"""Topics backed by a Kafka broker or by a Parquet directory with the same message schema.

A location is one of

* ``kafka://host:port[,host:port]/topic``,
* ``kafka+sasl://host:port/topic``, using TLS and authenticated with the secrets ``api-key`` and ``api-secret``,
* any other path, for a directory of messages or the bronze directory that a topic was ingested into.

Kafka connector options go in the query string, e.g. ``kafka://broker:9092/orders?maxOffsetsPerTrigger=1000000``.
"""

from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from tillflow.operators.columns import conform_to_schema, look_up
from tillflow.schemas import MESSAGE, TEXT, build_schema
from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.folders import Folder
from tillflow.sources.secrets import read_secret

LOGIN_MODULE_SETTING = "spark.tillflow.kafka.loginModule"
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# Maps Kafka connector columns to message schema columns.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
}


class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._url = urlsplit(location)
        self.name = self._url.path.strip("/")
        if not self._url.netloc or not self.name or "@" in self._url.netloc:
            raise ValueError(
                "a broker location has the form kafka://host:port/topic and holds no credentials"
            )

    def stream(self, in_parts: bool = False) -> DataFrame:
        """Stream from the earliest offsets. ``in_parts`` is ignored; use connector options to limit batch size."""
        return self._stream("earliest")

    def stream_from_end(
        self, checkpoint: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Stream from the latest offsets as of the first run. The connector saves them in the checkpoint."""
        if as_of is not None:
            raise ValueError(
                "a broker knows only its present end; use the connector's startingTimestamp instead"
            )
        return self._stream("latest")

    def publish(self, df: DataFrame) -> None:
        """Send ``topic``, ``msg_key`` and ``msg_value``, blocking until the broker acknowledges every record."""
        kafka_df = df.select(
            "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        kafka_df.write.format("kafka").options(
            **{"kafka.acks": "all"} | self.connection_options()
        ).save()

    def connection_options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self._url.netloc}
        if self._url.scheme == "kafka+sasl":
            login_module = self.spark.conf.get(
                LOGIN_MODULE_SETTING, _PLAIN_LOGIN_MODULE
            )
            user, password = (
                _quote_jaas_value(read_secret(self.spark, name))
                for name in ("api-key", "api-secret")
            )
            options |= {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": f"{login_module} required username={user} password={password};",
            }
        return options | dict(parse_qsl(self._url.query))

    def stream_options(self, starting_offsets: str) -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # Skip offsets deleted by retention; the offset gap report detects them afterwards.
            "failOnDataLoss": "false",
            # Split large offset ranges across tasks, so that a skewed partition does not become a bottleneck.
            "maxRecordsPerPartition": "1000000",
        }
        return options | self.connection_options()

    def _stream(self, starting_offsets: str) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(starting_offsets))
            .load()
        )


class FolderTopic:
    """A Parquet-backed topic named after its directory: an export, a bronze directory, or a broker substitute."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.name = location.rstrip("/").rpartition("/")[2]
        self._folder = Folder(spark, location, build_schema(MESSAGE, raw_event=TEXT))

    def read(self) -> DataFrame:
        return _to_messages(self._folder.existing().read())

    def stream(self, in_parts: bool = False) -> DataFrame:
        """Stream all existing and future messages."""
        return _to_messages(self._folder.stream(in_parts))

    def stream_from_end(
        self, checkpoint: str, as_of: datetime | None = None
    ) -> DataFrame:
        """Stream messages after each partition's end offset, as of the first run or ``as_of``."""
        fs = HadoopFileSystem(self.spark, checkpoint)
        offsets_path = f"{checkpoint}/skipped_offsets.json"
        if not fs.exists(offsets_path):
            fs.create_json(offsets_path, list(self.end_offsets(as_of).items()))
        last_skipped_offset = look_up(
            dict(fs.read_json(offsets_path)), col("msg_partition")
        )
        return self.stream(in_parts=True).filter(
            coalesce(col("msg_offset") > last_skipped_offset, lit(True))
        )

    def end_offsets(self, as_of: datetime | None = None) -> dict[int, int]:
        """Return the maximum offset per partition, optionally considering only messages sent before ``as_of``."""
        messages_df = self._folder.read()
        if as_of is not None:
            messages_df = messages_df.filter(col("msg_timestamp") < lit(as_of))
        return dict(
            messages_df.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
        )

    def publish(self, df: DataFrame) -> None:
        """Append ``topic``, ``msg_key`` and ``msg_value``. Each task extends one topic partition to avoid a shuffle."""
        row_index = monotonically_increasing_id() - shiftleft(
            col("msg_partition").cast("long"), 33
        )
        base_offset = coalesce(
            look_up(self.end_offsets(), col("msg_partition")).cast("long") + 1, lit(0)
        )
        partitioned_df = df.withColumn("msg_partition", spark_partition_id())
        Folder(self.spark, self._folder.path, MESSAGE).append(
            partitioned_df.withColumns(
                {
                    "msg_offset": base_offset + row_index,
                    "msg_timestamp": current_timestamp(),
                }
            )
        )


def open_topic(spark: SparkSession, location: str) -> KafkaTopic | FolderTopic:
    is_kafka = urlsplit(location).scheme in ("kafka", "kafka+sasl")
    return KafkaTopic(spark, location) if is_kafka else FolderTopic(spark, location)


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the message schema."""
    return conform_to_schema(df.withColumnsRenamed(_KAFKA_COLUMNS), MESSAGE)


def _to_messages(df: DataFrame) -> DataFrame:
    """Convert stored rows to messages. Bronze rows have no key and store the payload as a string in ``raw_event``."""
    return df.withColumn(
        "msg_value", coalesce("msg_value", col("raw_event").cast("binary"))
    ).drop("raw_event")


def _quote_jaas_value(secret: str) -> str:
    return '"' + secret.replace("\\", "\\\\").replace('"', '\\"') + '"'
