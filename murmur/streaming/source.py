"""Reading a topic as an unbounded stream.

Records from Kafka and from a landing folder are normalised to one layout:
``topic, kafka_partition, kafka_offset, kafka_ts, record_key, value`` plus, for
landed records, ``record_id`` and ``batch_id``. Back-pressure is a per-trigger
cap: offsets for Kafka (``maxOffsetsPerTrigger``), files or bytes for a landing folder
(``maxFilesPerTrigger``, ``maxBytesPerTrigger``).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Layout of records landed from a topic.
LANDED_RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("record_key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("batch_id", LongType()),
    ]
)

# Kafka numbers records within a partition only; this id follows from a record's position.
RECORD_ID = "xxhash64(topic, partition, offset) AS record_id"

# Micro-batch cap of the main job: 100 messages per trigger.
DEFAULT_MAX_PER_TRIGGER = 100


@dataclass(frozen=True)
class TopicSource:
    """A topic to read as a stream.

    ``format="kafka"`` reads a Kafka topic (``options`` carry ``kafka.*`` settings and
    ``subscribe``; the first start begins at ``startingOffsets``, default latest).
    Any other format reads landed record files under ``path`` with the landed
    layout, ``max_files_per_trigger`` files per micro-batch or, when it is set,
    ``max_bytes_per_trigger`` bytes of files.
    """

    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None
    max_offsets_per_trigger: int | None = DEFAULT_MAX_PER_TRIGGER
    max_files_per_trigger: int | None = 1
    max_bytes_per_trigger: int | None = None
    schema: StructType = LANDED_RECORD_SCHEMA

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.format == "kafka":
            r = spark.readStream.format("kafka").option("startingOffsets", "latest").options(**self.options)
            if self.max_offsets_per_trigger:
                r = r.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
            df = r.load()
            return df.select(
                F.expr(RECORD_ID),
                "topic",
                F.col("partition").alias("kafka_partition"),
                F.col("offset").alias("kafka_offset"),
                F.col("timestamp").alias("kafka_ts"),
                F.col("key").alias("record_key"),
                "value",
            )
        if not self.path:
            raise ValueError("a landing-folder topic source needs a path")
        r = spark.readStream.format(self.format).schema(self.schema).options(**self.options)
        if self.max_bytes_per_trigger:
            r = r.option("maxBytesPerTrigger", str(self.max_bytes_per_trigger))
        elif self.max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return r.load(self.path)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """The same records as a bounded batch (for backfills and checks)."""
        if self.format == "kafka":
            df = spark.read.format("kafka").option("startingOffsets", "earliest").options(**self.options).load()
            return df.select(
                F.expr(RECORD_ID),
                "topic",
                F.col("partition").alias("kafka_partition"),
                F.col("offset").alias("kafka_offset"),
                F.col("timestamp").alias("kafka_ts"),
                F.col("key").alias("record_key"),
                "value",
            )
        return spark.read.format(self.format).schema(self.schema).options(**self.options).load(self.path)
