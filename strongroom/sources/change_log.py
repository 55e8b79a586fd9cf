"""Read the change log from files or Kafka, with one row per broker message delivery."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.measures import EPOCH
from strongroom.functions.sql import timestamp_literal
from strongroom.sources.exports import DEFAULT_BATCH_BYTES, stream_parquet

# Topic prefix of the shop's CDC connectors. Topics without it belong to other systems.
DEFAULT_TOPIC_PREFIX = "postgres-master"
TOPIC_PREFIX_SETTING = "spark.strongroom.topicPrefix"

LOG_DDL = (
    "topic string, partition_id int, log_offset bigint, broker_ts timestamp_ntz, "
    "message_key string, message_value string"
)
MESSAGE_ID_COLUMNS = ("topic", "partition_id", "log_offset")
LOG_COLUMNS = (*MESSAGE_ID_COLUMNS, "broker_ts", "message_key", "message_value")
ARRIVAL_ORDER = ("broker_ts", *MESSAGE_ID_COLUMNS)


def get_topic_prefix(spark: SparkSession) -> str:
    return spark.conf.get(TOPIC_PREFIX_SETTING, DEFAULT_TOPIC_PREFIX)


def get_change_log_path(data_dir: str) -> str:
    return f"{data_dir}/change_events.parquet"


def read_change_log(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Read the full change log or, for incremental runs, the rows with ``broker_ts >= since``."""
    change_log = spark.read.schema(LOG_DDL).parquet(get_change_log_path(data_dir))
    return (
        change_log.filter(f"broker_ts >= {timestamp_literal(since)}")
        if since
        else change_log
    )


def split_by_arrival(
    change_log: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the log by broker timestamp into rows before ``cutoff`` and rows at or after it."""
    return change_log.filter(
        f"broker_ts < {timestamp_literal(cutoff)}"
    ), change_log.filter(f"broker_ts >= {timestamp_literal(cutoff)}")


def stream_change_log(
    spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the change log files, starting with the oldest and picking up new arrivals."""
    return stream_parquet(spark, get_change_log_path(data_dir), LOG_DDL, batch_bytes)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the change log schema, with the broker timestamp in UTC."""
    return records.selectExpr(
        "topic",
        "partition AS partition_id",
        "offset AS log_offset",
        f"timestampadd(MICROSECOND, unix_micros(timestamp), {EPOCH}) AS broker_ts",
        "CAST(key AS STRING) AS message_key",
        "CAST(value AS STRING) AS message_value",
    )


def stream_broker(
    spark: SparkSession,
    broker: str | DataFrame,
    max_offsets_per_trigger: int = 50_000_000,
) -> DataFrame:
    """Stream all of the shop's topics from their earliest offsets.

    ``broker`` is either the Kafka bootstrap servers (requires spark-sql-kafka) or a streaming
    DataFrame of Kafka records.
    """
    if isinstance(broker, DataFrame):
        return from_kafka_records(broker)
    reader = spark.readStream.format("kafka").options(
        subscribePattern=f"{re.escape(get_topic_prefix(spark))}.*",
        startingOffsets="earliest",
        maxOffsetsPerTrigger=max_offsets_per_trigger,
        minPartitions=spark.sparkContext.defaultParallelism,
    )
    return from_kafka_records(reader.option("kafka.bootstrap.servers", broker).load())


def stream_changes(
    spark: SparkSession, data_dir: str, broker: str | DataFrame | None
) -> DataFrame:
    """Stream changes from ``broker`` if given, otherwise from the files in ``data_dir``."""
    return (
        stream_change_log(spark, data_dir)
        if broker is None
        else stream_broker(spark, broker)
    )
