"""Streaming sources for store messages: ``message_id``, ``store``, ``sent_at``, ``arrived_at`` and ``payload``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, xxhash64

from weekledger.functions.casts import parse_integer
from weekledger.sources.datasets import SCHEMAS
from weekledger.sources.storage import escape_glob

MAX_BATCH_BYTES = 8 << 30
# Estimated message size, needed because the Kafka source limits micro-batches by message count.
_BYTES_PER_MESSAGE = 256


def stream_feed_files(
    spark: SparkSession, location: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream messages from Parquet files in a directory tree."""
    reader = spark.readStream.schema(SCHEMAS["feed_messages"]).option(
        "recursiveFileLookup", True
    )
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(
        escape_glob(location)
    )


def stream_feed_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.options(
        subscribe=topic, startingOffsets="earliest", includeHeaders=True
    )
    reader = reader.option(
        "maxOffsetsPerTrigger", max(1, max_batch_bytes // _BYTES_PER_MESSAGE)
    )
    return parse_kafka_records(
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .load()
    )


def _get_header(name: str) -> Column:
    return get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Parse Kafka records into messages. The key holds the store; the headers hold ``message_id`` and ``sent_at``.

    A record without an ID falls back to a hash of its topic, partition and offset.
    """
    fallback_id = xxhash64("topic", "partition", "offset")
    return records_df.select(
        coalesce(parse_integer(_get_header("message_id"), "bigint"), fallback_id).alias(
            "message_id"
        ),
        parse_integer(col("key").cast("string"), "bigint").alias("store"),
        _get_header("sent_at").try_cast("timestamp_ntz").alias("sent_at"),
        expr(
            "timestampadd(MICROSECOND, unix_micros(timestamp), TIMESTAMP_NTZ '1970-01-01')"
        ).alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )
