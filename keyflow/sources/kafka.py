"""Message-topic sources.

``read_topic`` subscribes to a topic on a broker through Spark's Kafka source
when servers are given.  Without servers it replays a stored topic: a table in
the broker's record layout (``key, value, topic, partition, offset,
timestamp, timestampType``), read as a file stream, so the same jobs run on
archived topics and in environments without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.tables import SCHEMAS, stream_location


def read_topic(
    spark: SparkSession,
    topic: str,
    servers: str | None = None,
    stored_path: str | None = None,
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
) -> DataFrame:
    """Stream of one topic's records in the broker's record layout."""
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if group_id_prefix:
            reader = reader.option("groupIdPrefix", group_id_prefix)
        return reader.load()
    if not stored_path:
        raise ValueError("give broker servers or the path of a stored topic")
    records = spark.readStream.schema(SCHEMAS["topic_records"]).parquet(stream_location(stored_path))
    return records.where(F.col("topic") == F.lit(topic))


def value_text(value: Column | str = "value") -> Column:
    """A record value as UTF-8 text; each malformed byte sequence becomes U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))
