"""Convert records from Spark's Kafka source to topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.settings import ARTICLE_TOPIC, INTERACTION_TOPIC

TOPICS = (ARTICLE_TOPIC, INTERACTION_TOPIC)
_MAX_PARTITIONS = 4_096


def to_topic_messages(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``topic_messages`` schema.

    Message IDs are unique and increase with the offset. Messages with the same key share a
    partition, so ordering is preserved for each article.
    """
    position = F.col("offset") * _MAX_PARTITIONS + F.col("partition")
    topic_number = F.array_position(F.lit(list(TOPICS)), F.col("topic"))
    return records.select(
        (position * len(TOPICS) + topic_number).alias("message_id"),
        "topic",
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("sent_at"),
    )
