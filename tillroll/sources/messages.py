"""Sources of raw sale messages: the live topic, or a stored copy of it.

Rows are message records ``(topic, partition, offset, timestamp, key, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import MESSAGES
from tillroll.sources.tables import read_table

TASK_BYTES = 32 << 20  # of payload, parsed by one task


def parse_tasks(messages: DataFrame) -> int:
    """How many tasks should parse these messages: one per core, or more if they would get too much payload."""
    payload = messages.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    return max(messages.sparkSession.sparkContext.defaultParallelism, payload // TASK_BYTES + 1)


def spread(messages: DataFrame) -> DataFrame:
    """Spread messages evenly over tasks that parse a bounded amount of payload each.

    Payload parsing is CPU-bound. How a scan is split says little about it: the
    row groups of a stored topic copy compress well, and one of them goes to one
    task however many splits its file has.
    """
    return messages.repartition(parse_tasks(messages))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic copy ``sale_messages`` as a batch, spread for parsing."""
    return spread(read_table(spark, tables_dir, "sale_messages"))


def read_message_stream(spark: SparkSession, source: str = "parquet", path: str | None = None, options: dict | None = None) -> DataFrame:
    """The sale topic as a stream, from its earliest offset.

    ``source="kafka"`` subscribes through the Kafka connector; ``options``
    carries ``kafka.bootstrap.servers``, ``subscribe`` and any security
    settings (for example ``kafka.security.protocol=SASL_SSL`` with a JAAS
    config). Any other source reads files already holding message records
    (for example a stored copy of the topic) with the message schema.
    """
    options = dict(options or {})
    if source == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**options).load()
    reader = spark.readStream.schema(MESSAGES).options(**options)
    return reader.format(source).load(path)
