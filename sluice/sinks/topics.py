"""Writing records to a Kafka topic (needs Spark's Kafka connector on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                **options: str):
    """Write ``key``/``value`` binary columns to ``topic``; a stream is started and returned.

    Spark's Kafka producer is at-least-once; give each record a stable key
    (its source position) so consumers can drop repeats.
    """
    cols = [c for c in ("key", "value", "headers", "partition") if c in records.columns]
    out = records.select(*cols)
    if out.isStreaming:
        w = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).option("checkpointLocation", checkpoint))
        for k, v in options.items():
            w = w.option(k, v)
        return w.start()
    w = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in options.items():
        w = w.option(k, v)
    w.save()
    return None
