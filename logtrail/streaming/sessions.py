"""Session traces kept current while audit lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtrail.operators import audit as A
from logtrail.operators import sessions as SE
from logtrail.streaming.common import kept, read_batches, write_batch

EVENT = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("epoch_ms", T.LongType()),
                      T.StructField("serial", T.LongType()), T.StructField("type", T.StringType())])


TRACE = T.StructType([T.StructField("session_id", T.StringType()), T.StructField("events", T.StringType())])


def start_session_trace_stream(lines: DataFrame, state: str, results: str, quarantine: str, checkpoint: str,
                               name: str = "session-traces", available_now: bool = True) -> StreamingQuery:
    """Keep the traces of all good lines so far under ``results``, bad lines under ``quarantine``.

    A micro-batch adds its session events to those under ``state`` and then writes the whole traces of the
    sessions that it has events of; the others stay as they are.  A replayed batch overwrites its folders,
    so stops and restarts neither lose nor repeat a line.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        records = A.audit_event_time(A.audit_records(batch)).withColumn("reason", SE.reject_reason())
        with kept(records) as flagged:
            write_batch(flagged.filter("reason IS NOT NULL").select("line_id", "value", "reason"), quarantine, batch_id)
            events = SE.trace_events(flagged.filter("reason IS NULL"))
            write_batch(events.select(*EVENT.names), state, batch_id)
        spark = batch.sparkSession
        # Events of later batches can be there when an old batch is replayed; they belong to later traces.
        so_far = read_batches(spark, state, EVENT, before=batch_id + 1)
        touched = so_far.filter(F.col("batch") == batch_id).select("session_id").distinct()
        write_batch(SE.join_traces(so_far.join(touched, "session_id", "left_semi")), results, batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_session_traces(spark: SparkSession, results: str) -> DataFrame:
    """``session_id`` and ``events`` of all lines so far: each session's newest trace."""
    return read_batches(spark, results, TRACE).groupBy("session_id").agg(F.max_by("events", "batch").alias("events"))
