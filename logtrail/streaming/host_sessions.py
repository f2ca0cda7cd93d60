"""Session traces per host, kept current by streaming state per session.

A session id counts on its host only, so a session's events are few and fit into
its state.  A batch updates the sessions that it has lines of and touches no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtrail.operators import audit as A
from logtrail.operators import sessions as SE
from logtrail.streaming.common import read_batches, write_batch

TRACE = T.StructType([T.StructField("node", T.StringType()), T.StructField("session_id", T.StringType()),
                      T.StructField("events", T.StringType()), T.StructField("event_count", T.LongType())])


def start_host_session_stream(lines: DataFrame, results: str, checkpoint: str, name: str = "host-sessions",
                              available_now: bool = True) -> StreamingQuery:
    """Write the new trace of every session that a batch has lines of under ``results``.

    Late lines take their place by event time.  Bad lines and the unset session id are left out.
    A replayed batch overwrites its own folder, so stops and restarts neither lose nor repeat a line.
    """
    records = A.audit_event_time(A.audit_records(lines)).filter(SE.reject_reason().isNull())
    events = SE.trace_events(records).filter(F.col("session_id") != A.UNSET_ID)
    ordered = F.sort_array(F.collect_list(F.struct(*SE.EVENT_ORDER)))
    traces = (events.groupBy("node", "session_id").agg(ordered.alias("rows"))
              .select("node", "session_id", F.concat(F.lit(" "), F.array_join("rows.type", " ")).alias("events"),
                      F.size("rows").cast("long").alias("event_count")))
    writer = (traces.writeStream.outputMode("update").queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, results, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_reject_stream(lines: DataFrame, quarantine: str, checkpoint: str, name: str = "session-rejects",
                        available_now: bool = True) -> StreamingQuery:
    """Write the lines that have no place in a session trace, with the reason, under ``quarantine``."""
    rejects = SE.session_job_rejects(A.audit_records(lines.filter(SE.possible_reject()))).select("line_id", "value", "reason")
    writer = (rejects.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch, quarantine, batch_id)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_host_sessions(spark: SparkSession, results: str) -> DataFrame:
    """``node, session_id, events, event_count`` as the last batch left each session."""
    newest = F.max_by(F.struct("events", "event_count"), "batch").alias("last")
    return read_batches(spark, results, TRACE).groupBy("node", "session_id").agg(newest).select("node", "session_id", "last.*")
