"""Syslog envelopes routed to documents as they arrive, each line written once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtrail.operators import syslog as SY
from logtrail.sinks.documents import DocumentStore
from logtrail.streaming.common import kept, write_batch


def start_syslog_document_stream(lines: DataFrame, store: DocumentStore, quarantine: str, checkpoint: str,
                                 year: int = SY.DEFAULT_YEAR, name: str = "syslog-documents",
                                 available_now: bool = True) -> StreamingQuery:
    """Route each streamed envelope to its delivery target, or quarantine it.

    A micro-batch writes its documents as one run named after the batch id
    and its rejects to its own quarantine folder, both overwritten on replay,
    so a restart never loses or repeats a line.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        with kept(SY.classify_envelopes(batch)) as classified:
            write_batch(classified.filter("reason IS NOT NULL").select("received_at", "value", "reason"), quarantine, batch_id)
            docs = SY.with_timestamp(classified.filter("reason IS NULL"), year)
            store.write_run(docs.select(*SY.DOCUMENT_FIELDS), F.col("delivery"), f"{name}-{batch_id:012d}")

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
