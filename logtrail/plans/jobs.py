"""The end-to-end jobs: sessions to text, logins to the keyed table, documents to the store.

Each job takes its input as a DataFrame of raw lines (from a line table or
from text files) and a path glob, checks the input before touching any
output, sets bad lines aside, and writes through one of the sinks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.functions.times import utc_day_of_timestamp
from logtrail.operators import audit as A
from logtrail.operators import documents as D
from logtrail.operators import login_repair as LF
from logtrail.operators import logins as L
from logtrail.operators import sales as S
from logtrail.operators import sessions as SE
from logtrail.operators import syslog as SY
from logtrail.operators import timelines as TL
from logtrail.operators.rows import MalformedInputError, keep_where, reject_malformed
from logtrail.session import materialize, scratch_path
from logtrail.sinks.documents import DocumentStore, write_routed_documents
from logtrail.sinks.index import ID, ConnectorIndex, FileIndex
from logtrail.sinks.keyed_table import KeyedTable, upsert_keyed_table
from logtrail.sinks.text import shard_sorted, write_key_value_text
from logtrail.sources.files import scan_log_lines

SHARDS = 10

SYSLOG_DOCUMENT_FIELDS = SY.DOCUMENT_FIELDS
SALES_DOCUMENT_FIELDS = ["line_id", *S.SALES_FIELDS]
AUDIT_DOCUMENT_FIELDS = D.LOGIN_DOCUMENT_FIELDS


class BadInputError(MalformedInputError):
    """Raised by the session job when a line cannot be processed and errors are fatal."""


def _select(lines: DataFrame, glob: str | None) -> DataFrame:
    return lines if glob is None else scan_log_lines(lines, glob)


def session_trace_job(lines: DataFrame, output: str, glob: str | None = None, on_error: str = "fail",
                      quarantine: str | None = None, shards: int = SHARDS) -> DataFrame:
    """Audit lines to ``session<TAB> TYPE TYPE ...`` text in sorted hash shards.

    The glob is resolved first, so a missing input leaves the old output
    alone.  Bad lines (no type, or an empty ``ses=``) stop the job before
    anything is written with ``on_error='fail'``; with ``'skip'`` they go to
    ``quarantine`` and the job goes on.  The output folder is then replaced
    by at most ``shards`` files, each sorted by session id as text.  Returns
    the traces that were written.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    records = A.audit_event_time(A.audit_records(_select(lines, glob)))
    try:
        good, bad = reject_malformed(records, SE.reject_checks(), on_error, SE.possible_reject())
    except MalformedInputError as exc:
        raise BadInputError(f"session job stopped: {exc}") from exc
    if quarantine:
        bad.drop("tokens").write.mode("append").parquet(quarantine)
    traces = SE.session_traces(good, partitions=shards)
    write_key_value_text(shard_sorted(traces, "session_id", shards), "session_id", "events", output)
    return traces


def login_table_job(lines: DataFrame, table: KeyedTable, glob: str | None = None,
                    quarantine: str | None = None, reduce_side: bool = False) -> DataFrame:
    """Upsert this run's successful logins into the keyed table; returns the table after it.

    Logins that cannot be loaded go to ``quarantine``.  The run's row for a
    key is the latest login by event time (``reduce_side`` keeps the
    earliest instead); it replaces the stored row as a whole.  The load adds a
    version with its own rows and leaves older ones untouched, so a re-run on
    the same input gives the same table.
    """
    logins = L.login_attributes(L.successful_logins(A.parse_audit(L.login_lines(_select(lines, glob)))))
    # Successful logins are a small share of all lines and feed both outputs:
    # keep them (spilling to disk if needed) instead of parsing every line twice.
    # Blocks lost with an executor are recomputed from the lineage.
    logins = logins.drop("tokens", "line").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine:
            L.login_rejects(logins).write.mode("append").parquet(quarantine)
        keyed = L.login_row_keys(logins)
        rows = L.login_first(keyed) if reduce_side else L.login_latest(keyed)
        return upsert_keyed_table(table, rows)
    finally:
        logins.unpersist()


def syslog_document_job(lines: DataFrame, store: DocumentStore, quarantine: str | None = None,
                        year: int = SY.DEFAULT_YEAR, glob: str | None = None) -> str:
    """JSON syslog lines to flat dated documents, one target per ``delivery``.

    A ``glob`` selects lines by their ``file`` column and must match some.
    Malformed lines go to ``quarantine`` with their reason; sink errors fail
    the job.  Returns the id of the run that was appended.
    """
    classified = SY.classify_envelopes(_select(lines, glob))
    if quarantine:
        # Both outputs read the parsed lines; only rejects still need their text.
        rejected = F.col("reason").isNotNull()
        classified = materialize(classified.withColumn("value", F.when(rejected, F.col("value"))), "envelopes")
        classified.filter(rejected).select("received_at", "value", "reason").write.mode("append").parquet(quarantine)
    good = keep_where(classified, F.col("reason").isNull())
    docs = SY.with_timestamp(good, year).select(*SYSLOG_DOCUMENT_FIELDS)
    return write_routed_documents(docs, store, "delivery")


def document_index_job(lines: DataFrame, index: ConnectorIndex | FileIndex, resource: str, glob: str | None = None,
                       quarantine: str | None = None, year: int = SY.DEFAULT_YEAR) -> None:
    """JSON syslog lines to documents of a search index, in the resources that the pattern ``resource`` names.

    A document's id is a digest of its line and the time of receipt, the same
    in every run, so redelivered lines and re-runs add nothing.  A ``glob`` that no
    ``file`` matches is an error raised before anything is written, and errors of the store fail the job.
    """
    received = F.coalesce(F.unix_micros("received_at").cast("string"), F.lit(""))
    ids = _select(lines, glob).withColumn(ID, F.sha2(F.concat(received, F.lit("\n"), F.col("value")), 256))
    rejected = F.col("reason").isNotNull()
    classified = materialize(SY.classify_envelopes(ids).withColumn("value", F.when(rejected, F.col("value"))), "envelopes")
    if quarantine:
        classified.filter(rejected).select("received_at", "value", "reason").write.mode("append").parquet(quarantine)
    docs = SY.with_timestamp(classified.filter(~rejected), year).select(ID, *SYSLOG_DOCUMENT_FIELDS)
    index.write(docs.dropDuplicates([ID]), resource)


def login_load_history(lines: DataFrame, table: KeyedTable) -> dict[int, object]:
    """Load audit lines day by day of their receipt, each day as a version of its own; returns the day of each version.

    The table gets what a ``login_table_job`` per day would write, but the lines are parsed once for all days.
    """
    spark, day = lines.sparkSession, utc_day_of_timestamp(F.col("received_at"))
    keyed = L.login_row_keys(L.login_attributes(L.successful_logins(A.parse_audit(L.login_lines(lines)))))
    latest = (L.login_latest(keyed.withColumn("row_key", F.struct(day.alias("load_day"), "row_key")))
              .select(*L.CELLS, "row_key.row_key", "row_key.load_day"))
    path = scratch_path(spark, "daily-logins")
    latest.write.partitionBy("load_day").parquet(path)
    rows, loads = spark.read.schema(latest.schema).parquet(path), {}
    for row in lines.select(day.alias("day")).distinct().orderBy("day").collect():  # one row per day
        loads[table.write_version(rows.filter(F.col("load_day").eqNullSafe(F.lit(row["day"]))))] = row["day"]
    return loads


def sales_document_job(lines: DataFrame, store: DocumentStore, quarantine: str | None = None,
                       route: str = "sales") -> str:
    """Comma-separated sales lines to documents in one fixed target; short lines skipped."""
    if quarantine:
        S.sales_rejects(lines).write.mode("append").parquet(quarantine)
    docs = S.sales_dates(S.sales_documents(lines))
    return store.append(docs, F.lit(route))


def raw_and_login_document_job(lines: DataFrame, store: DocumentStore, route: str = "audit") -> str:
    """A raw document for every audit line plus an enriched one per login, in one target."""
    records = A.audit_event_time(A.audit_records(lines))
    logins = L.login_attributes(L.successful_logins(records))
    docs = D.raw_and_login_documents(records, D.login_documents(logins))
    return store.append(docs, F.lit(route))


def document_store(spark: SparkSession, path: str, fields: list[str]) -> DocumentStore:
    return DocumentStore(spark, path, fields)


def login_repair_job(lines: DataFrame, table: KeyedTable, quarantine: str | None = None) -> DataFrame:
    """Correct the keyed table's rows for the successful logins in ``lines``; returns every corrected cell.

    The logins are read by field names, not by token positions.  Those that
    lack a cell even so go to ``quarantine``.  Rows of other keys are kept, and a second run finds nothing to correct.
    """
    named = materialize(LF.named_logins(lines), "named-logins")
    if quarantine:
        named.filter(LF.lacks_cell()).select(*lines.columns).write.mode("append").parquet(quarantine)
    wrong = materialize(LF.wrong_rows(LF.right_logins(named), table.current()), "wrong-logins")
    table.write_version(wrong)
    return LF.corrected_cells(wrong)


def host_timeline_job(audit_lines: DataFrame, syslog_lines: DataFrame, path: str, quarantine: str | None = None,
                      year: int = SY.DEFAULT_YEAR) -> None:
    """Write one timeline per host of its audit lines and syslog messages, partitioned by UTC day and sorted by host.

    Copies that were shipped or delivered again are dropped.  Malformed syslog lines go to ``quarantine``.
    The folder must not exist yet.
    """
    rejected = F.col("reason").isNotNull()
    classified = SY.classify_envelopes(syslog_lines.select("received_at", "value").distinct())
    classified = materialize(classified.withColumn("value", F.when(rejected, F.col("value"))), "envelopes", "zstd")
    if quarantine:
        classified.filter(rejected).select("received_at", "value", "reason").write.mode("append").parquet(quarantine)
    entries = materialize(TL.audit_entries(audit_lines).unionByName(TL.syslog_entries(classified.filter(~rejected), year)), "entries", "zstd")
    days = TL.host_timeline(entries).withColumn("day", utc_day_of_timestamp(F.col("event_time")))
    # The timeline comes dealt by time, so each task writes few days.
    (days.sortWithinPartitions("day", "host", "position")
     .write.mode("errorifexists").partitionBy("day").parquet(path, compression="zstd"))


def sales_revenue_job(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Revenue per day, country and product with all subtotals; lines without a readable price go to ``quarantine``."""
    if quarantine:
        S.unpriced_sales(lines).write.mode("append").parquet(quarantine)
    return S.sales_revenue(lines)
