"""Named reports over a folder of line tables.

Each function takes a session and the folder holding ``audit_lines``,
``syslog_lines``, ``sales_lines`` and ``login_store`` (one Parquet table
each) and returns a lazy DataFrame with the report's columns.  The plans are
built from the operators; nothing runs until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.operators import approx as AP
from logtrail.operators import audit as A
from logtrail.operators import documents as D
from logtrail.operators import login_chains as LC
from logtrail.operators import logins as L
from logtrail.operators import models as M
from logtrail.operators import pseudonyms as P
from logtrail.operators import sales as S
from logtrail.operators import sessions as SE
from logtrail.operators import shared_accounts as SA
from logtrail.operators import syslog as SY
from logtrail.plans import jobs as J
from logtrail.plans import tables as TB
from logtrail.plans.launcher import run_job
from logtrail.session import scratch_path
from logtrail.sinks.documents import DocumentStore
from logtrail.sinks.documents import write_routed_documents as route_documents
from logtrail.sinks.index import FileIndex
from logtrail.sinks.keyed_table import KeyedTable
from logtrail.sources.files import scan_log_lines as _scan
from logtrail.sources.tables import AUDIT_LINES, LOGIN_STORE, SALES_LINES, SYSLOG_LINES, read_table, table_path

# Glob of the landing files the scan report selects: the first week of March 2026.
FIRST_WEEK_GLOB = "/landing/audit/dt=2026-03-0[2-8]/*.log"


# -- shared inputs -----------------------------------------------------------

def audit_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, AUDIT_LINES)


def audit_events(spark: SparkSession, base: str) -> DataFrame:
    """Every audit line with tokens, host, type and event time."""
    return A.parse_audit(audit_lines(spark, base))


def login_records(spark: SparkSession, base: str) -> DataFrame:
    """Successful logins with their cells."""
    return L.login_attributes(L.successful_logins(A.parse_audit(L.login_lines(audit_lines(spark, base)))))


def keyed_logins(spark: SparkSession, base: str) -> DataFrame:
    return L.login_row_keys(login_records(spark, base))


def keyed_logins_compat(spark: SparkSession, base: str) -> DataFrame:
    return L.login_row_keys_compat(A.audit_event_time_compat(login_records(spark, base)))


def loadable_logins(spark: SparkSession, base: str) -> DataFrame:
    """Login lines the keyed table accepts, before one-per-key selection."""
    return L.loadable(keyed_logins(spark, base))


def envelopes(spark: SparkSession, base: str) -> DataFrame:
    return SY.syslog_envelopes(read_table(spark, base, SYSLOG_LINES))


def distinct_envelopes(spark: SparkSession, base: str, text: str | None = None) -> DataFrame:
    """Envelopes without the lines that were delivered twice; with ``text``, all that hold it and few others."""
    lines = read_table(spark, base, SYSLOG_LINES)
    lines = lines if text is None else lines.filter(SY.may_hold(text))
    return SY.syslog_envelopes(lines.select("received_at", "value").distinct())


# -- audit lines -------------------------------------------------------------

def scan_log_lines(spark: SparkSession, base: str, glob: str = FIRST_WEEK_GLOB) -> DataFrame:
    return _scan(audit_lines(spark, base), glob).select("line_id", "file", "value")


def audit_records(spark: SparkSession, base: str) -> DataFrame:
    return A.audit_records(audit_lines(spark, base)).select("line_id", "tokens", "node", "type")


def audit_event_time(spark: SparkSession, base: str) -> DataFrame:
    return audit_events(spark, base).select("line_id", "key_time", "epoch_sec", "epoch_ms", "serial")


def audit_event_time_compat(spark: SparkSession, base: str) -> DataFrame:
    compat = A.audit_event_time_compat(A.audit_records(audit_lines(spark, base)))
    return compat.filter(F.col("key_time_compat").isNotNull()).select(
        "line_id", F.col("key_time_compat").alias("key_time"))


def audit_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    return A.audit_line_dedup(audit_lines(spark, base))


def duplicate_line_report(spark: SparkSession, base: str) -> DataFrame:
    return A.duplicate_line_report(audit_lines(spark, base))


def top_hosts_by_lines(spark: SparkSession, base: str) -> DataFrame:
    return A.top_hosts_by_lines(A.audit_records(audit_lines(spark, base)))


def event_type_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    return A.event_type_counts_hourly(audit_events(spark, base))


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_line_report(audit_events(spark, base))


def executed_programs_per_user(spark: SparkSession, base: str) -> DataFrame:
    return A.executed_programs_per_user(audit_events(spark, base))


# -- sessions ----------------------------------------------------------------

def session_events(spark: SparkSession, base: str) -> DataFrame:
    return SE.session_events(audit_events(spark, base)).select(
        "line_id", "position", "session_id", "type", "epoch_ms", "serial")


def session_job_rejects(spark: SparkSession, base: str) -> DataFrame:
    rejects = SE.session_job_rejects(A.audit_records(audit_lines(spark, base)))
    return rejects.select("line_id", "value", "reason")


def session_traces(spark: SparkSession, base: str) -> DataFrame:
    return SE.session_traces(audit_events(spark, base))


def session_traces_by_host(spark: SparkSession, base: str) -> DataFrame:
    return SE.session_traces_by_host(audit_events(spark, base))


def bad_line_share_per_file(spark: SparkSession, base: str) -> DataFrame:
    records = A.audit_records(audit_lines(spark, base))
    flagged = records.select("file", SE.reject_reason().alias("reason"))
    return (flagged.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("bad_lines"))
            .withColumn("bad_share", F.col("bad_lines") / F.col("lines")))


def session_spans(spark: SparkSession, base: str) -> DataFrame:
    return SE.session_spans(audit_events(spark, base))


def session_event_transitions(spark: SparkSession, base: str) -> DataFrame:
    return SE.session_event_transitions(audit_events(spark, base))


def session_trace_patterns(spark: SparkSession, base: str) -> DataFrame:
    return SE.session_trace_patterns(audit_events(spark, base))


def concurrent_sessions_peak(spark: SparkSession, base: str) -> DataFrame:
    return SE.concurrent_sessions_peak(audit_events(spark, base))


def login_session_activity(spark: SparkSession, base: str) -> DataFrame:
    events = audit_events(spark, base)
    logins = L.loadable(L.login_row_keys(L.login_attributes(L.successful_logins(events))))
    return SE.login_session_activity(logins, events)


# -- logins ------------------------------------------------------------------

def successful_logins(spark: SparkSession, base: str) -> DataFrame:
    logins = L.successful_logins(A.audit_records(L.login_lines(audit_lines(spark, base))))
    return logins.select("line_id", "node", "type", "value")


def login_attributes(spark: SparkSession, base: str) -> DataFrame:
    return login_records(spark, base).select("line_id", "from", "username", "ip", "hostname")


def login_row_keys(spark: SparkSession, base: str) -> DataFrame:
    return keyed_logins(spark, base).select("line_id", "row_key", "epoch_ms", "serial")


def login_row_keys_compat(spark: SparkSession, base: str) -> DataFrame:
    return keyed_logins_compat(spark, base).select("line_id", "row_key")


def login_latest(spark: SparkSession, base: str) -> DataFrame:
    return L.login_latest(keyed_logins(spark, base))


def login_latest_compat(spark: SparkSession, base: str) -> DataFrame:
    return L.login_latest(keyed_logins_compat(spark, base))


def login_first(spark: SparkSession, base: str) -> DataFrame:
    return L.login_first(keyed_logins(spark, base))


def login_cells(spark: SparkSession, base: str) -> DataFrame:
    return L.login_cells(login_latest(spark, base))


def login_rejects(spark: SparkSession, base: str) -> DataFrame:
    return L.login_rejects(login_records(spark, base)).select("line_id", "value", "reason")


def login_store_current(spark: SparkSession, base: str) -> DataFrame:
    return L.login_store_current(read_table(spark, base, LOGIN_STORE))


def user_store_drift(spark: SparkSession, base: str) -> DataFrame:
    return L.user_store_drift(login_store_current(spark, base), login_latest(spark, base))


# -- documents from audit lines ----------------------------------------------

def login_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.login_documents(login_records(spark, base))


def login_documents_compat(spark: SparkSession, base: str) -> DataFrame:
    return D.login_documents(A.audit_event_time_compat(login_records(spark, base)), compat=True)


def raw_and_login_documents(spark: SparkSession, base: str) -> DataFrame:
    records = A.audit_records(audit_lines(spark, base))
    return D.raw_and_login_documents(records, login_documents(spark, base))


# -- syslog --------------------------------------------------------------------

def syslog_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return envelopes(spark, base)


def syslog_rejects(spark: SparkSession, base: str) -> DataFrame:
    return SY.syslog_rejects(read_table(spark, base, SYSLOG_LINES))


def syslog_flatten(spark: SparkSession, base: str) -> DataFrame:
    return SY.syslog_flatten(envelopes(spark, base))


def syslog_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return SY.with_timestamp(envelopes(spark, base)).select("message", "timestamp")


def syslog_timestamps_compat(spark: SparkSession, base: str) -> DataFrame:
    return SY.with_timestamp(envelopes(spark, base), compat=True).select("message", "timestamp")


def syslog_redelivery_dedup(spark: SparkSession, base: str) -> DataFrame:
    return SY.redelivery_dedup(read_table(spark, base, SYSLOG_LINES))


def syslog_priority_counts(spark: SparkSession, base: str) -> DataFrame:
    return SY.syslog_priority_counts(envelopes(spark, base))


def syslog_ingest_lag(spark: SparkSession, base: str) -> DataFrame:
    return SY.syslog_ingest_lag(distinct_envelopes(spark, base))


def syslog_host_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return SY.syslog_host_mismatch(envelopes(spark, base))


def delivery_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    return SY.delivery_volume_daily(SY.syslog_documents(envelopes(spark, base)))


def sudo_commands_per_user(spark: SparkSession, base: str) -> DataFrame:
    return SY.sudo_commands_per_user(distinct_envelopes(spark, base, "sudo"))


# -- sales ---------------------------------------------------------------------

def sales_documents(spark: SparkSession, base: str) -> DataFrame:
    return S.sales_documents(read_table(spark, base, SALES_LINES))


def sales_dates(spark: SparkSession, base: str) -> DataFrame:
    return S.sales_dates(sales_documents(spark, base))


def sales_rejects(spark: SparkSession, base: str) -> DataFrame:
    return S.sales_rejects(read_table(spark, base, SALES_LINES))


# -- jobs and sinks: each writes into a new folder under the session's shared
# -- checkpoint folder and returns what it reads back --------------------------


def _seeded_table(spark: SparkSession, base: str) -> KeyedTable:
    table = KeyedTable(spark, scratch_path(spark, "login-table"))
    table.write_version(login_store_current(spark, base))
    return table


def login_table_job(spark: SparkSession, base: str) -> DataFrame:
    table = _seeded_table(spark, base)
    return J.login_table_job(audit_lines(spark, base), table,
                             quarantine=scratch_path(spark, "login-rejects"))


def login_table_reduce_job(spark: SparkSession, base: str) -> DataFrame:
    table = _seeded_table(spark, base)
    return J.login_table_job(audit_lines(spark, base), table, reduce_side=True)


def syslog_document_job(spark: SparkSession, base: str) -> DataFrame:
    store = DocumentStore(spark, scratch_path(spark, "documents"), J.SYSLOG_DOCUMENT_FIELDS)
    J.syslog_document_job(read_table(spark, base, SYSLOG_LINES), store,
                          quarantine=scratch_path(spark, "syslog-rejects"))
    return store.read()


def write_routed_documents(spark: SparkSession, base: str) -> DataFrame:
    store = DocumentStore(spark, scratch_path(spark, "documents"), J.SYSLOG_DOCUMENT_FIELDS)
    route_documents(SY.syslog_documents(envelopes(spark, base)), store, "delivery")
    return store.read()


def sales_document_job(spark: SparkSession, base: str) -> DataFrame:
    store = DocumentStore(spark, scratch_path(spark, "sales-documents"), J.SALES_DOCUMENT_FIELDS)
    J.sales_document_job(read_table(spark, base, SALES_LINES), store)
    docs = store.read()
    return docs.select("route", docs["line_id"].cast("bigint").alias("line_id"), *S.SALES_FIELDS)


def raw_and_login_document_job(spark: SparkSession, base: str) -> DataFrame:
    store = DocumentStore(spark, scratch_path(spark, "audit-documents"), J.AUDIT_DOCUMENT_FIELDS)
    J.raw_and_login_document_job(audit_lines(spark, base), store)
    return store.read()


def structured_audit_table(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "audit-table")
    TB.write_structured_audit(audit_events(spark, base), out, quarantine=scratch_path(spark, "audit-q"))
    return spark.read.parquet(out).select(*TB.AUDIT_TABLE_COLUMNS)


def structured_syslog_table(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "syslog-table")
    TB.write_structured_syslog(read_table(spark, base, SYSLOG_LINES), out,
                               quarantine=scratch_path(spark, "syslog-q"))
    return spark.read.parquet(out).select(*TB.SYSLOG_TABLE_COLUMNS)


# -- graphs, estimates and samples --------------------------------------------


def approx_distinct_users_per_host(spark: SparkSession, base: str) -> DataFrame:
    return AP.approx_distinct_users_per_host(loadable_logins(spark, base))


def approx_distinct_sources_daily(spark: SparkSession, base: str) -> DataFrame:
    return AP.approx_distinct_sources_daily(loadable_logins(spark, base))


def approx_session_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return AP.session_duration_quantiles(session_spans(spark, base))


def sample_lines_per_host(spark: SparkSession, base: str) -> DataFrame:
    return AP.sample_lines_per_host(A.audit_records(audit_lines(spark, base)))


# -- behaviour models -----------------------------------------------------------


def login_hour_anomaly(spark: SparkSession, base: str) -> DataFrame:
    return M.login_hour_anomaly(loadable_logins(spark, base))


def rare_trace_scoring(spark: SparkSession, base: str) -> DataFrame:
    return M.rare_trace_scoring(SE.span_events(audit_events(spark, base)))


def session_clusters(spark: SparkSession, base: str) -> DataFrame:
    return M.session_clusters(SE.span_events(audit_events(spark, base)))


def pseudonymised_audit_lines(spark: SparkSession, base: str, key: str = "demo-key") -> DataFrame:
    """Every audit line with its users, remote hosts and addresses replaced by pseudonyms."""
    return P.pseudonymised_audit_lines(audit_lines(spark, base), key)


def shared_account_use(spark: SparkSession, base: str) -> DataFrame:
    """From how many addresses each account was in use at once, and for how long."""
    return SA.shared_account_use(audit_events(spark, base))


def login_store_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per host and day, how far the stored logins agree with the audit logs."""
    return L.login_store_reconciliation(login_store_current(spark, base), login_latest(spark, base))


def syslog_message_templates(spark: SparkSession, base: str) -> DataFrame:
    """Kinds of syslog message per program, how often and since when."""
    return SY.syslog_message_templates(read_table(spark, base, SYSLOG_LINES))


def login_table_versions(spark: SparkSession, base: str) -> DataFrame:
    """What each day's load changed in the keyed login table; version 0 is the stored table."""
    table = KeyedTable(spark, scratch_path(spark, "login-versions"))
    first = table.write_version(login_store_current(spark, base))
    loads = J.login_load_history(audit_lines(spark, base), table)
    days = spark.createDataFrame([(first, None), *loads.items()], "version int, load_day date")
    changes = table.changes().join(F.broadcast(days), "version")
    return changes.select((F.col("version") - first).alias("version"), "load_day", "row_key", "change", *L.CELLS, *(f"old_{c}" for c in L.CELLS))


def document_index_job(spark: SparkSession, base: str, glob: str = "/landing/syslog/*/*.json", resource: str = "audits/{delivery}") -> DataFrame:
    """Syslog documents in a search index after loading the same files twice."""
    landed = F.concat(F.lit("/landing/syslog/dt="), F.date_format("received_at", "yyyy-MM-dd"), F.lit("/lines.json"))
    lines = read_table(spark, base, SYSLOG_LINES).withColumn("file", landed)
    index, rejects = FileIndex(spark, scratch_path(spark, "index")), scratch_path(spark, "index-rejects")
    for _ in range(2):
        J.document_index_job(lines, index, resource, glob, rejects)
    return index.read().select("resource", *J.SYSLOG_DOCUMENT_FIELDS)


def silent_host_periods(spark: SparkSession, base: str) -> DataFrame:
    """When hosts shipped no audit lines for six hours or longer."""
    return A.silent_host_periods(audit_lines(spark, base))


def login_repair_job(spark: SparkSession, base: str) -> DataFrame:
    """The cells that fixed token positions loaded wrongly into the keyed login table, or lost."""
    table, lines = _seeded_table(spark, base), audit_lines(spark, base)
    J.login_table_job(lines, table)
    return J.login_repair_job(lines, table, quarantine=scratch_path(spark, "repair-rejects"))


def login_chain_origins(spark: SparkSession, base: str) -> DataFrame:
    """Where the chain of logins began that led to each successful login."""
    return LC.login_chain_origins(loadable_logins(spark, base))


def last_root_command_before_error(spark: SparkSession, base: str) -> DataFrame:
    """What was last run as root on a host before it reported an error."""
    return SY.last_root_command_before_error(distinct_envelopes(spark, base))


def sales_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    """Sales, revenue and buyers per day, country and product, with every subtotal."""
    return J.sales_revenue_job(read_table(spark, base, SALES_LINES), quarantine=scratch_path(spark, "unpriced-sales"))
