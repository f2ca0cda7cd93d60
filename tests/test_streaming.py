"""Streams survive a stop and restart without losing or repeating lines.

All input lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logtrail.plans.jobs import SYSLOG_DOCUMENT_FIELDS
from logtrail.sinks.documents import DocumentStore
from logtrail.streaming import counts as C
from logtrail.streaming import documents as SD
from logtrail.streaming import host_sessions as SH
from logtrail.streaming import logins as SL
from logtrail.streaming import sessions as SS
from logtrail.streaming.common import AUDIT_LINE_SCHEMA, SYSLOG_LINE_SCHEMA, line_stream
from tests.test_golden import AUDIT, GOOD


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_document_stream_restart(spark, tmp_dir):
    landing, ckpt = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "ckpt")
    store = DocumentStore(spark, os.path.join(tmp_dir, "docs"), SYSLOG_DOCUMENT_FIELDS)
    t = dt.datetime(2026, 3, 5, 10, 0, 0)
    _land(spark, [(t, GOOD), (t, GOOD), (t, "{bad")], SYSLOG_LINE_SCHEMA, landing, "a")
    SD.start_syslog_document_stream(line_stream(spark, landing + "/*", SYSLOG_LINE_SCHEMA), store,
                                    os.path.join(tmp_dir, "q"), ckpt).awaitTermination()
    assert store.read().count() == 2
    _land(spark, [(t, GOOD.replace('"auth"', '"ops"'))], SYSLOG_LINE_SCHEMA, landing, "b")
    SD.start_syslog_document_stream(line_stream(spark, landing + "/*", SYSLOG_LINE_SCHEMA), store,
                                    os.path.join(tmp_dir, "q"), ckpt).awaitTermination()
    assert sorted(r["route"] for r in store.read().collect()) == ["auth", "auth", "ops"]
    assert spark.read.parquet(os.path.join(tmp_dir, "q")).count() == 1


def _audit_rows(values, start):
    t = dt.datetime(2026, 3, 5, 10, 0, 0)
    return [(start + i, "/landing/a.log", t, v) for i, v in enumerate(values)]


def test_session_and_login_streams_restart(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "in")
    traces = os.path.join(tmp_dir, "traces")
    logins = SL.stream_table(spark, os.path.join(tmp_dir, "logins"))
    SL.seed_stream_table(logins, spark.createDataFrame(
        [("web01.lab|USER_LOGIN|1704067200", "old", "old", "old", "old")],
        "row_key string, `from` string, username string, ip string, hostname string"))

    def run():
        src = line_stream(spark, landing + "/*", AUDIT_LINE_SCHEMA)
        SS.start_session_trace_stream(src, os.path.join(tmp_dir, "events"), traces, os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "c1")).awaitTermination()
        SL.start_login_table_stream(line_stream(spark, landing + "/*", AUDIT_LINE_SCHEMA), logins,
                                    os.path.join(tmp_dir, "c2"), compact_after=2).awaitTermination()

    # The later login of web01.lab arrives first; the earlier one must not overwrite it.
    _land(spark, _audit_rows(AUDIT[3:], 100), AUDIT_LINE_SCHEMA, landing, "a")
    run()
    _land(spark, _audit_rows(AUDIT[:3] + ["node=a type=X ses="], 0), AUDIT_LINE_SCHEMA, landing, "b")
    run()
    got = {r["session_id"]: r["events"] for r in SS.read_session_traces(spark, traces).collect()}
    assert [r["reason"] for r in spark.read.parquet(os.path.join(tmp_dir, "q")).collect()] == ["empty_session"]
    assert got["7"] == " LOGIN USER_LOGIN USER_LOGIN USER_END"
    assert got["4294967295"] == " USER_AUTH LOGIN USER_LOGIN"
    table = {r["row_key"]: r["username"] for r in SL.read_login_table(logins).collect()}
    assert table["web01.lab|USER_LOGIN|1704067200"] == "bob"
    assert table["db1|user_login|1704067202"] == '"dee"'
    assert len(table) == 3
    assert logins.loads_to_merge() == 1  # the first rows and the first batch were compacted


def test_host_sessions_are_kept_by_an_aggregation(spark, tmp_dir):
    """No Python process is started for the sessions of a batch."""
    landing = os.path.join(tmp_dir, "in")
    _land(spark, _audit_rows(AUDIT, 0), AUDIT_LINE_SCHEMA, landing, "a")
    stream = SH.start_host_session_stream(line_stream(spark, landing + "/*", AUDIT_LINE_SCHEMA), os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "c"))
    stream.awaitTermination()
    assert [s.operatorName for p in stream.recentProgress for s in p.stateOperators][:1] == ["stateStoreSave"]


def test_alert_files_do_not_grow_with_the_days(spark, tmp_dir):
    """Failed logins on 40 days, ten a day from one address, and copies of the last day's that come later."""
    landing, state, day0 = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "state"), 1772668800
    failed = "node=h{h} type=USER_LOGIN msg=audit({s}.000:{n}): a b c d e f g h i addr=10.0.0.9 x res=failed"
    rows = [(n, "/landing/a.log", dt.datetime.fromtimestamp(day0 + n // 10 * 86400 + 5, dt.timezone.utc),
             failed.format(h=n % 2, s=day0 + n // 10 * 86400, n=n)) for n in range(400)]

    def run():
        C.start_failed_login_alert_stream(line_stream(spark, landing + "/*", AUDIT_LINE_SCHEMA), state, os.path.join(tmp_dir, "c")).awaitTermination()
        return sorted((r["window_start"], r["failures"], r["hosts"]) for r in C.read_alerts(spark, state).collect())

    _land(spark, rows, AUDIT_LINE_SCHEMA, landing, "a")
    first = run()
    assert len(first) == 40 and {r[1:] for r in first} == {(10, 2)}
    for part in ("seen", "counted"):
        assert len(spark.read.parquet(os.path.join(state, part)).inputFiles()) <= 8
    _land(spark, rows[-10:], AUDIT_LINE_SCHEMA, landing, "b")
    assert run() == first
