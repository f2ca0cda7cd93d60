"""Failures, restarts and odd input: hand-derived cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logtrail.functions.json import parsed_json
from logtrail.operators import approx, audit, sessions
from logtrail.plans import jobs as J
from logtrail.plans import tables
from logtrail.plans.launcher import run_job
from logtrail.sinks.documents import DocumentStore
from logtrail.sinks.keyed_table import KeyedTable
from logtrail.sources.files import NoInputError


def day(d, hour=0):
    return dt.datetime(2026, 3, d, hour)


def test_load_after_a_failed_load(spark, tmp_dir):
    table = KeyedTable(spark, os.path.join(tmp_dir, "t"), columns=["ip"])
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "row_key string, ip string")
    table.upsert(rows)
    broken = rows.withColumn("ip", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        table.upsert(broken)
    after = table.upsert(spark.createDataFrame([("b", "3")], "row_key string, ip string"))
    assert {tuple(r) for r in after.collect()} == {("a", "1"), ("b", "3")}


def test_late_lines_keep_earlier_days(spark, tmp_dir):
    """Epoch 1772409600 is 2026-03-02 00:00 UTC."""
    line = lambda n, received, sec: (n, "f", received, f"node=h type=X msg=audit({sec}.000:{n}):")
    first = [line(1, day(2, 1), 1772409600), line(2, day(2, 2), 1772409601), (3, "f", day(2), "node=h type=X bad")]
    second = [line(4, day(3, 1), 1772496000), line(5, day(3, 2), 1772409700), (6, "f", day(3), "node=h type=Y bad")]
    out = os.path.join(tmp_dir, "t")
    for rows in (first, second, second):
        lines = spark.createDataFrame(rows, "line_id bigint, file string, received_at timestamp, value string")
        tables.write_structured_audit(audit.parse_audit(lines), out)
    assert sorted(r["line_id"] for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), (' [1, 2]\t', True), ('"x"', True), ("7", True), ('{"a": 1}{"b": 2}', False), ('{"a": 1} junk }', False),
    ("10 errors found", False), ("1,2", False), ('{},8]', False), ("", False), ('{"a": 1,}', False), ('{"a": 1, "a": 2}', False)])
def test_exactly_one_json_value(spark, text, good):
    row = spark.createDataFrame([(text,)], "value string").select(parsed_json(F.col("value")).isNotNull()).first()
    assert row[0] is good


def test_sessions_of_an_unnamed_host(spark):
    lines = [(i, f"f{i}", day(2), f"{node}type={kind} msg=audit(177240960{i}.000:{i}): pid=1 uid=0 auid=0 ses=5")
             for i, (node, kind) in enumerate([("node=h ", "USER_START"), ("node=h ", "USER_END")])]
    events = audit.parse_audit(spark.createDataFrame(lines, "line_id bigint, file string, received_at timestamp, value string"))
    named = sessions.concurrent_sessions_peak(events).collect()
    unnamed = sessions.concurrent_sessions_peak(events.withColumn("node", F.lit(None).cast("string"))).collect()
    assert [(r["peak"], r["sessions"]) for r in unnamed] == [(r["peak"], r["sessions"]) for r in named] != []


def test_quiet_hosts_are_sampled(spark):
    rows = [(i, "f", day(2), f"v{i}", "busy" if i else "quiet") for i in range(50)]
    lines = spark.createDataFrame(rows, "line_id bigint, file string, received_at timestamp, value string, node string")
    counts = {r["node"]: r["count"] for r in approx.sample_lines_per_host(lines, per_host=10).groupBy("node").count().collect()}
    assert counts == {"busy": 10, "quiet": 1}


def test_launcher_reads_a_table_without_files(spark, tmp_dir):
    table = os.path.join(tmp_dir, "lines")
    body = '{"message": "<38>Mar 12 10:00:00 h p[1]: text", "extraData": {"ciid": "1", "item": "p", "hostname": "h", "delivery": "d", "vdc": "v"}}'
    spark.createDataFrame([(day(2), body)], "received_at timestamp, value string").write.parquet(table)
    assert run_job(spark, "documents", None, os.path.join(tmp_dir, "out"), table=table) == "documents"
    with pytest.raises(ValueError, match="no column 'file'"):
        run_job(spark, "documents", "/in/*.json", os.path.join(tmp_dir, "out2"), table=table)


def test_a_load_writes_its_own_rows_and_compacting_keeps_the_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    table = KeyedTable(spark, path, columns=["ip", "port"])
    rows = lambda *values: spark.createDataFrame(list(values), "row_key string, ip string, port string")
    found = lambda: sorted(tuple(r) for r in table.current().collect())
    table.upsert(rows(("a", "1", "x"), ("b", "2", "x")))
    table.upsert(rows(("b", None, None)))
    assert spark.read.parquet(os.path.join(path, "version=000002")).count() == 1
    assert found() == [("a", "1", "x"), ("b", None, None)]
    table.compact()
    assert found() == [("a", "1", "x"), ("b", None, None)]
    table.upsert(rows(("a", "3", "y")))
    assert found() == [("a", "3", "y"), ("b", None, None)]


def test_document_job_takes_a_glob_and_sets_bad_lines_aside(spark, tmp_dir):
    extra = '"extraData": {"ciid": "1", "item": "sshd", "hostname": "h", "delivery": "d", "vdc": "v"}'
    # Made up: one good envelope and one broken line.
    lines = spark.createDataFrame([("/in/a.log", '{"message": "<13>Jan  2 03:04:05 h x", %s}' % extra), ("/in/a.log", "{broken")],
                                  "file string, value string").withColumn("received_at", F.current_timestamp())
    store = DocumentStore(spark, os.path.join(tmp_dir, "docs"), J.SYSLOG_DOCUMENT_FIELDS)
    rejects = os.path.join(tmp_dir, "rejects")
    with pytest.raises(NoInputError):
        J.syslog_document_job(lines, store, rejects, glob="/in/*.txt")
    J.syslog_document_job(lines, store, rejects, glob="/in/*.log")
    assert [r["route"] for r in store.read().collect()] == ["d"]
    assert [(r["value"], r["reason"]) for r in spark.read.parquet(rejects).collect()] == [("{broken", "not_json")]
