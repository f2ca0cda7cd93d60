"""Jobs and sinks: input checks, replace/upsert/append semantics, layout.

All input lines here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logtrail.operators import audit as A
from logtrail.operators import sessions as SE
from logtrail.operators.rows import reject_malformed
from logtrail.plans import jobs as J
from logtrail.sinks.documents import DocumentStore
from logtrail.sinks.keyed_table import KeyedTable
from logtrail.sources.files import NoInputError, hadoop_glob_regex, read_text_lines, scan_log_lines
from tests.test_golden import AUDIT, GOOD, lines_df


def test_glob_translation():
    import re
    rx = re.compile(hadoop_glob_regex("/landing/audit/dt=2026-03-0[2-8]/{a,b}?.log"))
    assert rx.match("/landing/audit/dt=2026-03-05/a1.log")
    assert not rx.match("/landing/audit/dt=2026-03-09/a1.log")
    assert not rx.match("/landing/audit/dt=2026-03-05/c1.log")
    assert not rx.match("/landing/audit/dt=2026-03-05/a/1.log")
    assert re.compile(hadoop_glob_regex("/x/[!a]*")).match("/x/bcd")


def test_scan_fails_without_match(spark):
    lines = lines_df(spark, AUDIT)
    with pytest.raises(NoInputError, match="nothing"):
        scan_log_lines(lines, "/nothing/*.log")
    assert scan_log_lines(lines, "/landing/a/[0-2].log").count() == 3
    hidden = spark.createDataFrame([(1, "/x/_tmp.log", "a"), (2, "/x/.h.log", "b"), (3, "/x/y.log", "c")],
                                   "line_id bigint, file string, value string")
    assert [r[0] for r in scan_log_lines(hidden, "/x/*.log").select("line_id").collect()] == [3]


def test_text_input_missing(spark, tmp_dir):
    with pytest.raises(NoInputError):
        read_text_lines(spark, os.path.join(tmp_dir, "none-*.log"))


def test_session_job_fail_writes_nothing_and_skip_quarantines(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    good = lines_df(spark, AUDIT)
    J.session_trace_job(good, out)
    before = sorted(r[0] for r in spark.read.text(out).collect())
    assert len(before) == 6 and all("\t " in line for line in before)
    bad = lines_df(spark, AUDIT + ["node=a type=X ses="])
    with pytest.raises(J.BadInputError):
        J.session_trace_job(bad, out)
    assert sorted(r[0] for r in spark.read.text(out).collect()) == before
    with pytest.raises(NoInputError):
        J.session_trace_job(good, out, glob="/missing/*.log")
    assert sorted(r[0] for r in spark.read.text(out).collect()) == before
    q = os.path.join(tmp_dir, "q")
    J.session_trace_job(bad, out, on_error="skip", quarantine=q)
    assert spark.read.parquet(q).count() == 1
    assert sorted(r[0] for r in spark.read.text(out).collect()) == before


def test_shards_sorted_and_bounded(spark, tmp_dir):
    values = [f"node=h{i % 7} type=T{i % 3} msg=audit(1700000000.{i % 1000:03d}:{i}): ses={i % 97}"
              for i in range(2000)]
    out = os.path.join(tmp_dir, "shards")
    J.session_trace_job(lines_df(spark, values), out, shards=10)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert 0 < len(files) <= 10
    seen = set()
    for f in files:
        keys = [line.split("\t", 1)[0] for line in open(os.path.join(out, f)).read().splitlines()]
        assert keys == sorted(keys)
        assert not seen & set(keys)
        seen |= set(keys)
    assert len(seen) == 97


def test_keyed_table_upsert_is_idempotent(spark, tmp_dir):
    table = KeyedTable(spark, os.path.join(tmp_dir, "t"))
    table.write_version(spark.createDataFrame(
        [("k1", "a", "b", "c", "d"), ("web01.lab|USER_LOGIN|1704067200", "x", "y", "z", "w")],
        "row_key string, `from` string, username string, ip string, hostname string"))
    lines = lines_df(spark, AUDIT)
    first = sorted(tuple(r) for r in J.login_table_job(lines, table).collect())
    second = sorted(tuple(r) for r in J.login_table_job(lines, table).collect())
    assert first == second and len(first) == 4
    assert ("k1", "a", "b", "c", "d") in first
    assert table.versions() == [1, 2, 3]


def test_document_store_routes_and_appends(spark, tmp_dir):
    store = DocumentStore(spark, os.path.join(tmp_dir, "docs"), J.SYSLOG_DOCUMENT_FIELDS)
    lines = spark.createDataFrame(
        [(GOOD,), (GOOD.replace('"auth"', '""'),), (GOOD.replace('"auth"', '"007"'),), ("{bad",)],
        "value string").withColumn("received_at", F.current_timestamp())
    J.syslog_document_job(lines, store, quarantine=os.path.join(tmp_dir, "q"))
    routes = sorted(r["route"] for r in store.read().collect())
    assert routes == ["", "007", "auth"]
    assert all(r["route"] == r["delivery"] for r in store.read().collect())
    J.syslog_document_job(lines, store)
    assert store.read().count() == 6


def test_no_python_udfs_in_plans(spark):
    from logtrail.operators import sessions as SE
    plan = SE.session_traces(A.parse_audit(lines_df(spark, AUDIT)))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_document_pipeline_has_no_shuffle(spark):
    from logtrail.operators import syslog as SY
    lines = spark.createDataFrame([(GOOD,)], "value string").withColumn("received_at", F.current_timestamp())
    plan = SY.syslog_documents(SY.syslog_envelopes(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_audit_table_reload_replaces_one_day(spark, tmp_dir):
    from logtrail.plans import tables as TB
    out = os.path.join(tmp_dir, "audit")
    day1 = "node=a type=T msg=audit(1704067200.000:1): ses=1 auid=5 res=success'"
    day2 = "node=a type=T msg=audit(1704153600.000:2): ses=2"
    def lines(values):
        return lines_df(spark, values).withColumn("received_at", F.current_timestamp())

    TB.write_structured_audit(A.parse_audit(lines([day1, day2, "garbage"])), out)
    assert spark.read.parquet(out).count() == 2
    row = spark.read.parquet(out).filter("serial = 1").first()
    assert (row["ses"], row["auid"], row["res"]) == ("1", "5", "success")
    TB.write_structured_audit(A.parse_audit(lines([day2, day2])), out)
    assert sorted(r["serial"] for r in spark.read.parquet(out).collect()) == [1, 2, 2]


def test_good_plus_rejected_is_input(spark):
    from logtrail.operators import syslog as SY
    from tests.compare import data_dir
    for scale in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(data_dir(scale), "syslog_lines.parquet"))
        total = lines.count()
        assert SY.syslog_envelopes(lines).count() + SY.syslog_rejects(lines).count() == total


def test_tables_are_spread_only_on_request(spark, tmp_dir):
    from logtrail.sources.tables import read_table
    spark.createDataFrame([(i, "v") for i in range(100)], "line_id long, value string") \
        .coalesce(1).write.parquet(os.path.join(tmp_dir, "small.parquet"))
    assert read_table(spark, tmp_dir, "small").rdd.getNumPartitions() == 1
    spread = read_table(spark, tmp_dir, "small", min_partitions=3)
    assert spread.rdd.getNumPartitions() == 3
    assert spread.count() == 100


def test_rejects_are_found_before_parsing(spark):
    values = [*AUDIT, None, "", " ", "a", "a type=", "a type=\r", "a type==X", "a ==", "a type=X\r", " type=X", "a  type=X", "a type", "a\n type=X",
              "a type=X ses=", "a type=X ses= b", "a type=X ses=\r", "a type=X ses==", "a type=X ses==1", "a type=X old-ses=", "a type=X ses=1", "a type=X ses=\n"]
    records = A.parse_audit(lines_df(spark, values))
    _, every = reject_malformed(records, SE.reject_checks())
    _, found = reject_malformed(records, SE.reject_checks(), suspects=SE.possible_reject())
    key = lambda df: sorted((r["line_id"], r["reason"]) for r in df.collect())
    assert key(found) == key(every) and len(key(found)) >= 12
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("ses=([ =") > plan.rindex("Generate")
