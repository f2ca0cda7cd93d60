"""Reports and jobs that need more than one pass, against plain versions.  All lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from logtrail.functions.times import syslog_timestamp_compat
from logtrail.operators import audit as A
from logtrail.operators import logins as L
from logtrail.operators.pseudonyms import pseudonymised_audit_lines
from logtrail.operators.sessions import session_traces_by_host
from logtrail.operators.shared_accounts import shared_account_use
from logtrail.plans import jobs as J
from logtrail.sinks.index import ConnectorIndex, FileIndex
from logtrail.sinks.keyed_table import KeyedTable
from logtrail.sources.files import NoInputError
from logtrail.streaming import host_sessions as SH
from logtrail.streaming.common import AUDIT_LINE_SCHEMA, line_stream
from tests.compare import counting_reads

DAY = dt.datetime(2026, 3, 5)
T0 = 1772668800


def _lines(spark, values, received=None):
    rows = [(i, f"/in/{i % 3}.log", (received or (lambda i: DAY))(i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, AUDIT_LINE_SCHEMA).repartition(3)


def test_pseudonyms(spark):
    values = ["node=h1 type=USER_LOGIN acct=\"ann\" hostname=gate.example addr=10.0.0.9 res=success'", "node=h1 type=CWD cwd=\"/home/ann/x\"  tab\tann\r",
              "node=ann type=X user=annabel op=(ann) 10.0.0.9:22", "username=Zoë=extra UID=\"root\" AUID=1000 addr=?", "ZOË Zoë root rooted extra 1000 ?", "", None, "acct="]
    values += ["filler common addr=192.0.2.1"] * 300
    secret = {"ann", "gate.example", "10.0.0.9", "Zoë", "extra", "root", "192.0.2.1"}
    word = re.compile(r"""[^=/"'() \t\r\n]+""")
    name = lambda m: "p" + hashlib.sha256(("k" + m[0]).encode()).hexdigest()[:16] if m[0] in secret else m[0]
    found = {r["line_id"]: r["value"] for r in pseudonymised_audit_lines(_lines(spark, values), "k").collect()}
    assert found == {i: v if v is None else word.sub(name, v) for i, v in enumerate(values)}
    assert not any(set(word.findall(v or "")) & secret for v in found.values())


def test_pseudonyms_of_many_words(spark):
    """Words that would mean something in a pattern, and more secret words than are sent to every task."""
    odd = [r"a.b*", r"\Q[x]\E", "$1", "a|b", "^", "{2}", "x#", "-", "a.b", "7up", "Zoë.é"]
    values = [f"acct={w} also {w}, {w} axb*" for w in odd] + [f"{i} {w} {w}s addr={w}" for i, w in enumerate(odd)]
    lines, reads = counting_reads(_lines(spark, values), "value")
    name = lambda m: "p" + hashlib.sha256(("k" + m[0]).encode()).hexdigest()[:16] if m[0] in odd else m[0]
    wanted = {i: re.sub(r"""[^=/"'() \t\r\n]+""", name, v) for i, v in enumerate(values)}
    assert {r["line_id"]: r["value"] for r in pseudonymised_audit_lines(lines, "k").collect()} == wanted
    # Lines are filtered and cut to find the secret words, then read to find the lines that hold them, and to replace them.
    assert reads.value <= 4 * len(values)
    assert {r["line_id"]: r["value"] for r in pseudonymised_audit_lines(lines, "k", sent_words=3).collect()} == wanted


def _session(host, ses, start, end, account, address):
    head = lambda kind, ms: f"node={host} type={kind} msg=audit({T0 + ms // 1000}.{ms % 1000:03d}:{ses}): pid=1 uid=0 auid=1 ses={ses}"
    return [f"{head('USER_START', start)} acct=\"{account}\" addr={address} res=success'", f"{head('USER_END', end)} res=success'"]


def test_shared_accounts(spark):
    rnd, values, spans = random.Random(4), [], defaultdict(list)
    for ses in range(1, 120):
        start = rnd.randrange(0, 9_000_000, 500)
        end = start + rnd.randrange(500, 4_000_000, 500)
        account, address = rnd.choice(["ann", "bob", "cy"]), rnd.choice(["10.0.0.1", "10.0.0.2", "10.0.0.3", "fe80::1", "?"])
        values += _session(f"h{ses % 5}", ses, start, end, account, address) * rnd.choice([1, 1, 2])
        if address != "?":
            spans[account].append((start, end, address))
    values += _session("h1", 500, 0, 1000, "solo", "10.0.0.1") + _session("h2", 501, 1000, 2000, "solo", "10.0.0.2")
    spans["solo"] = [(0, 1000, "a"), (1000, 2000, "b")]
    wanted = {}
    for account, own in spans.items():
        marks = sorted({t for s in own for t in s[:2]})
        using = [len({a for s, e, a in own if s <= t < e}) for t in marks]
        peak = max(using)
        shared = sum(b - a for a, b, n in zip(marks, marks[1:], using) if n >= 2) / 1000
        wanted[account] = (peak, DAY + dt.timedelta(milliseconds=marks[using.index(peak)]), shared)
    found = {r["account"]: tuple(r)[1:] for r in shared_account_use(A.parse_audit(_lines(spark, values))).collect()}
    assert found == wanted and found["solo"][0] == 1


def test_table_versions(spark, tmp_dir):
    login = lambda s, user: (f"node=h1 type=USER_LOGIN msg=audit({T0 + s}.000:1): pid=1 uid=0 auid=1 ses=1 msg='op=login acct=x exe=y "
                             f"a=b hostname=far addr=10.0.0.1 terminal=t res=success' username={user}")
    values = [login(1, "ann"), login(2, "bob"), login(1, "eve"), login(2, "bob"), login(3, "cy"), "garbage"]
    table = KeyedTable(spark, os.path.join(tmp_dir, "t"))
    stored = spark.createDataFrame([(f"h1|USER_LOGIN|{T0 + 1}", "far", None, "10.0.0.1", "h1"), ("old", "a", "b", "c", None)], ["row_key", *L.CELLS])
    table.write_version(stored)
    loads = J.login_load_history(_lines(spark, values, lambda i: DAY + dt.timedelta(days=i // 2)), table)
    assert list(loads.items()) == [(2, DAY.date()), (3, DAY.date() + dt.timedelta(1)), (4, DAY.date() + dt.timedelta(2))]
    changes = [r.asDict() for r in table.changes().collect()]
    assert sorted((c["version"], c["row_key"][-2:], c["change"], c["old_username"], c["username"]) for c in changes if c["version"] > 1) == [
        (2, "01", "changed", None, "ann"), (2, "02", "added", None, "bob"), (3, "01", "changed", "ann", "eve"), (4, "03", "added", None, "cy")]
    for version in table.versions():
        state = {}
        for c in sorted(changes, key=lambda c: c["version"]):
            if c["version"] <= version:
                state[c["row_key"]] = tuple(c[x] for x in L.CELLS)
        assert state == {r["row_key"]: tuple(r[x] for x in L.CELLS) for r in table.current(version).collect()}
    assert {(r["row_key"][-2:], r["change"]) for r in table.compare(2, 4).collect()} == {("01", "changed"), ("03", "added")}
    table.compact()
    assert table.changes().count() == len(changes)


class _StoreWriter(DataSourceWriter):
    """Stands in for a search store: one file per document, in the resource that the pattern names."""

    def __init__(self, options):
        self.options = options

    def write(self, rows):
        for row in rows:
            if self.options.get("fail"):
                raise RuntimeError("store is down")
            doc = row.asDict()
            folder = os.path.join(self.options["root"], self.options["es.resource"].format(**doc))
            os.makedirs(folder, exist_ok=True)
            with open(os.path.join(folder, doc[self.options["es.mapping.id"]]), "w") as out:
                json.dump(doc, out)
        return WriterCommitMessage()


class _Store(DataSource):
    @classmethod
    def name(cls):
        return "made-up-store"

    def writer(self, schema, overwrite):
        return _StoreWriter(self.options)


def _envelopes(spark):
    line = lambda text, delivery: json.dumps({"message": f"<34>Mar  5 10:00:00 h1 {text}", "extraData": {
        "ciid": "1", "item": "sshd", "hostname": "h1", "delivery": delivery, "vdc": "v"}})
    rows = [(DAY, line("one", "ops")), (DAY, line("one", "ops")), (DAY + dt.timedelta(1), line("one", "ops")), (DAY, line("two", "")), (DAY, "{bad")]
    return spark.createDataFrame([("/in/a.json", *r) for r in rows], "file string, received_at timestamp, value string")


def test_index_connector_gets_pattern_options_and_lasting_ids(spark, tmp_dir):
    spark.dataSource.register(_Store)
    store = lambda **more: ConnectorIndex("made-up-store", {"root": tmp_dir, **more}, "es.resource", "es.mapping.id")
    for _ in range(2):
        J.document_index_job(_envelopes(spark), store(), "audits/x{delivery}", "/in/*", os.path.join(tmp_dir, "q"))
    assert {name: len(os.listdir(os.path.join(tmp_dir, "audits", name))) for name in os.listdir(os.path.join(tmp_dir, "audits"))} == {"x": 1, "xops": 2}
    assert {r["reason"] for r in spark.read.parquet(os.path.join(tmp_dir, "q")).collect()} == {"not_json"}
    with pytest.raises(Exception, match="store is down"):
        J.document_index_job(_envelopes(spark), store(fail="yes"), "audits/x")


def test_file_index_keeps_one_copy(spark, tmp_dir):
    index = FileIndex(spark, os.path.join(tmp_dir, "index"))
    with pytest.raises(NoInputError, match="/none"):
        J.document_index_job(_envelopes(spark), index, "audits/{delivery}", "/none/*")
    with pytest.raises(ValueError, match="colour"):
        J.document_index_job(_envelopes(spark), index, "audits/{colour}")
    assert not os.path.exists(index.path)
    for _ in range(2):
        J.document_index_job(_envelopes(spark), index, "audits/{delivery}")
        assert sorted(r["resource"] for r in index.read().collect()) == ["audits/", "audits/ops", "audits/ops"]


def test_host_session_stream_is_right_after_every_batch(spark, tmp_dir):
    values = [v for ses in (1, 2, 3) for h in ("a", "b") for v in _session(h, ses, 1000 * ses, 5000 + ses, "ann", "x")]
    values += values[:3] + ["type=USER_END msg=x ses=9", "node=a type=X late:1 ses=1", "", "node=a type=USER_END ses=", "node=a type=S msg=audit(1.000:1): ses=4294967295"]
    random.Random(2).shuffle(values)
    paths = {n: os.path.join(tmp_dir, n) for n in ("in", "out", "c1", "c2", "q")}
    for k in range(3):
        _lines(spark, values[k::3]).coalesce(1).write.parquet(os.path.join(paths["in"], f"part-{k}"))
        stream = lambda: line_stream(spark, paths["in"] + "/*", AUDIT_LINE_SCHEMA)
        SH.start_host_session_stream(stream(), paths["out"], paths["c1"]).awaitTermination()
        SH.start_reject_stream(stream(), paths["q"], paths["c2"]).awaitTermination()
        so_far = [v for j in range(k + 1) for v in values[j::3]]
        good = A.parse_audit(_lines(spark, so_far)).filter(~F.col("value").endswith("ses="))
        assert sorted(map(str, SH.read_host_sessions(spark, paths["out"]).collect())) == sorted(map(str, session_traces_by_host(good).collect()))
    assert spark.read.parquet(paths["q"]).count() == 2


@pytest.mark.parametrize("date, wanted", [
    ("mar 5 25:61", "1970-03-06T02:01:00.000+0000"), ("Feb 29 12:05", "1970-03-01T00:05:00.000+0000"), ("MAY  -1 0:-5", "1970-04-28T23:55:00.000+0000"),
    ("June 3 1:2x", "1970-06-03T01:02:00.000+0000"), ("Juni 3 1:02", ""), ("Mar 5 1 02", "")])
def test_lenient_syslog_dates(spark, date, wanted):
    messages = spark.createDataFrame([("<34>" + date.ljust(12, ".")[:12] + " rest",)], "message string")
    assert messages.select(syslog_timestamp_compat(F.col("message"))).first()[0] == wanted
