"""Hand-derived cases for the audit, login, syslog and sales operators.

All input lines here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from logtrail.operators import audit as A
from logtrail.operators import documents as D
from logtrail.operators import logins as L
from logtrail.operators import sales as S
from logtrail.operators import sessions as SE
from logtrail.operators import syslog as SY

# Made-up audit records covering the positional rules.
AUDIT = [
    "node=web01.lab type=USER_AUTH msg=audit(1704067200.100:1): user pid=10 uid=0 auid=4294967295 ses=4294967295 res=success",
    "node=web01.lab type=LOGIN msg=audit(1704067200.200:2): pid=10 uid=0 old auid=4294967295 new auid=500 old ses=4294967295 new ses=7",
    "node=web01.lab type=USER_LOGIN msg=audit(1704067200.300:3): user pid=10 uid=0 auid=500 ses=7 msg='op=login id=500 exe=\"/usr/sbin/sshd\" hostname=c1.example addr=192.0.2.1 terminal=ssh res=success' username=ana",
    "node=web01.lab type=USER_LOGIN msg=audit(1704067200.900:4): user pid=11 uid=0 auid=501 ses=8 msg='op=login id=501 exe=\"/usr/sbin/sshd\" hostname=c2.example addr=192.0.2.2 terminal=ssh res=success' username=bob",
    "node=web01.lab type=USER_LOGIN msg=audit(1704067201.000:5): user pid=12 uid=0 auid=502 ses=4294967295 msg='op=login id=502 exe=\"/usr/sbin/sshd\" hostname=c3.example addr=192.0.2.3 terminal=ssh res=failed' username=cy",
    "node=db1 type=user_login msg=audit(1704067202.000:6): user pid=13 uid=0 auid=503 ses=10 msg='op=login id=503 exe=\"/usr/sbin/sshd\" hostname=c4.example addr=192.0.2.4 terminal=ssh res=success' username=\"dee\"",
    "node=app01.prod.example type=USER_LOGIN msg=audit(1704067203.000:7): user pid=14 uid=0 auid=504 ses=7 msg='op=login id=504 exe=\"/usr/sbin/sshd\" hostname=c5.example addr=192.0.2.5 terminal=ssh res=success' username=eli",
    "node=web01.lab type=USER_LOGIN msg=audit(1704067204.000:8): user pid=15 uid=0 auid=505 ses=9 msg='op=login id=505 exe=\"/usr/sbin/sshd\" hostname=c6.example addr=192.0.2.6 terminal=ssh res=success'",
    "node=web01.lab type=USER_END msg=audit(1704067205.000:9): user pid=10 uid=0 auid=500 ses=7 processes=4",
    "node=web01.lab type=CWD msg=audit(1704067206.000:10): cwd=\"/root\"",
]


def lines_df(spark, values):
    return spark.createDataFrame([(i + 1, f"/landing/a/{i}.log", v) for i, v in enumerate(values)],
                                 "line_id bigint, file string, value string")


def test_kv_rules(spark):
    rows = lines_df(spark, ["a=b=c a==b a= a =b x=\"q\""])
    toks = A.audit_records(rows).select("tokens").first()[0]
    assert toks == ["a=b=c", "a==b", "a=", "a", "=b", 'x="q"']
    from logtrail.functions.tokens import kv
    got = rows.select(F.explode(F.split("value", " ")).alias("t")).select(kv(F.col("t"))).collect()
    assert [r[0] for r in got] == ["b", "", None, None, "b", '"q"']


def test_empty_line_and_cr(spark):
    recs = A.audit_records(lines_df(spark, ["", "node=a type=B\r", "a  b"])).orderBy("line_id").collect()
    assert recs[0]["tokens"] == [""] and recs[0]["node"] is None and recs[0]["type"] is None
    assert recs[1]["line"] == "node=a type=B" and recs[1]["type"] == "B"
    assert recs[2]["tokens"] == ["a", "", "b"]


def test_session_traces(spark):
    events = A.parse_audit(lines_df(spark, AUDIT))
    got = {r["session_id"]: r["events"] for r in SE.session_traces(events).collect()}
    assert got == {
        "10": " user_login",
        "4": " USER_END",
        "4294967295": " USER_AUTH LOGIN USER_LOGIN",
        "7": " LOGIN USER_LOGIN USER_LOGIN USER_END",
        "8": " USER_LOGIN",
        "9": " USER_LOGIN",
    }


def test_session_traces_do_not_depend_on_partitioning(spark):
    events = A.parse_audit(lines_df(spark, AUDIT))
    one = sorted(SE.session_traces(events.repartition(1)).collect())
    many = sorted(SE.session_traces(events.repartition(7)).collect())
    assert one == many


def test_session_job_rejects(spark):
    bad = ["", "garbage", "node=a type=", "node=a type=X ses="]
    rejects = SE.session_job_rejects(A.audit_records(lines_df(spark, bad + AUDIT[:2])))
    got = sorted((r["value"], r["reason"]) for r in rejects.collect())
    assert got == [("", "no_type"), ("garbage", "no_type"), ("node=a type=", "no_type"),
                   ("node=a type=X ses=", "empty_session")]


def _logins(spark, values):
    events = A.audit_event_time_compat(A.parse_audit(lines_df(spark, values)))
    return L.login_attributes(L.successful_logins(events))


def test_login_latest_both_modes(spark):
    logins = _logins(spark, AUDIT)
    latest = {tuple(r) for r in L.login_latest(L.login_row_keys(logins)).collect()}
    assert latest == {
        ("app01.prod.example|USER_LOGIN|1704067203", "c5.example", "eli", "192.0.2.5", "app01.prod.example"),
        ("db1|user_login|1704067202", "c4.example", '"dee"', "192.0.2.4", "db1"),
        ("web01.lab|USER_LOGIN|1704067200", "c2.example", "bob", "192.0.2.2", "web01.lab"),
    }
    compat = {tuple(r) for r in L.login_latest(L.login_row_keys_compat(logins)).collect()}
    assert compat == {
        ("db1|user_login|1704", "c4.example", '"dee"', "192.0.2.4", "db1"),
        ("web01.lab|USER_LOGIN|1704067200", "c2.example", "bob", "192.0.2.2", "web01.lab"),
    }
    first = {r["row_key"]: r["username"] for r in L.login_first(L.login_row_keys(logins)).collect()}
    assert first["web01.lab|USER_LOGIN|1704067200"] == "ana"


def test_login_documents_counts(spark):
    logins = _logins(spark, AUDIT)
    assert D.login_documents(logins).count() == 4
    assert D.login_documents(logins, compat=True).count() == 3
    records = A.audit_records(lines_df(spark, AUDIT))
    assert D.raw_and_login_documents(records, D.login_documents(logins)).count() == 14


def test_login_cells_and_rejects(spark):
    logins = _logins(spark, AUDIT)
    cells = L.login_cells(L.login_latest(L.login_row_keys(logins)))
    assert cells.count() == 12
    assert {r["family"] for r in cells.collect()} == {"log"}
    rejects = {r["reason"] for r in L.login_rejects(logins).collect()}
    assert rejects == {"no_username"}


def _envelopes(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string").withColumn(
        "received_at", F.lit("2026-03-05 10:00:00").cast("timestamp"))
    return df


GOOD = ('{"message":"<86>Oct 11 22:14:15 web01 sshd: ok","extraData":{"ciid":"ci-1","item":"sshd",'
        '"hostname":"web01","delivery":"auth","vdc":"vdc-1"}}')


def test_envelope_rejects(spark):
    cases = {
        "{bad": "not_json", "[1]": "not_object", "": "not_json", '"s"': "not_object",
        GOOD.replace(',"vdc":"vdc-1"', ""): "missing_field",
        GOOD.replace('"vdc-1"', "null"): "missing_field",
        GOOD.replace('"ci-1"', "7"): "not_string",
        GOOD.replace("<86>Oct 11 22:14:15 web01 sshd: ok", "short"): "short_message",
        GOOD.replace('"ciid":"ci-1"', '"ciid":"ci-1","ciid":"ci-2"'): "not_json",
        GOOD.replace('"vdc-1"}', '"vdc-1",}'): "not_json",
        GOOD + " trailing": "not_json",
    }
    lines = _envelopes(spark, list(cases) + ["  " + GOOD + "  "])
    got = {r["value"]: r["reason"] for r in SY.syslog_rejects(lines).collect()}
    assert got == cases
    assert SY.syslog_envelopes(lines).count() == 1


def test_syslog_timestamps(spark):
    msgs = {
        "<86>Oct 11 22:14:15 x": ("1970-10-11T22:14:00.000+0000", "2024-10-11T22:14:15.000+0000"),
        "<86>Oct 11 12:30:15 x": ("1970-10-11T00:30:00.000+0000", "2024-10-11T12:30:15.000+0000"),
        "<86>Oct 11 00:30:15 x": ("1970-10-11T00:30:00.000+0000", "2024-10-11T00:30:15.000+0000"),
        "<86>Oct  5 09:14:15 x": ("1970-10-05T09:14:00.000+0000", "2024-10-05T09:14:15.000+0000"),
        "<86>Feb 29 09:14:15 x": ("1970-03-01T09:14:00.000+0000", "2024-02-29T09:14:15.000+0000"),
        "<134>Oct 11 22:14:15 x": ("", "2024-10-11T22:14:15.000+0000"),
        "<6>Oct 11 22:14:15 x": ("", "2024-10-11T22:14:15.000+0000"),
        "<86>no date in this line": ("", ""),
    }
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    compat = {r[0]: r[1] for r in SY.with_timestamp(df, compat=True).collect()}
    default = {r[0]: r[1] for r in SY.with_timestamp(df, year=2024).collect()}
    assert compat == {m: v[0] for m, v in msgs.items()}
    assert default == {m: v[1] for m, v in msgs.items()}
    feb = spark.createDataFrame([("<86>Feb 29 09:14:15 x",)], "message string")
    assert SY.with_timestamp(feb, year=2026).first()["timestamp"] == ""


def test_sales(spark):
    rows = ["1/2/09 6:17,Widget,1200,Card,ana,Town,Shire,Land,3/1/09 16:00,1/2/09 6:08,51.5,-1.1",
            "transaction_date,product,price,payment_type,name,city,state,country,account_created,"
            "last_login,latitude,longitude",
            "1/2/09 6:17,Widget,1200,Card,ana,Town,Shire,Land,3/1/09 16:00,1/2/09 6:08,51.5,",
            "1/2/09 6:17,Widget,1200,Card,ana,Town,Shire,Land,3/1/09 16:00,1/2/09 6:08,51.5",
            "1/13/09 6:17,W,1,C,a,T,S,L,3/1/2009 16:00,x,1,2,extra", ""]
    lines = spark.createDataFrame([(i, "f.csv", v) for i, v in enumerate(rows)],
                                  "line_id bigint, file string, value string")
    docs = {r["line_id"]: r for r in S.sales_dates(S.sales_documents(lines)).collect()}
    assert set(docs) == {0, 1, 4}
    assert docs[0]["transaction_date"] == "2009-02-01T06:17:00.000+0000"
    assert docs[0]["account_created"] == "2009-01-03T16:00:00.000+0000"
    assert docs[0]["last_login"] == "1/2/09 6:08"
    assert docs[1]["transaction_date"] == "" and docs[1]["account_created"] == ""
    assert docs[4]["transaction_date"] == "" and docs[4]["account_created"] == ""
    rejects = {r["line_id"]: r["fields"] for r in S.sales_rejects(lines).collect()}
    assert rejects == {2: 11, 3: 11, 5: 1}


def test_dates_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("<86>Feb 29 09:14:15 x",), ("<86>Oct 11 22:14:15 x",)], "message string")
    before = sorted(tuple(r) for r in SY.with_timestamp(df, compat=True).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(tuple(r) for r in SY.with_timestamp(df, compat=True).collect())
        default = sorted(r[1] for r in SY.with_timestamp(df, year=2024).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert default == ["2024-02-29T09:14:15.000+0000", "2024-10-11T22:14:15.000+0000"]


def test_reject_malformed(spark):
    import pytest

    from logtrail.operators.rows import MalformedInputError, reject_malformed
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, None)], "id int, s string")
    checks = [("missing", F.col("s").isNull()), ("empty", F.col("s") == "")]
    good, bad = reject_malformed(df, checks)
    assert [r["id"] for r in good.collect()] == [1]
    assert sorted((r["id"], r["reason"]) for r in bad.collect()) == [(2, "empty"), (3, "missing")]
    with pytest.raises(MalformedInputError):
        reject_malformed(df, checks, on_error="fail")
