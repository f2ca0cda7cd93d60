"""Login chains, table repair, host timelines, silences and revenue against plain versions.  All lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from logtrail.operators import audit as A
from logtrail.operators import syslog as SY
from logtrail.operators.login_chains import login_chain_origins
from logtrail.operators.ordered import with_latest_before, with_position
from logtrail.plans import jobs as J
from logtrail.sinks.keyed_table import KeyedTable
from logtrail.streaming.common import AUDIT_LINE_SCHEMA

DAY = dt.datetime(2026, 3, 5)
T0 = 1772668800
LOGINS = "node string, epoch_ms bigint, serial bigint, `from` string, username string, ip string"


def _lines(spark, values, received=lambda i: DAY):
    return spark.createDataFrame([(i, "/in/a.log", received(i), v) for i, v in enumerate(values)], AUDIT_LINE_SCHEMA).repartition(3)


def test_latest_before_and_position(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["a", "b", None]), rnd.randrange(200), rnd.random() < 0.3, i) for i in range(400)]
    table = (spark.createDataFrame(rows, "k string, t bigint, chosen boolean, i bigint").repartition(4)
             .withColumn("candidate", F.when(F.col("chosen"), F.struct("t", "i"))))
    found = with_latest_before(table, ["k"], "t", "candidate", F.floor(F.col("t") / 7), "latest").collect()
    assert len(found) == 400
    for r in found:
        before = [(t, i) for k, t, chosen, i in rows if chosen and k == r["k"] and t < r["t"]]
        assert (tuple(r["latest"]) if r["latest"] else None) == max(before, default=None)
    places = {r["i"]: r["position"] for r in with_position(table, ["k"], ["t", "i"], F.floor(F.col("t") / 7)).collect()}
    for key in ("a", "b", None):
        own = sorted((t, i) for k, t, _, i in rows if k == key)
        assert [places[i] for _, i in own] == list(range(1, len(own) + 1))


def test_positions_shuffle_whole_rows_once(spark, tmp_dir):
    spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"), F.lit("text").alias("text")).write.parquet(tmp_dir + "/t")
    placed = with_position(spark.read.parquet(tmp_dir + "/t"), ["k"], ["t"], F.floor(F.col("t") / 7))
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "Join" not in plan


def test_login_chains(spark):
    """A chain of 70 hops, its end copied and continued twice, and random logins between few hosts."""
    rnd = random.Random(2)
    logins = [(f"c{i}", T0 * 1000 + i * 1000, i, f"c{i - 1}" if i else "outside", "ann", f"10.0.0.{i}") for i in range(71)]
    logins += [logins[-1], ("z1", T0 * 1000 + 99_000, 1, "c70", "ann", "x"), ("z2", T0 * 1000 + 99_000, 1, "c70", "ann", "x")]
    logins += [(f"h{rnd.randrange(4)}", T0 * 1000 + rnd.randrange(40) * 10_000_000, rnd.randrange(3), f"h{rnd.randrange(5)}", rnd.choice("uv"), "y")
               for _ in range(150)]
    logins += [("late", T0 * 1000 + 86_400_000, 1, "c0", "ann", "x"), ("later", T0 * 1000 + 86_400_001, 1, "c0", "ann", "x")]
    one = {}
    for login in logins:
        one[login[:3]] = max(one.get(login[:3], ("", "", "")), login[3:])

    def origin(key):
        start, user, _ = one[key]
        earlier = [k for k in one if k[0] == start and one[k][1] == user and key[1] - 86_400_000 <= k[1] < key[1]]
        if not earlier:
            return key, 0
        first, hops = origin(max(earlier, key=lambda k: k[1:]))
        return first, hops + 1

    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    wanted = set()
    for key in one:
        first, hops = origin(key)
        wanted.add((key[0], at(key[1]), key[2], one[key][1], hops, first[0], at(first[1]), one[first][0], one[first][2]))
    found = login_chain_origins(spark.createDataFrame(logins, LOGINS).repartition(3)).collect()
    assert len(found) == len(one) and {tuple(r) for r in found} == wanted
    assert max(r["hops"] for r in found) == 71
    assert {r["node"]: r["hops"] for r in found if r["node"] in ("late", "later")} == {"late": 1, "later": 0}


def test_login_repair(spark, tmp_dir):
    def line(sec, rest, node="node=h1 ", kind="USER_LOGIN"):
        return f"{node}type={kind} msg=audit({sec}.100:7): pid=1 uid=0 auid=1 ses=2 msg='op=login {rest} res=success'"
    values = [line(1, "id=1 exe=\"s\" hostname=gate addr=10.0.0.1 terminal=ssh") + " username=ann",       # in place
              line(2, "acct=\"x\" id=1 exe=\"s\" hostname=gate addr=10.0.0.1 terminal=ssh") + " username=\"bob\"",  # shifted by one token
              line(3, "hostname=gate addr=10.0.0.1") + " UID=\"root\" AUID=\"cy\"",                           # too short to load
              line(4, "hostname=gate addr=\"\"") + " username=dee", line(5, "hostname=gate addr=1", node="") + " username=eve",
              line(6, "hostname=gate addr=1", kind="user_login") + " username=\"\" AUID=fay\r", line(7, "hostname=g addr=1", kind="USER_END"), "", None]
    table = KeyedTable(spark, tmp_dir + "/t")
    stored = [("h1|USER_LOGIN|1", "old", "ann", "1", "h1"), ("other|USER_LOGIN|1", "a", "b", "c", "other")]
    table.write_version(spark.createDataFrame(stored, "row_key string, `from` string, username string, ip string, hostname string"))
    lines = _lines(spark, values * 2)
    J.login_table_job(lines, table)
    cells = J.login_repair_job(lines, table, tmp_dir + "/q").collect()
    assert len(cells) == len({(r["row_key"], r["qualifier"]) for r in cells})
    right = {"h1|USER_LOGIN|1": ("gate", "ann", "10.0.0.1", "h1"), "h1|USER_LOGIN|2": ("gate", "bob", "10.0.0.1", "h1"),
             "h1|USER_LOGIN|3": ("gate", "cy", "10.0.0.1", "h1"), "h1|user_login|6": ("gate", "fay", "1", "h1")}
    now = {r["row_key"]: tuple(r)[1:] for r in table.current().collect()}
    assert now == {**right, "other|USER_LOGIN|1": ("a", "b", "c", "other")}
    assert {r["corrected"] for r in cells if r["row_key"].endswith("|3")} == set(right["h1|USER_LOGIN|3"])
    assert all(r["loaded"] != r["corrected"] == now[r["row_key"]][["from", "username", "ip", "hostname"].index(r["qualifier"])] for r in cells)
    assert spark.read.parquet(tmp_dir + "/q").select("value").distinct().count() == 2
    assert J.login_repair_job(lines, table).count() == 0


def _envelope(message, item="cron", host="H1"):
    return json.dumps({"message": message, "extraData": {"ciid": "1", "item": item, "hostname": host, "delivery": "audit", "vdc": "v"}})


def test_host_timeline(spark, tmp_dir):
    values = [f"node=h1 type=A msg=audit({T0 + 60}.000:10): x", f"node=h1 type=B msg=audit({T0 + 60}.000:9): x", "node=h1 type=", "node=H1 junk",
              f"type=C msg=audit({T0}.000:1): x", "node= type=D", "garbage", ""]
    syslog = [(DAY, _envelope("<13>Mar  5 00:01:00 h1 cron[1]: tick")), (DAY, _envelope("no date here, none")), (DAY, "{broken")]
    received = spark.createDataFrame(syslog * 2, "received_at timestamp, value string")
    J.host_timeline_job(_lines(spark, values * 2), received, tmp_dir + "/t", tmp_dir + "/q")
    rows = spark.read.parquet(tmp_dir + "/t").orderBy("host", "position").collect()
    own = [(r["position"], r["kind"], r["dated"]) for r in rows if r["host"] == "h1"]
    assert own == [(1, None, False), (2, "", False), (3, "cron", False), (4, "B", True), (5, "A", True), (6, "cron", True)]
    assert sorted(r["position"] for r in rows if r["host"] is None) == [1, 2, 3, 4]
    assert {str(r["day"]) for r in rows} == {"2026-03-05"} and spark.read.parquet(tmp_dir + "/q").count() == 1


def test_silences(spark):
    rnd = random.Random(3)
    times = [DAY + dt.timedelta(seconds=rnd.randrange(400_000), microseconds=rnd.randrange(10**6)) for _ in range(60)]
    times += [DAY, DAY + dt.timedelta(hours=6)]
    values = [f"node=h{rnd.randrange(4)} x" for _ in range(60)] + ["node=exact x"] * 2
    by_host = defaultdict(list)
    for value, time in zip(values, times):
        by_host[value.split()[0][5:]].append(time)
    end, wanted = DAY + dt.timedelta(days=9), set()
    for node, own in by_host.items():
        own.sort()
        for a, b in zip(own, [*own[1:], None]):
            if (length := (b or end) - a) >= dt.timedelta(hours=6):
                wanted.add((node, a, b, length.total_seconds()))
    lines = _lines(spark, [*values, "no host", "node=cut"], lambda i: [*times, end, DAY][i])
    assert {tuple(r) for r in A.silent_host_periods(lines).collect()} == wanted
    assert A.silent_host_periods(lines.limit(0)).count() == 0


def test_root_command_before_error(spark):
    sudo = lambda clock, target, command: _envelope(f"<85>Mar  5 {clock} h1 sudo[1]: ann : TTY=p ; PWD=/ ; USER={target} ; COMMAND={command}", "sudo")
    error = lambda clock: _envelope(f"<11>Mar  5 {clock} h1 app[1]: failed", "app", "h1")
    lines = [error("01:00:00"), sudo("01:00:00", "root", "first"), sudo("02:00:00", "www", "other"), error("09:00:00"), error("01:00:01")]
    table = SY.syslog_envelopes(spark.createDataFrame([(DAY, v) for v in lines], "received_at timestamp, value string"))
    found = {r["error_time"].hour * 3600 + r["error_time"].second: (r["command"], r["seconds_since"]) for r in SY.last_root_command_before_error(table).collect()}
    assert found == {3600: (None, None), 3601: ("first", 1), 9 * 3600: ("first", 8 * 3600)}


def test_sales_revenue(spark, tmp_dir):
    sale = lambda day, price, name, country: f"{day},Bolt,{price},card,{name},c,s,{country},1/3/26 1:00,x,1,2"
    values = [sale("5/3/26 9:00", "10.5", "ann", "X"), sale("5/3/26 10:00", "-3", "ann", "X"), sale("6/13/26 9:00", "999999999999.99", "ann", "Y"),
              sale("5/3/26 9:00", "price", "ann", "X"), sale("5/3/26 9:00", "1.234", "bob", "X"), "short,line", sale("5/3/26 10:00", "-3", "ann", "X")]
    lines = spark.createDataFrame([(i, "f", v) for i, v in enumerate(values)], "line_id bigint, file string, value string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in J.sales_revenue_job(lines, tmp_dir + "/q").collect()}
    assert found[None, None, None] == (3, Decimal("1000000000007.49"), 1)
    assert found["2026-03-05", "X", "Bolt"] == (2, Decimal("7.50"), 1) and found["", "Y", None] == (1, Decimal("999999999999.99"), 1)
    assert Counter(sum(v is None for v in key) for key in found) == {0: 2, 1: 6, 2: 5, 3: 1}
    assert spark.read.parquet(tmp_dir + "/q").count() == 3
