"""Every report with reference SQL matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from logtrail.plans import queries as Q
from logtrail.plans import queries_sql as QS
from tests.compare import data_dir, diff

NAMES = sorted(n[:-4].lower() for n in dir(QS) if n.endswith("_SQL") and hasattr(Q, n[:-4].lower()))


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name):
    base = data_dir("sf0.01")
    assert diff(getattr(Q, name)(spark, base), getattr(QS, name.upper() + "_SQL"), base) is None


def test_scan_matches_sql(spark):
    base = data_dir("sf0.01")
    assert diff(Q.scan_log_lines(spark, base), QS.SCAN_FIRST_WEEK_SQL, base) is None


@pytest.mark.parametrize("name", ["session_traces", "login_latest", "syslog_envelopes", "sales_documents",
                                  "session_spans"])
def test_odd_tables(spark, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    base = data_dir("odd")
    assert diff(getattr(Q, name)(spark, base), getattr(QS, name.upper() + "_SQL"), base) is None
