"""Reports: exact ones against SQL, approximate ones within their error bounds."""

from __future__ import annotations

import math
import os

import pytest

from counterdesk.operators import reports
from counterdesk.plans import report_jobs
from oracle import assert_same, duck


@pytest.mark.parametrize("name,sql", [
    ("session_summary", reports.SESSION_SUMMARY_SQL),
    ("late_turn_report", reports.LATE_TURN_REPORT_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_reports(spark, name, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(report_jobs, name)(spark, d), duck(d), sql)


def _within(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= 2 if exact < 40 else abs(approx - exact) <= 0.05 * exact


def test_approx_distinct_askers(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(reports.APPROX_DISTINCT_ASKERS_EXACT_SQL).fetchall()}
    got = {r.category_key: (r.n_requests, r.approx_users) for r in report_jobs.approx_distinct_askers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (n, u) in exact.items():
        assert got[k][0] == n and _within(got[k][1], u)


def test_approx_daily_active_chatters(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(reports.APPROX_DAILY_ACTIVE_CHATTERS_EXACT_SQL).fetchall()}
    got = {r.day: (r.n_messages, r.approx_users) for r in report_jobs.approx_daily_active_chatters(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, (n, u) in exact.items():
        assert got[k][0] == n and _within(got[k][1], u)


def test_approx_quantiles_rank_bounds(spark, sf001):
    con = duck(sf001)
    values = {}
    for status, v in con.execute("SELECT status, order_value FROM shop_orders WHERE order_value IS NOT NULL").fetchall():
        values.setdefault(status, []).append(v)
    got = report_jobs.approx_order_value_quantiles(spark, sf001).collect()
    assert {r.status for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.status])
        n = len(vs)
        assert r.n_values == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
