"""Values at the edges of the date and price rules."""

from __future__ import annotations

from counterdesk.functions.dates import parse_export_date, parse_request_date


def test_a_line_break_after_a_date_is_not_part_of_a_date(spark):
    values = ["2026-03-07", "2026-03-07\n", "2026-03-07\r\n", "3/7/2026", "3/7/2026\n", "3/7/2026 10:05\n"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string").select(
        "i", parse_export_date("t").isNotNull().alias("export"), parse_request_date("t").isNotNull().alias("request")
    )
    found = {r.i: (r.export, r.request) for r in rows.collect()}
    assert [found[i] for i in range(6)] == [(True, True), *[(False, False)] * 2, (True, False), *[(False, False)] * 2]
