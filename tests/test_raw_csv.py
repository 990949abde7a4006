"""Raw CSV exports: records numbered through files, columns found by name."""

from __future__ import annotations

import pytest

from counterdesk.plans import order_jobs
from counterdesk.sources.orders import ORDER_COLUMNS
from counterdesk.sources.raw_csv import read_numbered_csv


def test_records_are_numbered_through_files_in_name_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n007,"two\nlines, ""quoted"""\n8,\n', "utf-8")
    (tmp_path / "b.csv").write_text("\ufeffnote,id,extra\n caf\u00e9 ,9,x\n", "utf-8")
    (tmp_path / "c.csv").write_text("id\n10\n", "utf-8")
    got = read_numbered_csv(spark, str(tmp_path), ["id", "note"], optional=["note"]).orderBy("row_pos").collect()
    assert [tuple(r) for r in got] == [
        (0, "007", 'two\nlines, "quoted"'), (1, "8", None), (2, "9", " caf\u00e9 "), (3, "10", None)
    ]
    with pytest.raises(ValueError, match="note"):
        read_numbered_csv(spark, str(tmp_path), ["id", "note"])


def test_orders_without_owner_and_amount(spark, tmp_path):
    names = [c for c in ORDER_COLUMNS if c not in ("row_pos", "user_id", "order_value")]
    values = ["0042", "In-Transit", "3/7/2026", "", "", "", "na", "12:05.3", ""]
    (tmp_path / "orders.csv").write_text(",".join(names) + "\n" + ",".join(values) + "\n", "utf-8")
    row = order_jobs.import_order_csv(spark, str(tmp_path)).first()
    assert (row.row_pos, row.order_id, str(row.expected_date_of_delivery)) == (0, "0042", "2026-03-07")
    assert (row.bad_dates, row.user_id, row.order_value, row.updated_status_reason) == (1, None, None, None)
