"""Results do not depend on how the input is partitioned."""

from __future__ import annotations
from counterdesk.plans.common import orders
from counterdesk.sources.tables import read_table
from oracle import rows_of_spark


def test_session_time_zone_does_not_change_results(spark, sf0001):
    from counterdesk.plans import dialog_jobs, order_jobs, report_jobs

    jobs = [report_jobs.late_turn_report, report_jobs.approx_daily_active_chatters,
            order_jobs.command_outcomes_daily, order_jobs.order_current_state, dialog_jobs.replay]

    def run():
        return [rows_of_spark(job(spark, sf0001)) for job in jobs]

    utc = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
