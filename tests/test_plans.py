"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from moneytrail import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]

PLANNED = ["top_illicit_banks", "account_type_implication", "top_laundering_countries",
           "currency_volume", "risky_account_pairs", "teller_fx_fees", "auditor_illicit_fx",
           "compliance_officer_view", "fiu_exchange_view", "fan_out", "cycles", "structuring",
           "dormancy", "rapid_movement", "smurfing", "account_risk_scores", "ingest_normalize",
           "assign_transaction_ids", "parse_pattern_files", "feed_quality_report"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(jobs.illicit_payment_forms(spark, small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "amount_sent" not in schema and "source_account" not in schema


def test_day_range_reaches_the_scan(spark, small):
    plan = plan_of(jobs.currency_volume(spark, small))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("timestamp" in line for line in pushed)
