"""Plan checks: no Python evaluation in query plans and no window over a single partition."""

import pytest

from freightlens.plans import demand, fulfilment, report, telemetry, warehouse

JOBS = {}
for module in (fulfilment, demand, telemetry, warehouse):
    for name in dir(module):
        obj = getattr(module, name)
        if callable(obj) and getattr(obj, "__module__", "") == module.__name__ and not name.startswith("_"):
            JOBS[name] = obj
JOBS["operations_report"] = report.operations_report_job
# The ten-row rank of the top products is the only window allowed without a partition.
SINGLE_PARTITION_WINDOW_OK = {"top_products_by_demand"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_in_the_jvm(spark, sf001, name):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line and name not in SINGLE_PARTITION_WINDOW_OK:
            below = "\n".join(lines[i:i + 4])
            assert "SinglePartition" not in below, line


@pytest.mark.parametrize("name,columns", [
    ("kpi_summary", {"quantity_ordered", "quantity_shipped", "order_date", "requested_delivery", "actual_delivery"}),
    ("cold_chain_alerts", {"device_id", "shipment_id", "timestamp", "temperature_c"}),
    ("daily_demand", {"product_id", "quantity_ordered", "order_date"}),
    ("approx_daily_active_devices", {"device_id", "timestamp"}),
])
def test_scans_read_only_needed_columns(spark, sf001, name, columns):
    plan = JOBS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert len(scans) == 1
    read = scans[0].split("FileScan parquet [", 1)[1].split("]", 1)[0]
    assert {c.split("#")[0] for c in read.split(",")} == columns


def test_cursor_filter_reaches_the_scan(spark, sf001):
    plan = JOBS["incremental_order_extract"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(erdat), GreaterThanOrEqual(erdat," in plan
