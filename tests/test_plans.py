"""Physical plans: filters reach the scan, the health report scans the
record table once, and no window runs over raw rows without a partition."""

import re

from feedlearn.plans import feed, increments, monitor, records
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_to_the_scan(spark):
    text = plan(records.records_after_cursor(spark, tables("sf0.01"), "2025-03-05 05:07:52"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ingest_timestamp", text)
    text = plan(increments.new_rows_since_champion(spark, tables("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ingest_timestamp", text)


def test_aggregates_read_only_their_columns(spark):
    text = plan(records.label_distribution(spark, tables("sf0.01")))
    assert "ReadSchema: struct<label:int>" in text
    text = plan(feed.ingest_health_report(spark, tables("sf0.01")))
    assert "ReadSchema: struct<produce_timestamp:double,latency_ms:double>" in text


def test_health_report_scans_the_records_once(spark):
    text = plan(feed.ingest_health_report(spark, tables("sf0.01")))
    assert text.count("digit_records.parquet") == 1
    assert text.count("feed_messages.parquet") == 1


def test_windows_are_partitioned(spark):
    for df in (monitor.monitor_tick_rates(spark, tables("sf0.01")),
               monitor.monitor_reset_events(spark, tables("sf0.01"))):
        text = plan(df)
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", text):
            assert not spec.startswith("specifiedwindowframe"), spec
        assert "Exchange SinglePartition" not in text
