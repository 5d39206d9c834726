"""Laws the queries promise, checked on whole tables."""

import pytest

from shoppulse.operators import activity as A
from shoppulse.operators import sales as S
from shoppulse.plans import find_query
from shoppulse.sources.tables import read_table
from tests.conftest import tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_hours_add_up_to_the_day(spark, scale):
    base = tables_dir(scale)
    days = {r.log_date: r.dau for r in find_query("dau_by_day")(spark, base).collect()}
    hours = {}
    for r in find_query("dau_by_day_hour")(spark, base).collect():
        hours[r.log_date] = hours.get(r.log_date, 0) + r.dau
    assert hours == days
    maps = {r.log_date: sum(r.hours.values()) for r in find_query("dau_hour_map")(spark, base).collect()}
    assert maps == days
    dims = {}
    for r in find_query("dau_by_dimension")(spark, base).collect():
        dims[r.log_date] = dims.get(r.log_date, 0) + r.dau
    assert dims == days


@pytest.mark.parametrize("scale", SCALES)
def test_first_starts_are_idempotent(spark, scale):
    starts = read_table(spark, tables_dir(scale), "app_starts")
    once = A.first_starts(starts)
    again = A.first_starts(once.withColumnRenamed("log_type", "type"))
    cols = ["log_date", "mid", "ts", "uid", "log_type"]
    assert sorted(once.select(cols).collect()) == sorted(again.select(cols).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_routing_loses_no_line(spark, scale):
    base = tables_dir(scale)
    stats = find_query("log_reject_stats")(spark, base).collect()
    assert all(r.startup + r.event + r.rejected == r.lines for r in stats)
    total = read_table(spark, base, "log_lines").count()
    assert sum(r.lines for r in stats) == total


@pytest.mark.parametrize("scale", SCALES)
def test_pages_are_disjoint_and_cover_all_matches(spark, scale):
    details = find_query("sale_detail_wide")(spark, tables_dir(scale)).persist()
    matches = S.search(details, "2025-03-02", "")
    n = matches.count()
    seen = []
    page = 1
    while True:
        rows = S.page_with_total(matches, page, 50, ["order_detail_id"]).collect()
        if not rows:
            break
        assert all(r.total == n for r in rows)
        seen.extend(r.order_detail_id for r in rows)
        page += 1
    assert len(seen) == len(set(seen)) == n
    assert seen == sorted(seen)
    details.unpersist()


@pytest.mark.parametrize("scale", SCALES)
def test_hour_report_has_24_hours_and_dau_adds_up(spark, scale):
    base = tables_dir(scale)
    rows = find_query("realtime_hour_dau")(spark, base).collect()
    assert sorted(r.hour for r in rows) == [f"{h:02d}" for h in range(24)]
    days = {r.log_date: r.dau for r in find_query("dau_by_day")(spark, base).collect()}
    assert sum(r.today for r in rows) == days.get("2025-03-02", 0)
    assert sum(r.yesterday for r in rows) == days.get("2025-03-01", 0)
