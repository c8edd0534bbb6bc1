"""Report views that follow the clean layer, against the stored star schema."""

from __future__ import annotations

import uuid

import pytest

from starloom.plans import jobs, live_views
from starloom.plans.loads import load_clean_layer
from starloom.sources.warehouse import Warehouse

from row_checks import rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_views_equal_the_stored_star(spark, request, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(live_views, "IDS_PER_BUCKET", 37)
    path = request.getfixturevalue(folder)
    wh = Warehouse(spark, str(tmp_path), f"v{uuid.uuid4().hex[:8]}_")
    views = live_views.publish_live_views(wh)
    assert [spark.table(v).count() for v in views] == [0, 0, 0]
    assert wh.list_tables("report") == []
    raw = jobs._raw(spark, path)
    assert all(s.result.ok for s in load_clean_layer(wh, raw))
    for view, stored in zip(views, (jobs.dim_customers, jobs.dim_products, jobs.fact_sales)):
        want = stored(spark, path)
        got = spark.table(view)
        assert got.columns == want.columns and [t for _, t in got.dtypes] == [t for _, t in want.dtypes]
        assert rows_of(got) == rows_of(want)
    # A later load shows without publishing anything again.
    assert all(s.result.ok for s in load_clean_layer(wh, raw | {"crm_sales_details": raw["crm_sales_details"].limit(5)}))
    assert spark.table(views[2]).count() >= 5 and spark.table(views[2]).select("order_number").distinct().count() <= 5


def test_job_returns_the_fact(spark, sf001):
    assert rows_of(jobs.live_report_views(spark, sf001)) == rows_of(jobs.fact_sales(spark, sf001))
