"""The dashboard tables: right ones, replaced together, and kept when a run fails."""

import pytest

from shelfscope import jobs
from shelfscope.plans import dashboard, market
from support import assert_same_rows, duck, normalized, spark_rows, table_folder


def test_tables_equal_their_own_reports(spark, scratch):
    folder = table_folder("odd")
    con = duck(folder)
    assert_same_rows(jobs.publish_dashboard(spark, folder, scratch), con, dashboard.DASHBOARD_SQL)
    tables = dashboard.read_dashboard(spark, scratch)
    assert len(tables) == 21
    for name in ("market_kpis", "launch_candidates", "review_velocity", "top_volatile_products"):
        assert_same_rows(tables[name], con, dashboard._visual_sql(name))


def test_a_failed_run_changes_nothing_and_the_next_replaces_all(spark, scratch, monkeypatch):
    assert dashboard.read_dashboard(spark, scratch) == {}
    raw = jobs.raw_snapshots(spark, table_folder("sf0.001"))
    first = normalized(spark_rows(dashboard.publish_dashboard(raw, scratch)))
    before = {name: normalized(spark_rows(t)) for name, t in dashboard.read_dashboard(spark, scratch).items()}

    def broken(cur):
        raise RuntimeError("made up for this test")

    none = raw.limit(0)
    with monkeypatch.context() as patched:
        patched.setattr(market, "target_markets", broken)
        with pytest.raises(RuntimeError):
            dashboard.publish_dashboard(none, scratch)
    assert {name: normalized(spark_rows(t)) for name, t in dashboard.read_dashboard(spark, scratch).items()} == before

    empty = {r.table_name: r.rows for r in dashboard.publish_dashboard(none, scratch).collect()}
    assert empty["category_distribution"] == 0 and len(empty) == 21
    assert all(t.count() == empty[name] for name, t in dashboard.read_dashboard(spark, scratch).items())
    assert normalized(spark_rows(dashboard.publish_dashboard(raw, scratch))) == first
    assert {name: normalized(spark_rows(t)) for name, t in dashboard.read_dashboard(spark, scratch).items()} == before
