"""Price alerts: equal to plain SQL however loads fall into batches, and after restarts."""

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.plans.staging import build_staging
from shelfscope.streaming import alerts
from support import assert_same_rows, duck, normalized, spark_rows, table_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_alerts_equal_sql(spark, name):
    assert_same_rows(jobs.stream_price_alerts(spark, table_folder(name)), duck(table_folder(name)), alerts.PRICE_ALERTS_SQL)


def test_batches_and_restarts_make_no_difference(spark, scratch):
    folder = table_folder("sf0.001")
    raw = jobs.raw_snapshots(spark, folder)
    times = [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    assert len(times) >= 4
    for i in range(4):  # one batch and one restart for each quarter of the loads
        part = raw.where(F.col("_loaded_at").isin(times[i * len(times) // 4:(i + 1) * len(times) // 4]))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/raw")
        found = alerts.stream_price_alerts(spark, f"{scratch}/raw", f"{scratch}/alerts", f"{scratch}/checkpoint")
    con = duck(folder)
    assert_same_rows(found, con, alerts.PRICE_ALERTS_SQL)
    # The last batch again, as after a stop before it was recorded.
    alerts.apply_batch(build_staging(part), 3, f"{scratch}/alerts")
    again = spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{scratch}/alerts/alerts").drop("batch_id")
    assert normalized(spark_rows(again)) == normalized(con.sql(alerts.PRICE_ALERTS_SQL).fetchall())


def test_only_new_offers_below_all_before_alert(spark):
    offers = [("a", 1, 1, 10.0), ("a", 2, 2, 9.0), ("a", 2, 3, 8.0), ("a", 3, 2, 5.0), ("a", 4, 4, 6.0), ("a", 5, 5, 4.0), ("b", 1, 1, 3.0), ("b", 1, 2, 2.0), ("c", None, 3, 7.0), ("c", 9, 4, 6.5), ("c", 9, 3, 1.0)]
    rows = spark.createDataFrame(offers, "product_id string, l bigint, s bigint, sale_price double")
    found = alerts.new_lows(rows.withColumns({"loaded_at": F.timestamp_seconds("l"), "scraped_at": F.timestamp_seconds("s")}).drop("l", "s"))
    assert sorted((r.product_id, r.loaded_at.second, r.sale_price, r.previous_low) for r in found.collect()) == [("a", 2, 8.0, 10.0), ("a", 5, 4.0, 5.0), ("c", 9, 6.5, 7.0)]
