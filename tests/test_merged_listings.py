"""The merged price history and its report against plain SQL over the same groups."""

import pytest

from shelfscope import jobs
from shelfscope.plans import history, identity, market, staging
from support import assert_same_rows, duck, table_folder

MERGED_STAGING = f"SELECT s.* REPLACE (coalesce(g.group_id, s.product_id) AS product_id) FROM ({staging.STAGING_SQL}) s LEFT JOIN product_groups g USING (product_id)"
MERGED_HISTORY = history.PRICE_HISTORY_SQL.replace(staging.STAGING_SQL, MERGED_STAGING)
REPORT = f"""
WITH prices AS (
  SELECT g.group_id, g.product_id, CASE WHEN c.sale_price > 0 THEN c.sale_price END AS price
  FROM product_groups g LEFT JOIN ({market.CURRENT_CATALOG_SQL}) c USING (product_id)),
snapshots AS (SELECT product_id AS group_id, count(*) AS snapshots FROM ({MERGED_HISTORY}) GROUP BY ALL)
SELECT group_id, count(*) AS listings, any_value(snapshots) AS snapshots,
  first(product_id ORDER BY price, product_id) FILTER (WHERE price IS NOT NULL) AS cheapest_id, min(price) AS lowest_price, max(price) - min(price) AS price_gap
FROM prices JOIN snapshots USING (group_id) GROUP BY group_id
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merged_history_and_report(spark, scratch, name):
    folder, con = table_folder(name), duck(table_folder(name))
    dim = jobs.build_product_dimension(spark, folder).where("product_id <> 'unknown'")
    product_groups = identity.same_product_groups(dim).toPandas()
    assert len(product_groups)
    con.register("product_groups", product_groups)
    assert_same_rows(jobs.merge_duplicate_listings(spark, folder, f"{scratch}/fact"), con, REPORT)
    assert_same_rows(spark.read.parquet(f"{scratch}/fact"), con, MERGED_HISTORY)


def test_no_listings(spark, scratch):
    assert identity.merge_duplicate_listings(jobs.build_staging(spark, table_folder("sf0.001")).limit(0), f"{scratch}/fact").count() == 0


def test_link_keys_are_taken_from_the_dimension_once(spark, scratch):
    rows = [("a", "Lamp", "Lumo", None), ("b", "lamp", "LUMO", None), ("c", "Chair", "Lumo", None)]
    spark.createDataFrame(rows, "product_id string, product_name string, brand_name string, product_url string").write.parquet(f"{scratch}/dim")
    keys = identity.product_link_keys(spark.read.parquet(f"{scratch}/dim"))
    assert {r["product_id"] for r in keys.collect()} == {"a", "b"}
    assert not [f for f in keys.inputFiles() if f"{scratch}/dim" in f]
