"""Generic operators against plain Python on rows built here."""

from pyspark.sql import functions as F

from shelfscope.functions.metrics import exact_mean
from shelfscope.operators.components import components_of_links, connected_components
from shelfscope.operators.ranking import global_row_number, running_total


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (900, 900), (None, 3)]
    found = {r.item: r.component for r in components_of_links(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500, 900: 900}


def test_no_links_give_no_components(spark):
    assert components_of_links(spark.createDataFrame([], "a int, b int")).count() == 0


def test_items_sharing_keys_are_grouped(spark):
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z")]
    found = {r.item: r.component for r in connected_components(spark.createDataFrame(rows, "item string, key string")).collect()}
    assert found == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_every_rank_appears_once(spark):
    rows = spark.range(400_000).select("id", (F.xxhash64("id") % 1000).alias("v"))
    ranked = global_row_number(rows, [F.col("v").desc(), F.col("id")], "rank")
    n, distinct, low, high = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert (n, distinct, low, high) == (400_000, 400_000, 1, 400_000)


def test_running_total_matches_a_plain_sum(spark):
    rows = [(i, (i * 7) % 5) for i in range(300)]
    got = {r.id: r.before for r in running_total(spark.createDataFrame(rows, "id int, n int"), [F.col("id")], F.col("n"), "before").collect()}
    assert got == {i: sum(v for j, v in rows if j < i) for i, _ in rows}


def test_mean_of_very_large_prices(spark):
    prices = spark.createDataFrame([(1.5,), (2.5,), (None,), (1e40,)], "p double")
    assert prices.where("p < 9").agg(exact_mean("p")).first()[0] == 2.0
    assert abs(prices.agg(exact_mean("p")).first()[0] / (1e40 / 3) - 1) < 1e-12
    assert prices.limit(0).agg(exact_mean("p")).first()[0] is None
