"""Where products stand against each other, and when their prices really moved.

* `best_offers_by_category` is a skyline: the products that no other of their category beats on
  price, rating and reviews together. Each part of a category drops what its own products
  beat before the few that are left meet.
* `natural_price_tiers` are the price points around which a category's products cluster: the
  division into tiers with the least spread of log prices, by dynamic programming over its
  different prices and how often each occurs.
* `price_level_shifts` cuts each product's price history into runs of one level, by the same
  kind of programming over its dates: a cut must pay for itself against the usual wobble.

What reaches one task is a skyline, a category's different prices or a product's dates, never all
products of a category.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN_PRODUCT
from shelfscope.operators.materialize import materialize

OFFER = ["sale_price", "rating", "review_count"]


def undominated(price: np.ndarray, rating: np.ndarray, reviews: np.ndarray) -> np.ndarray:
    """Places of the offers that no other beats; no two offers are equal."""
    kept, ratings, most = [], [], []  # ratings ascend, and the most reviews seen for each or a better one descend
    for i in np.lexsort((-reviews, -rating, price)).tolist():
        r, n = rating[i], reviews[i]
        at = bisect_left(ratings, r)
        if at < len(ratings) and most[at] >= n:
            continue
        kept.append(i)
        end = at + (at < len(ratings) and ratings[at] == r)
        start = at
        while start and most[start - 1] <= n:
            start -= 1
        ratings[start:end], most[start:end] = [r], [n]
    return np.array(kept, dtype=np.int64)


def best_offers_by_category(cur: DataFrame, parts: int = 64) -> DataFrame:
    """category, product_id, product_name, sale_price, rating and review_count of the products
    that no other of their category beats. Of equal offers all stay."""
    rated = cur.where("sale_price > 0 AND rating BETWEEN 0 AND 5 AND review_count IS NOT NULL")
    products = materialize(rated.select("category", "product_id", "product_name", *OFFER), "offers", "zstd")  # read twice below
    offers = products.select("category", *OFFER).distinct()

    def skyline(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[undominated(*(rows[c].to_numpy() for c in OFFER))]

    spread = offers.withColumn("part", F.pmod(F.xxhash64(*OFFER), F.lit(parts)))
    local = spread.groupBy("category", "part").applyInPandas(skyline, spread.schema).drop("part")
    best = materialize(local.groupBy("category").applyInPandas(skyline, local.schema), "skylines")
    same = F.col("p.category").eqNullSafe(F.col("b.category"))
    for c in OFFER:
        same = same & (F.col(f"p.{c}") == F.col(f"b.{c}"))
    return products.alias("p").join(best.alias("b"), same, "left_semi")


def least_spread(values: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """Where each of at most k runs of ascending values starts, for the least sum of
    weighted squared differences from the runs' means."""
    n, values = len(values), values - np.average(values, weights=weights)
    w, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (weights, weights * values, weights * values**2))

    def spread(a: np.ndarray, b: int) -> np.ndarray:
        return q[b] - q[a] - (s[b] - s[a]) ** 2 / (w[b] - w[a])

    best, starts = np.array([np.inf if i == 0 else spread(np.array([0]), i)[0] for i in range(n + 1)]), []
    for run in range(1, min(k, n)):
        now, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        # The best start never moves back as the end moves on, so halving the ends halves what is left to look at.
        waiting = [(run + 1, n, run, n - 1)]
        while waiting:
            lo, hi, first, last = waiting.pop()
            if lo > hi:
                continue
            end = (lo + hi) // 2
            a = np.arange(first, min(last, end - 1) + 1)
            costs = best[a] + spread(a, end)
            at = int(costs.argmin())
            now[end], start[end] = costs[at], a[at]
            waiting += [(lo, end - 1, first, int(a[at])), (end + 1, hi, int(a[at]), last)]
        best = now
        starts.append(start)
    cuts = [n]
    for start in reversed(starts):
        cuts.append(int(start[cuts[-1]]))
    return sorted({0, *cuts[1:]})


def natural_price_tiers(cur: DataFrame, k: int = 5) -> DataFrame:
    """category, tier (from 1 for the cheapest), from_price, to_price and products: each
    category's products in the k tiers with the least spread of log prices."""
    prices = cur.where("sale_price > 0").groupBy("category", "sale_price").agg(F.count(F.lit(1)).alias("n"))

    def tiers(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sale_price")
        price, n = rows["sale_price"].to_numpy(), rows["n"].to_numpy()
        starts = least_spread(np.log(price), n, k)
        ends = np.array([*starts[1:], len(price)])
        return pd.DataFrame({"category": rows["category"].iloc[0], "tier": np.arange(1, len(starts) + 1), "from_price": price[starts],
                             "to_price": price[ends - 1], "products": np.add.reduceat(n, starts)})

    return prices.groupBy("category").applyInPandas(tiers, "category string, tier int, from_price double, to_price double, products bigint")


def level_cuts(x: np.ndarray, min_run: int, penalty: float) -> list[int]:
    """Where new levels start in a series of log prices: the cuts of least cost, of equal ones the fewest."""
    n = len(x)
    if n < 2 * min_run or np.ptp(x) == 0:
        return []
    price = penalty * np.mean(np.diff(x) ** 2) / 2
    x = x - x.mean()
    s, q = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x**2))
    cost, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[0], cuts[0] = -price, -1  # the first run is not a cut
    for end in range(min_run, n + 1):
        a = np.arange(0, end - min_run + 1)
        costs = cost[a] + price + np.maximum(0, q[end] - q[a] - (s[end] - s[a]) ** 2 / (end - a))
        ties = a[costs <= costs.min() + 1e-12]
        start[end] = ties[cuts[ties].argmin()]
        cost[end], cuts[end] = costs[start[end]], cuts[start[end]] + 1
    found = []
    while start[n]:
        n = start[n]
        found.append(int(n))
    return found[::-1]


def price_level_shifts(fact: DataFrame, min_run: int = 3, penalty: float = 10.0) -> DataFrame:
    """product_id, shift_date, level_before, level_after and change_pct: the dates from which a
    product's price stays on another level for at least `min_run` snapshots. Levels are geometric means."""
    rows = fact.where(F.col("snapshot_date").isNotNull() & (F.col("sale_price") > 0) & (F.col("product_id") != UNKNOWN_PRODUCT))
    series = rows.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("snapshot_date", "sale_price"))).alias("days"))

    @F.pandas_udf("array<struct<at:int,level_before:double,level_after:double>>")
    def shifts(prices: pd.Series) -> pd.Series:
        found = []
        for p in prices:
            x = np.log(p)
            cuts = level_cuts(x, min_run, penalty)
            levels = [float(np.exp(run.mean())) for run in np.split(x, cuts)]
            found.append([{"at": c, "level_before": a, "level_after": b} for c, a, b in zip(cuts, levels, levels[1:])])
        return pd.Series(found, dtype=object)

    shifted = series.withColumn("s", F.explode(shifts("days.sale_price")))
    return shifted.select("product_id", F.get("days.snapshot_date", F.col("s.at")).alias("shift_date"), "s.level_before", "s.level_after",
                          ((F.col("s.level_after") / F.col("s.level_before") - 1) * 100).alias("change_pct"))
