"""Who follows whose prices: the rival whose price cuts a brand most often answers.

A brand cuts on a day if one of its products in the category is offered at least `cut_pct`
percent below its last snapshot, and it answers a date if it cuts within the `days` days after.

Days are kept as bits, 64 to a number, and each brand of a category is one row with all its
numbers, so two brands are compared once and only a brand's best leader is passed on. Brands of one
category are spread over `parts` parts, as a category with many brands compares very many of
them. Every part gets the category's leaders by a shuffle: they are many times their own size
then, too much to be sent whole to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.cleaning import UNKNOWN_PRODUCT
from shelfscope.operators.ranking import first_per_group
from shelfscope.plans.repair import REPAIRED_PRICE_HISTORY_SQL


def is_cut(now: Column, before: Column, cut_pct: int) -> Column:
    """Whether a price is at least `cut_pct` percent below another, compared as decimals; prices
    too large for them are compared as they are."""
    def lower(a: Column, b: Column) -> Column:
        return a * F.lit(100) <= b * F.lit(100 - cut_pct)
    return F.coalesce(lower(now.try_cast("decimal(34,12)"), before.try_cast("decimal(34,12)")), lower(now, before))


def _day_bits(days: DataFrame) -> DataFrame:
    """Days (`day`, since the epoch) of each area and brand as bits, with how many there are in all.
    `periods` says which 64 days each number of `bits` stands for, in ascending order."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("day").bitwiseAND(63))
    periods = days.groupBy("area", "brand", F.shiftright("day", 6).alias("period")).agg(F.bit_or(bit).alias("bits"))
    listed = periods.groupBy("area", "brand").agg(F.sum(F.bit_count("bits")).alias("n"), F.sort_array(F.collect_list(F.struct("period", "bits"))).alias("all"))
    return listed.select("area", "brand", "n", F.col("all.period").alias("periods"), F.col("all.bits").alias("bits"))


def price_leaders(fact: DataFrame, days: int = 14, min_answered: int = 5, cut_pct: int = 5, parts: int = 64) -> DataFrame:
    """category, brand, leader, answered, answered_pct and usual_pct: for each brand that answers at
    least `min_answered` cut days of another, the one of which it answers the largest share.
    usual_pct is the share of all calendar dates that it answers, as by chance.

    Brands are compared in lower case. Rows without a brand are left out, those without a category
    are one group. Of equal shares the most answered days win, then the first name."""
    rows = fact.where(F.col("snapshot_date").isNotNull() & (F.col("sale_price") > 0) & (F.col("product_id") != UNKNOWN_PRODUCT))
    before = F.lag("sale_price").over(Window.partitionBy("product_id").orderBy("snapshot_date"))
    cuts = rows.withColumn("before", before).where(is_cut(F.col("sale_price"), F.col("before"), cut_pct) & (F.col("brand_name") != ""))
    # A text for each category, as a missing one must equal itself.
    area = F.coalesce(F.concat(F.lit("="), "category"), F.lit(""))
    cut_days = cuts.select(area.alias("area"), F.lower("brand_name").alias("brand"), F.unix_date("snapshot_date").alias("day")).distinct()
    span = rows.agg(F.unix_date(F.min("snapshot_date")).alias("first"), F.unix_date(F.max("snapshot_date")).alias("last"))
    answered_days = (cut_days.withColumn("day", F.explode(F.sequence(F.col("day") - days, F.col("day") - 1)))
                     .join(F.broadcast(span), F.col("day").between(F.col("first"), F.col("last"))))

    # Every number gets its place in the calendar, so that those of two brands stand side by side.
    calendar = F.sequence(F.shiftright("first", 6), F.shiftright("last", 6))
    in_place = F.transform(calendar, lambda p: F.coalesce(F.get("bits", F.array_position("periods", p).cast("int") - 1), F.lit(0).cast("bigint")))

    def placed(marked: DataFrame) -> DataFrame:
        return _day_bits(marked).where(F.col("n") >= min_answered).join(F.broadcast(span)).select("area", "brand", "n", in_place.alias("bits"))

    followers = placed(answered_days).withColumn("part", F.pmod(F.xxhash64("brand"), F.lit(parts)).cast("int"))
    leaders = placed(cut_days).select("area", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                                      F.col("brand").alias("leader"), F.col("bits").alias("cut_bits"), F.col("n").alias("leader_n"))
    common = F.zip_with("bits", "cut_bits", lambda a, b: F.bit_count(a.bitwiseAND(b)).cast("bigint"))
    answered = F.aggregate(common, F.lit(0).cast("bigint"), lambda total, n: total + n)
    met = followers.join(leaders.hint("merge"), ["area", "part"]).where(F.col("brand") != F.col("leader"))
    pairs = met.select("area", "brand", "n", "leader", "leader_n", answered.alias("answered")).where(F.col("answered") >= min_answered)
    best = first_per_group(pairs, ["area", "brand"], [(F.col("answered") / F.col("leader_n")).desc(), F.col("answered").desc(), F.col("leader")])
    return best.join(F.broadcast(span)).select(
        F.when(F.col("area") != "", F.substring("area", 2, 2**31 - 1)).alias("category"), "brand", "leader", "answered",
        (F.col("answered") / F.col("leader_n") * 100).alias("answered_pct"),
        (F.col("n") / (F.col("last") - F.col("first") + 1) * 100).alias("usual_pct"))


_EXACT = "TRY_CAST(CAST({} AS VARCHAR) AS DECIMAL(34, 12))"

# The same in plain SQL, comparing every cut day with every date before it.
PRICE_LEADERS_SQL = f"""
WITH input AS (SELECT * FROM ({REPAIRED_PRICE_HISTORY_SQL}) WHERE snapshot_date IS NOT NULL AND sale_price > 0 AND product_id <> 'unknown'),
steps AS (SELECT *, lag(sale_price) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS before FROM input),
cuts AS (
  SELECT DISTINCT category, lower(brand_name) AS brand, snapshot_date AS day FROM steps
  WHERE brand_name <> '' AND coalesce({_EXACT.format('sale_price')} * 100 <= {_EXACT.format('before')} * 95, sale_price * 100 <= before * 95)),
dates AS (SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS day FROM input),
answers AS (SELECT DISTINCT category, brand, d.day FROM cuts c JOIN dates d ON c.day - d.day BETWEEN 1 AND 14),
usual AS (SELECT category, brand, count(*) * 100.0 / (SELECT count(*) FROM dates) AS usual_pct FROM answers GROUP BY ALL),
sizes AS (SELECT category, brand, count(*) AS n FROM cuts GROUP BY ALL),
pairs AS (
  SELECT a.category, a.brand, c.brand AS leader, count(*) AS answered
  FROM answers a JOIN cuts c ON a.category IS NOT DISTINCT FROM c.category AND a.day = c.day AND a.brand <> c.brand
  GROUP BY ALL HAVING count(*) >= 5)
SELECT p.category, p.brand, leader, answered, answered * 100.0 / n AS answered_pct, usual_pct
FROM pairs p JOIN sizes s ON p.category IS NOT DISTINCT FROM s.category AND p.leader = s.brand
JOIN usual u ON p.category IS NOT DISTINCT FROM u.category AND p.brand = u.brand
QUALIFY row_number() OVER (PARTITION BY p.category, p.brand ORDER BY answered / n DESC, answered DESC, leader) = 1
"""
