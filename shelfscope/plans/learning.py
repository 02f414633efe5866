"""Learned measures: category from title, next price, product segments.

* `category_from_name` is a multinomial naive Bayes classifier written as
  DataFrame aggregates and joins: token counts per category are one aggregate,
  and scoring joins each product's tokens to the categories that used them
  (never products against all categories).
* `next_price_forecast` chooses, among simple forecasters of a product's next
  price (the last price, a blend of it with recent means, recent medians), the
  one with the lowest mean absolute percentage error on every product's
  earlier prices, then applies it to the held-out latest prices.
* `product_segments` clusters current products with k-means on standardized
  price, rating, review and discount features (Spark ML).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.metrics import positive_price, priced_discount
from shelfscope.operators.materialize import materialize

# Laplace smoothing of token counts.
SMOOTHING = 1.0


def held_out_flag(col: str = "product_id") -> Column:
    """Products whose MD5 starts with '0' or '1' are held out from training."""
    return F.substring(F.md5(F.col(col)), 1, 1).isin("0", "1")


def _tokens(df: DataFrame) -> DataFrame:
    """Title features: every word of the title, the product noun (last word of the
    title before any ' | ', ' (', ',' or ' – ' tail), the category-like text after
    ' – ', and the brand. Each is prefixed with its kind so they never collide."""
    core = F.regexp_replace(F.coalesce("product_name", F.lit("")), r"\s*\|.*$", "")
    suffix = F.lower(F.trim(F.regexp_extract(core, r"–\s*(.+)$", 1)))
    head = F.trim(F.regexp_replace(core, r"\s*[–(,].*$", ""))
    noun = F.lower(F.element_at(F.split(head, r"\s+"), -1))
    brand = F.lower(F.trim(F.coalesce("brand_name", F.lit(""))))
    feats = F.array(
        F.when(noun != "", F.concat(F.lit("n:"), noun)),
        F.when(suffix != "", F.concat(F.lit("s:"), suffix)),
        F.when(brand != "", F.concat(F.lit("b:"), brand)),
    )
    words = F.array_distinct(F.split(F.lower(F.coalesce("product_name", F.lit(""))), r"[^\p{L}\p{N}]+"))
    words = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit("w:"), w))
    return df.select("product_id", F.explode(F.concat(feats, words)).alias("token")).where(F.col("token").isNotNull())


def category_from_name(dim: DataFrame, alpha: float = SMOOTHING) -> DataFrame:
    """Predict a category for products without one and for held-out products.

    Labelled products have a non-empty category; held-out labelled products
    (by `held_out_flag`) never reach training. Output: product_id, held_out,
    predicted_category (always a category of some training product).
    """
    labelled = F.col("category").isNotNull() & (F.col("category") != "")
    prods = dim.select("product_id", "product_name", "brand_name", "category", labelled.alias("_lab"), (labelled & held_out_flag()).alias("held_out"))
    train = prods.where(F.col("_lab") & ~F.col("held_out"))
    target = prods.where(~F.col("_lab") | F.col("held_out")).select("product_id", "held_out", "product_name", "brand_name")

    train_tokens = _tokens(train).join(train.select("product_id", "category"), "product_id")
    # Written before the joins, so that Spark can split a word that very many titles have.
    token_counts = materialize(train_tokens.groupBy("token", "category").agg(F.count(F.lit(1)).alias("n_tc")), "token-counts")
    vocab = token_counts.select("token").distinct()
    cat_stats = (
        train.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
        .join(train_tokens.groupBy("category").agg(F.count(F.lit(1)).alias("n_c")), "category", "left")
        .fillna(0, ["n_c"])
    )
    totals = cat_stats.agg(F.sum("docs").alias("_docs")).crossJoin(vocab.agg(F.count(F.lit(1)).alias("_v")))
    cats = cat_stats.crossJoin(F.broadcast(totals)).select(
        "category",
        (F.log("docs") - F.log("_docs")).alias("log_prior"),
        F.log(F.lit(alpha) / (F.col("n_c") + F.lit(alpha) * F.col("_v"))).alias("log_unseen"),
    )

    doc_tokens = _tokens(target).join(vocab, "token", "left_semi")
    lengths = doc_tokens.groupBy("product_id").agg(F.count(F.lit(1)).alias("_len"))
    hits = (
        doc_tokens.join(token_counts, "token")
        .groupBy("product_id", "category")
        .agg(F.sum(F.log1p(F.col("n_tc") / F.lit(alpha))).alias("_gain"))
    )
    scored = hits.join(lengths, "product_id").join(cats, "category").select(
        "product_id", "category",
        (F.col("log_prior") + F.col("_len") * F.col("log_unseen") + F.col("_gain")).alias("_score"),
    )
    best = scored.groupBy("product_id").agg(F.max_by("category", F.struct("_score", F.col("category"))).alias("_pred"))
    prior_best = cats.agg(F.max_by("category", F.struct("log_prior", "category")).alias("_fallback"))
    return (
        target.join(best, "product_id", "left")
        .crossJoin(F.broadcast(prior_best))
        .select("product_id", "held_out", F.coalesce("_pred", "_fallback").alias("predicted_category"))
    )


# Forecasters of the next price from earlier prices: (name, recent prices used, weight of the last price).
FORECAST_BLENDS = [(f"w{int(w * 100)}_k{k}", k, w) for k in (2, 3, 4, 6) for w in (0.0, 0.25, 0.5, 0.75)] + [("last", 1, 1.0)]
MIN_HISTORY = 5


def _forecasters(w) -> dict[str, Column]:
    """Candidate predictions of a row's price from the rows before it."""
    last = F.lag("price", 1).over(w)
    cols = {}
    for name, k, weight in FORECAST_BLENDS:
        mean_k = F.avg("price").over(w.rowsBetween(-k, -1))
        cols[name] = F.lit(weight) * last + F.lit(1 - weight) * mean_k
    for k in (3, 5):
        recent = F.array_sort(F.collect_list("price").over(w.rowsBetween(-k, -1)))
        n = F.size(recent)
        half = F.floor(n / 2).cast("int")
        middle = F.when(n % 2 == 1, F.element_at(recent, half + 1)).otherwise(
            (F.element_at(recent, F.greatest(half, F.lit(1))) + F.element_at(recent, half + 1)) / 2
        )
        cols[f"median_{k}"] = F.when(n > 0, middle)
    return cols


def next_price_forecast(fact: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Forecast each product's latest positive sale price from its earlier ones.

    Products need at least `min_history` dated rows with a positive price. The
    forecaster is picked for each forecast date by its error on rows dated before
    it, so no price of that date or later is used.
    """
    rows = materialize(fact.where(F.col("snapshot_date").isNotNull() & (F.col("sale_price") > 0)).select(
        "product_id", "snapshot_date", F.col("sale_price").alias("price")
    ), "observed-prices")
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    cands = _forecasters(w)
    feats = rows.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.count(F.lit(1)).over(Window.partitionBy("product_id")).alias("_n"),
        *[c.alias(n) for n, c in cands.items()],
    )
    # Mean errors of each forecaster over all rows dated before a day; one row per calendar day.
    errors = {n: F.abs(F.col(n) - F.col("price")) / F.col("price") for n in cands}
    daily = feats.where(F.col("_pos") > 1).groupBy("snapshot_date").agg(
        *[F.sum(e).alias(f"e_{n}") for n, e in errors.items()], *[F.count(e).alias(f"n_{n}") for n, e in errors.items()])
    days = daily.join(feats.select("snapshot_date").distinct(), "snapshot_date", "right")
    earlier = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    scores = [F.struct(F.coalesce(F.try_divide(F.sum(f"e_{n}").over(earlier), F.sum(f"n_{n}").over(earlier)), F.lit(math.inf)).alias("error"),
                       F.lit(n != "last").alias("other"), F.lit(i + 1).alias("place")) for i, n in enumerate(cands)]
    choice = days.select(F.col("snapshot_date"), F.array_min(F.array(*scores))["place"].alias("_choice"))
    held = feats.where((F.col("_pos") == F.col("_n")) & (F.col("_n") >= min_history)).join(choice, "snapshot_date")
    return held.select(
        "product_id",
        F.col("snapshot_date").alias("forecast_date"),
        F.col("price").alias("actual_price"),
        F.element_at(F.array(*cands), F.col("_choice")).alias("predicted_price"),
    )


SEGMENT_FEATURES = ["log_price", "known_rating", "log_reviews", "discount"]


def product_segments(cur: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster all current products into k segments.

    Features: log price, rating, log(1 + reviews) and discount (missing reviews
    and discounts as 0, missing prices and ratings as the average), standardized; k-means (k-means|| initialization).
    Output: the product's features, its segment and the segment's size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    base = materialize(cur.select(
        "product_id", "category", positive_price().alias("price"), "rating", "review_count", priced_discount().alias("disc")
    ), "segment-features")
    typical = base.agg(F.avg(F.log("price")), F.avg("rating")).first()
    feats = base.select(
        "*",
        F.coalesce(F.log("price"), F.lit(typical[0] or 0.0)).alias("log_price"),
        F.coalesce(F.col("rating").cast("double"), F.lit(typical[1] or 0.0)).alias("known_rating"),
        F.log1p(F.greatest(F.coalesce(F.col("review_count").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_reviews"),
        F.coalesce("disc", F.lit(0.0)).alias("discount"),
    )
    assembled = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="segment").fit(scaled)
    out = model.transform(scaled).select(
        "product_id", "category", "price", "rating", "review_count", F.col("discount").alias("discount_pct"), F.col("segment").cast("int")
    )
    sizes = out.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_size"))
    return out.join(F.broadcast(sizes), "segment").select(
        "product_id", "category", "price", "rating", "review_count", "discount_pct", "segment", "segment_size"
    )
