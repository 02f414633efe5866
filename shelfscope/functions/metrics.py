"""Column -> Column metric helpers: rounding, discounts, keys and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Launch criteria: rating at least 4.0, in stock, at least 500 reviews.
LAUNCH_MIN_RATING = 4.0
LAUNCH_MIN_REVIEWS = 500
# A category has a supply gap when its in-stock rate is strictly below 85%.
SUPPLY_GAP_THRESHOLD = 0.85


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x) -> Column:
    """Two decimals, halves away from zero: round(x * 100) / 100."""
    return F.round(_col(x) * 100) / 100


def exact_mean(x) -> Column:
    """Mean whose sum is exact (decimal) and so independent of partitioning and
    row order; the exact sum is then divided as a double."""
    c = _col(x)
    exact = c.try_cast("decimal(28,6)")
    # Values of 23 digits or more do not fit; they are added as doubles.
    rest = F.sum(F.when(exact.isNull(), c.cast("double")))
    return (F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))) / F.nullif(F.count(c), F.lit(0))


def safe_pct(num, den) -> Column:
    """100 * num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * 100, _col(den).cast("double"))


def discount_amount(listed, sale) -> Column:
    return r2(_col(listed) - _col(sale))


def discount_pct(listed, sale) -> Column:
    """Unrounded difference as a percentage of the list price; NULL when it is 0."""
    return r2(F.try_divide(_col(listed) - _col(sale), _col(listed)) * 100)


def snapshot_id(product_id, snapshot_date) -> Column:
    """Lower-case hex MD5 of the product id followed by YYYY-MM-DD; NULL date gives NULL."""
    return F.md5(F.concat(_col(product_id), _col(snapshot_date).cast("string")))


def positive_price(sale="sale_price") -> Column:
    """The observed price: sale price when above 0, else NULL (a missing price parses to 0)."""
    s = _col(sale)
    return F.when(s > 0, s)


def priced_discount(listed="listed_price", sale="sale_price", pct="discount_pct") -> Column:
    """discount_pct when both prices are above 0, else NULL."""
    return F.when((_col(sale) > 0) & (_col(listed) > 0), _col(pct))


def launch_ready(rating="rating", in_stock="in_stock", reviews="review_count",
                 min_rating: float = LAUNCH_MIN_RATING,
                 min_reviews: int = LAUNCH_MIN_REVIEWS) -> Column:
    """True when all three launch criteria hold; any NULL means not ready."""
    pred = (_col(rating) >= min_rating) & (_col(in_stock) == F.lit(True)) & (_col(reviews) >= min_reviews)
    return F.coalesce(pred, F.lit(False))


def week_start(d="snapshot_date") -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")
