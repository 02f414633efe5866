"""Column -> Column parsers that turn scraped catalog text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import utrim

# The product id of rows with a blank SKU.
UNKNOWN_PRODUCT = "unknown"

# Accepted rating text: optional sign, digits and dots, optional exponent.
RATING_PATTERN = r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$"

# The only accepted scrape time shape: yyyy-mm-ddThh:mm:ssZ, always UTC.
SCRAPED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_product_id(sku) -> Column:
    """Trimmed SKU; a blank SKU becomes 'unknown'. Case is kept."""
    return F.coalesce(F.nullif(utrim(sku), F.lit("")), F.lit(UNKNOWN_PRODUCT))


def parse_price(text) -> Column:
    """Price text to double: missing text counts as '0', every character other
    than a digit or a dot is dropped, and text that still is no number is NULL.

    So '$1,299.99' is 1299.99, '-5' is 5, '12,99' is 1299 and 'see cart' is NULL.
    """
    digits = F.regexp_replace(F.coalesce(_col(text), F.lit("0")), r"[^0-9.]", "")
    return digits.try_cast("double")


def parse_rating(text) -> Column:
    """Rating text to double when the trimmed text is a plain number, else NULL."""
    t = utrim(text)
    return F.when(t.rlike(RATING_PATTERN), t.try_cast("double"))


def parse_review_count(text) -> Column:
    """Review count text to bigint: missing counts as '0', all non-digits are
    dropped (dots included, so '123.0' is 1230), empty or overflowing is NULL."""
    digits = F.regexp_replace(F.coalesce(_col(text), F.lit("0")), r"[^0-9]", "")
    return digits.try_cast("bigint")


def parse_in_stock(text) -> Column:
    """'true' / 'false' in any case, untrimmed; anything else is NULL."""
    low = F.lower(_col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_scraped_at(text) -> Column:
    """Scrape time as a UTC instant when the trimmed text is exactly
    yyyy-mm-ddThh:mm:ssZ and a valid time; otherwise NULL.

    Once the shape is checked, Spark's ISO-8601 cast parses it (it rejects
    impossible days and hours); the trailing 'Z' fixes the zone, so the session
    time zone does not change the result.
    """
    t = utrim(text)
    return F.when(t.rlike(SCRAPED_AT_PATTERN), t.try_cast("timestamp"))


def derive_snapshot_date(text) -> Column:
    """UTC calendar date of a valid scrape time, taken from its own text so it
    does not depend on the session time zone."""
    t = utrim(text)
    return F.when(parse_scraped_at(text).isNotNull(), F.substring(t, 1, 10).try_cast("date"))


def cast_loaded_at(text) -> Column:
    """ISO-8601 load time with offset to a timestamp instant."""
    return _col(text).cast("timestamp")
