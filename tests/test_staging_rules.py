"""Cleaning rules, one raw field changed at a time from a valid row."""

import datetime as dt

import pytest

from shelfscope.plans.staging import build_staging, rejected_snapshot_rows
from shelfscope.schemas import RAW_COLUMNS

# A made-up catalog row for the tests; each case changes one field.
BASE = {
    "sku": "A", "name": "Widget", "brandName": "Acme", "nodeName": "Tools", "listedPrice": "20.00",
    "salePrice": "15.00", "currency": "USD", "rating": "4.0", "reviewCount": "10", "inStock": "True",
    "scrapedDate": "2025-01-06T10:00:00Z", "url": "https://shop.example/p/A",
    "_source_file": "cat_2025_01_06.csv", "_loaded_at": "2025-01-07T00:00:00.000001+00:00",
}


def one_row(spark, **changes):
    row = dict(BASE, **changes)
    df = spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS)], ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    return build_staging(df).collect()


CASES = [
    ("sku", "\tA1 ", "product_id", "A1"),
    ("sku", " A1　", "product_id", "A1"),
    ("sku", "  ", "product_id", "unknown"),
    ("sku", "b0x1", "product_id", "b0x1"),
    ("name", "  ", "product_name", ""),
    ("salePrice", "$1,299.99", "sale_price", 1299.99),
    ("salePrice", None, "sale_price", 0.0),
    ("salePrice", "see cart", "sale_price", None),
    ("salePrice", "-5", "sale_price", 5.0),
    ("salePrice", "12,99", "sale_price", 1299.0),
    ("salePrice", "$9.99 - $19.99", "sale_price", None),
    ("rating", "4.5", "rating", 4.5),
    ("rating", "7", "rating", 7.0),
    ("rating", " 4.5 ", "rating", 4.5),
    ("rating", "4.5 out of 5", "rating", None),
    ("rating", "4.5f", "rating", None),
    ("rating", "unrated", "rating", None),
    ("rating", "NaN", "rating", None),
    ("reviewCount", "1,234 ratings", "review_count", 1234),
    ("reviewCount", "123.0", "review_count", 1230),
    ("reviewCount", "1.2K", "review_count", 12),
    ("reviewCount", None, "review_count", 0),
    ("reviewCount", "99999999999999999999", "review_count", None),
    ("inStock", "TRUE", "in_stock", True),
    ("inStock", "False", "in_stock", False),
    ("inStock", " true", "in_stock", None),
    ("inStock", "1", "in_stock", None),
    ("scrapedDate", "2025-01-06T23:59:59Z", "snapshot_date", dt.date(2025, 1, 6)),
    ("scrapedDate", "2025-01-06T10:00:00.123Z", "snapshot_date", None),
    ("scrapedDate", "2025-01-06", "snapshot_date", None),
    ("scrapedDate", "2025-02-30T10:00:00Z", "snapshot_date", None),
    ("scrapedDate", "2025-01-06 10:00:00", "snapshot_date", None),
    ("scrapedDate", "2025-01-06T24:00:00Z", "snapshot_date", None),
    ("scrapedDate", "2025-01-06T10:60:00Z", "snapshot_date", None),
    ("scrapedDate", "2024-02-29T10:00:00Z", "snapshot_date", dt.date(2024, 2, 29)),
    ("scrapedDate", "2025-1-6T10:00:00Z", "snapshot_date", None),
    ("scrapedDate", " 2025-01-06T10:00:00Z\t", "snapshot_date", dt.date(2025, 1, 6)),
    ("scrapedDate", "2025-01-06T10:00:00+00:00", "snapshot_date", None),
    ("currency", " USD", "currency", "USD"),
]


@pytest.mark.parametrize("field,value,column,expected", CASES)
def test_single_field(spark, field, value, column, expected):
    rows = one_row(spark, **{field: value})
    assert len(rows) == 1
    got = rows[0][column]
    if isinstance(expected, float):
        assert got == pytest.approx(expected)
    else:
        assert got == expected


@pytest.mark.parametrize("field", ["sku", "name"])
def test_missing_identity_dropped(spark, field):
    assert one_row(spark, **{field: None}) == []


@pytest.mark.parametrize("sale,listed", [(None, None), ("x", "y"), (None, "y"), ("0", "-0")])
def test_no_price_dropped(spark, sale, listed):
    assert one_row(spark, salePrice=sale, listedPrice=listed) == []


def test_one_price_enough(spark):
    assert len(one_row(spark, salePrice="see cart", listedPrice="3")) == 1


def test_scraped_at_is_utc_instant(spark):
    row = one_row(spark, scrapedDate="2025-01-06T23:59:59Z")[0]
    assert row["scraped_at"] is not None


def test_rejected_rows_partition_raw(spark):
    rows = [
        dict(BASE),
        dict(BASE, sku=None),
        dict(BASE, name=None, salePrice=None, listedPrice=None),
        dict(BASE, salePrice="n/a", listedPrice=None),
        dict(BASE, sku="  "),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    kept = build_staging(df).count()
    reasons = sorted(r["reason"] for r in rejected_snapshot_rows(df).collect())
    assert kept == 2
    assert reasons == ["missing_identity", "missing_identity", "no_price"]
