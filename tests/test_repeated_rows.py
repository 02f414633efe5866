"""Repeated raw rows: counts by hand, and how often rows are shuffled for them."""

from shelfscope.plans.monitoring import repeated_raw_rows
from shelfscope.schemas import RAW_COLUMNS


def test_both_counts_need_one_shuffle(spark, capsys):
    """Made-up rows: one line loaded three times, at two load times."""
    loads = ["2025-01-01", "2025-01-01", "2025-01-08"]
    raw = spark.createDataFrame([tuple(t if c == "_loaded_at" else "x" for c in RAW_COLUMNS) for t in loads], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    found = repeated_raw_rows(raw)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [(r.copies, r.loads) for r in found.collect()] == [(3, 2)]
