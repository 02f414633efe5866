"""The cleaning parsers agree with a plain Python statement of the same rules
on generated text (made up by hypothesis for the test)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfscope.functions.cleaning import parse_in_stock, parse_price, parse_rating, parse_review_count

PRICE_ALPHABET = "0123456789.,$- abcK\t"


def price_rule(text):
    digits = re.sub(r"[^0-9.]", "", "0" if text is None else text)
    try:
        return float(digits) if re.fullmatch(r"[0-9]*\.?[0-9]*", digits) and digits not in ("", ".") else None
    except ValueError:
        return None


def reviews_rule(text):
    digits = re.sub(r"[^0-9]", "", "0" if text is None else text)
    if digits == "":
        return None
    value = int(digits)
    return value if value < 2**63 else None


def stock_rule(text):
    if text is None:
        return None
    return {"true": True, "false": False}.get(text.lower())


def rating_rule(text):
    if text is None:
        return None
    t = text.strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9.]+([eE][+-]?[0-9]+)?", t):
        return None
    try:
        return float(t)
    except ValueError:
        return None


texts = st.one_of(st.none(), st.text(alphabet=PRICE_ALPHABET, max_size=14))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=150, max_size=150), st.lists(st.one_of(st.none(), st.sampled_from(["TRUE", "false", " true", "1", "FaLsE", "yes"])), min_size=20, max_size=20))
def test_parsers_match_rules(spark, values, flags):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", parse_price("t").alias("p"), parse_review_count("t").alias("r"), parse_rating("t").alias("g")).collect()
    for row in got:
        assert row["p"] == price_rule(row["t"]), row["t"]
        assert row["r"] == reviews_rule(row["t"]), row["t"]
        assert row["g"] == rating_rule(row["t"]), row["t"]
    sf = spark.createDataFrame([(v,) for v in flags], "t string")
    for row in sf.select("t", parse_in_stock("t").alias("s")).collect():
        assert row["s"] == stock_rule(row["t"])
