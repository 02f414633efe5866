import random
import re
import time

from pyspark.sql import functions as F

from shelfscope.llm.disclosure import find_disclosures, find_values, sanitised
from shelfscope.llm.key_filter import KeyFilter

# The plain forms of the four kinds.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_values_equal_those_of_the_plain_forms():
    rng = random.Random(1)
    # Made-up fragments of addresses and numbers.
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+1", "4111 1111 1111 1111", "555", "01", "(", ")", "256", "1.2.3.4", "%", "é", "\n", "79927398713", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        plain = [(m.start(), n, kind, m.end()) for n, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text) if valid(kind, m[0])]
        assert find_values(text) == [(a, kind, b) for a, _, kind, b in sorted(plain)], text


def test_long_rows_of_the_same_character_take_linear_time():
    start = time.time()
    for part in ("a", "1", "1.", "@", "a@", "+1", "1-", "a@b.", " @a.b"):
        find_values(part * 300_000)
    assert time.time() - start < 60


def test_terms_that_reveal_a_value_are_added(spark):
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=2)) + rng.choice("xyz") for _ in range(n))

    rows = [(i, words(60)) for i in range(400)]
    # Made-up people: one whose name always stands beside the number, one named only once, and a copied passage.
    rows += [(1000 + i, f"{words(9)} Quillon at +1 (555) 010-7788 {words(9)}") for i in range(8)]
    rows += [(2000, f"{words(9)} Vandermast vandermast@mail.example {words(9)}")]
    copied = f"{words(9)} Ostrander 10.1.2.3 {words(9)}"
    edited = [copied.replace(copied.split()[i], "changed") for i in range(8)]
    rows += [(3000 + i, c) for i, c in enumerate([copied] * 10 + edited)] + [(None, None), (1, ""), (1, "")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, spans int")
    found = find_disclosures(docs, ["doc_id", "text"]).withColumn("clean", sanitised("text", "spans")).collect()
    assert len(found) == len(rows)
    for r in found:
        terms = [r.text[s.start:s.end] for s in r.spans if s.kind == "term"]
        assert terms == (["Quillon"] if r.doc_id and 1000 <= r.doc_id < 2000 else [])
        assert r.spans == sorted(r.spans, key=lambda s: s.start)
    clean = {r.doc_id: r.clean for r in found}
    assert "  at [phone] " in clean[1000] and "[email]" in clean[2000] and "[ip]" in clean[3000] and clean[None] is None and clean[5] == dict(rows)[5]
    milder = find_disclosures(docs, ["doc_id", "text"], remove=1.1).where("doc_id = 1003").select(sanitised("text", "spans")).first()[0]
    assert "[name] at [phone]" in milder
    assert find_disclosures(docs.limit(0), ["doc_id"]).count() == 0


def test_the_filter_passes_every_key_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    chosen = KeyFilter.of(keys.where("id % 10 = 0"), "key")
    passed = {r.id for r in keys.where(chosen.column("key")).collect()}
    assert {*range(0, 20_000, 10)} <= passed and len(passed) < 2100
    assert keys.where(KeyFilter.of(keys.limit(0), "key").column("key")).count() == 0
