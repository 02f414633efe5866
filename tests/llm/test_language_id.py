import random

from pyspark.sql import functions as F

from shelfscope.llm import language_id

# Made-up languages: words drawn from separate syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "se"], "bb": ["schn", "ung", "ach", "ver", "keit"], "cc": ["eau", "oux", "ille", "tre", "que"]}


def text_in(lang, rng, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(2)
    rows = [(i, text_in(lang, rng, rng.randint(5, 80)), lang, "old") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    learned = language_id.learn_dictionaries(docs.where(~language_id.held_out("doc_id")))
    tested = language_id.identify(docs.where(language_id.held_out("doc_id")), learned)
    right, n, kept = tested.agg(F.count_if(F.expr("lang_pred = lang")), F.count("*"), F.count_if(~F.col("rejected"))).first()
    assert n > 60 and right / n > 0.97 and kept / n > 0.95


def test_the_margin_does_not_shrink_with_length(spark):
    rng = random.Random(3)
    labelled = spark.createDataFrame([(i, text_in(lang, rng, 80), lang) for i, lang in enumerate(list(SYLLABLES) * 60)], "doc_id bigint, text string, lang string")
    texts = spark.createDataFrame([(n, text_in("bb", rng, n)) for n in (3_000, 300_000)], "doc_id bigint, text string")
    short, long = language_id.identify(texts, language_id.learn_dictionaries(labelled)).orderBy("doc_id").collect()
    assert short.lang_pred == long.lang_pred == "bb" and not long.rejected and long.score > short.score / 2


def test_odd_texts(spark):
    rows = [(1, None, "aa"), (2, "", "aa"), (3, "123 !?", None), (4, "kato miru " * 30_000, None), (None, "schnung achver", "bb"), (5, "katomi rusekato", "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = language_id.identify(docs, language_id.learn_dictionaries(docs)).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "aa", "aa", "aa"]
    assert all(0 <= r.score <= 1 for r in found) and [r.rejected for r in found[:3]] == [True] * 3
    assert {r.lang_pred for r in language_id.identify(docs, language_id.learn_dictionaries(docs.limit(0))).collect()} == {"und"}
