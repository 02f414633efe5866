import random

from shelfscope.llm.jobs import LICENSE_TEXTS
from shelfscope.llm.license_scan import OrderedTemplates, Template, find_templates, words_of

TEMPLATES = [Template("mit", "under the MIT license", 1.0, True), Template("nc", "cc by nc", 1.0, True),
             Template("long", "Permission is hereby granted free of charge to any person obtaining a copy", 0.8), Template("none", "?!")]


def plain_places(words, phrase):
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def test_places_and_blocks_equal_a_full_comparison(spark):
    rng = random.Random(7)
    pool = words_of(" ".join(t.text for t in TEMPLATES)) + ["x", "é"]
    rows = []
    for i in range(400):
        words = rng.choices(pool, k=rng.randint(0, 90))
        if i % 3 == 0:
            words[rng.randint(0, len(words)):0] = rng.choice(TEMPLATES).text.split()
        rows.append((i, " ".join(words).upper() if i % 2 else "\n".join(words), "n"))
    found = find_templates(spark.createDataFrame(rows, "doc_id bigint, text string, n_words string"), TEMPLATES, ["doc_id"]).collect()
    texts = {i: words_of(t) for i, t, _ in rows}
    half = len(words_of(TEMPLATES[2].text))
    target = set(words_of(TEMPLATES[2].text))
    for r in found:
        words = texts[r.doc_id]
        assert r.n_words == len(words)
        assert sorted((p.label, p.start) for p in r.places) == sorted((t.label, at) for t in TEMPLATES[:2] for at in plain_places(words, words_of(t.text)))
        blocks = [s for s in range(0, max(1, len(words) - half), half) if len(target & set(words[s:s + 2 * half])) >= 0.8 * len(target)]
        assert [m.start for m in r.matches] == blocks


def test_odd_texts(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "CC-BY-NC, cc by\nnc"), (3, "É under the mit licenseé")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = find_templates(docs, TEMPLATES, ["doc_id"]).orderBy("doc_id").collect()
    assert [(r.n_words, [(p.label, p.start) for p in r.places]) for r in found] == [(0, []), (0, []), (0, []), (6, [("nc", 0), ("nc", 3)]), (5, [])]
    assert find_templates(docs.limit(0), TEMPLATES, ["doc_id"]).count() == 0
    assert OrderedTemplates([], {}).prefixes == {}


def test_similar_notices_get_no_wrong_label(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": [],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc"],
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": [],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": ["gpl"],
        "All authors reserved rights to the data.": [], "Copyright 2020. All rights reserved.": ["all-rights-reserved"],
    }
    docs = spark.createDataFrame([(t,) for t in notices], "text string")
    found = {r.text: sorted({m.label for m in r.matches}) for r in find_templates(docs, LICENSE_TEXTS, ["text"]).collect()}
    assert found == notices
