import random

from shelfscope.llm.line_dedup import remove_repeated_passages


def line(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def test_repeated_passages_stay_once_and_clean_text_stays(spark):
    rng = random.Random(8)
    own = {i: [line(rng, rng.randint(3, 20)) for _ in range(12)] for i in range(40)}
    long_line, block = line(rng, 60), [line(rng, 12) for _ in range(16)]
    texts = {i: list(lines) for i, lines in own.items()}
    for i in (3, 9, 17, 30):
        texts[i][5:5] = [long_line]
    for i in (4, 11, 25):
        texts[i][i % 7:i % 7] = block
    for i in range(40):
        texts[i].insert(rng.randint(1, 5), "Shared by all")
    rows = [(i, "\n".join(t), 7) for i, t in texts.items()] + [(100, "\n".join(texts[20]), 7), (100, "\n".join(texts[20]), 7)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string, removed_lines int")).collect()
    after = {r.doc_id: (r.text.split("\n") if r.text else []) for r in found}
    assert len(found) == 42 and after[100] == []
    assert [i for i in range(40) if long_line in after[i]] == [3]
    assert after[4] == texts[4]
    for i in (11, 25):
        # The shared line may stand after the first line of the block and cut it off.
        assert [x for x in block if x in after[i]] in ([], block[:1])
    for i in range(40):
        assert [x for x in after[i] if x in own[i]] == own[i] and "Shared by all" in after[i]


def test_passages_of_few_short_lines_are_removed_whole(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for n, (lines, words) in enumerate([(2, 30), (3, 20), (4, 15), (5, 12), (8, 10), (60, 1)] * 5):
        passage = [line(rng, words) for _ in range(lines)]
        for doc in (2 * n, 2 * n + 1):
            own = [line(rng, 9) for _ in range(6)]
            rows.append((doc, "\n".join(own[:3] + passage + own[3:])))
            expected[doc] = "\n".join(own) if doc % 2 else rows[-1][1]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_repeats_within_a_text_and_without_spaces(spark):
    # Made-up Chinese lines.
    rng = random.Random(6)
    chinese = "\n".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(30)) for _ in range(4))
    rows = [(1, "\n".join(["x"] * 120)), (2, chinese), (3, f"own line\n{chinese}\nend"), (4, "}\n}\nreturn"), (5, "}\n}\nreturn")]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: "\n".join(["x"] * 50), 2: chinese, 3: "own line\nend", 4: rows[3][1], 5: rows[4][1]}


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (2, "\n\n"), (2, "\n\n"), (3, "a"), (None, "a"), (4, "x\n" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = remove_repeated_passages(docs).collect()
    assert len(found) == 7 and sum(r.text is None for r in found) == 1 and sum(r.text == "a" for r in found) == 2
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def without_repeats(rows, passage_words):
    """Every line goes that lies in a long enough stretch which also stands earlier, found by looking at all stretches."""
    texts = sorted(rows)
    first, kept = {}, {}
    for doc, text in texts:
        lines = text.split("\n")
        total = [0]
        for x in lines:
            total.append(total[-1] + len(x.split()))
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                # Only stretches that begin or end as late or early as they can.
                if total[b] - total[a] >= passage_words and (total[b - 1] - total[a] < passage_words and lines[a].split() or total[b] - total[a + 1] < passage_words and lines[b - 1].split()):
                    place = first.setdefault("\n".join(lines[a:b]), (doc, a))
                    if place != (doc, a) and not (place[0] == doc and a < place[1] + b - a):
                        gone |= {*range(a, b)}
        kept[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return kept


def test_equals_a_look_at_all_stretches(spark):
    rng = random.Random(11)
    stock = [line(rng, n) for n in (1, 1, 2, 3, 5, 8, 13)] + [""]
    passages = [[rng.choice(stock) for _ in range(rng.randint(2, 9))] for _ in range(12)]
    rows = []
    for i in range(150):
        lines = [x for _ in range(rng.randint(1, 4)) for x in (rng.choice(passages) if rng.random() < 0.6 else [line(rng, rng.randint(1, 9)), rng.choice(stock)])]
        rows.append((i, "\n".join(lines)))
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), passage_words=12).collect()
    assert {r.doc_id: r.text for r in found} == without_repeats(rows, 12)


def test_untouched_texts_are_not_shuffled(spark):
    rng = random.Random(12)
    rows = [(i, "\n".join(line(rng, 12) for _ in range(9))) for i in range(30)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == rows and found.agg({"removed_lines": "sum"}).first()[0] == 0
