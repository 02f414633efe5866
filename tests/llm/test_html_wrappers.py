from shelfscope.llm.html_tree import parse
from shelfscope.llm.html_wrappers import combine, extract_main_text, main_text, plan_of, wrap
from shelfscope.llm.link_trust import host_of

# Made-up pages of two templates.
MARKED = """<!DOCTYPE html><html><head><title>T {0}</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">{0}</a></li></ul></nav><!-- <p>gone</p> --><div class="ad">buy {0}</div>
<article><h1>Title&nbsp;{0}</h1><p><b>First  &amp; {0}.<br>next<p>Second<em>ary</em>
line</p><ul><li>one<li>two</ul><div class="reader-comments"><p>I disagree {0}</p></div></article>
<div class="sidebar">side</div><form>Name <input name=x></form><footer>&copy; {0}</footer></body></html>"""
PLAIN = """<body><div><a href=/>Home</a> <a href=/n>News</a></div><div><p>Read our new offers</p></div><h1>About {0}</h1><div><p>Body {0} text</p>{1}</div><p>All rights</p>"""


def test_main_text_of_marked_and_plain_pages(spark):
    rows = [(i, "http://a.org/1", MARKED.format(i)) for i in range(5)] + [(10 + i, "http://b.org/", PLAIN.format(i, "<p>More %d</p>" % i * (i % 3))) for i in range(6)]
    rows += [(20, None, MARKED.format(20)), (21, "http://a.org/2", None), (22, "http://a.org/3", ""), (23, "http://a.org/4", "just < words &lt;b&gt;"), (24, "x", "<p>unclosed <b 'oops")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'old' as text")
    found = {r.page_id: r.text for r in extract_main_text(pages, host_of("url")).collect()}
    for i in (0, 4, 20):
        assert found[i] == f"Title {i}\nFirst & {i}. next\nSecondary line\none\ntwo"
    assert found[10] == "About 0\nBody 0 text" and found[12] == "About 2\nBody 2 text\nMore 2\nMore 2"
    assert found[21] == found[22] == "" and found[23] == "just < words <b>" and found[24].startswith("unclosed")
    assert extract_main_text(pages.limit(0), host_of("url")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    copy = "<h1>Opening hours</h1><p>Monday to Friday</p>"
    rows = [(i, f"http://one.org/{i}", copy) for i in range(3)]
    rows += [(10 + i, f"http://many.org/{i}", PLAIN.format(i, "")) for i in range(8)]
    rows += [(20 + i, f"http://many.org/copy{i}", PLAIN.format("us", "<table><td>Only here</table>")) for i in range(4)]
    # Pages that differ in a part; few of the host's pages have the table.
    rows += [(30 + i, f"http://many.org/like{i}", PLAIN.format(f"like {i}", "<table><td>Only here</table>")) for i in range(3)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), host_of("url")).collect()}
    assert {found[i] for i in range(3)} == {"Opening hours\nMonday to Friday"}
    assert found[10] == "About 0\nBody 0 text" and {found[20 + i] for i in range(4)} == {"About us\nBody us text\nOnly here"}
    assert found[31] == "About like 1\nBody like 1 text\nOnly here"


def test_wrapper_has_slots_options_and_repeats():
    pages = ["<div><h1>A</h1><p>x</p><p>y</p></div><i>same</i>", "<div><h1>B</h1><p>z</p><table></table></div><i>same</i>"]
    first, second = (wrap(parse(p)) for p in pages)
    assert combine(first, second).pattern() == "<#page>same<div><h1>#text</><p>#text</>+<table></>?</></>"


def test_very_long_pages_are_read_whole():
    page = parse("<p>" + "<b>word " * 50_000 + "<p>end" + "<div>" * 300)
    assert len(page.children[0].texts()[0]) == 5 * 50_000 - 1
    nested = parse("<div>x" * 5000)
    assert main_text(nested, plan_of(wrap(nested))).count("x") == 5000


def test_parts_stay_whatever_their_ids_say(spark):
    # Made-up pages whose headings and sections have ids of their own; a notice stands in every article.
    notice = "This text may be copied for any purpose as long as the society of its authors is named beside it. " * 8
    own = " grow in many places, and what is said of one of them holds for most of the others as well"
    page = ('<article><h1>On {0}</h1><section id="search-algorithms"><h2 id="related-work">Related work</h2><p>Trees {0}{2}.</p></section><figure><figcaption>A tree {0}</figcaption></figure>'
            '<p>Then <math><mi>x</mi><mo>=</mo><mn>{0}</mn></math>.</p><div id="cookie-notice">cookies</div><div class="related-posts">more</div><p>{1}</p><h2>Notes</h2></article>')
    rows = [(i, f"http://c.org/{i}", page.format(i, notice, own)) for i in range(12)]
    rows += [(20 + i, f"http://d.org/{i}", page.format(0, notice, own) + f"<p>{i}") for i in range(5)]  # copies of one article
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), host_of("url")).collect()}
    assert found == {i: f"On {i}\nRelated work\nTrees {i}{own}.\nA tree {i}\nThen x={i}.\nNotes" for i in range(12)} | {
        20 + i: f"On 0\nRelated work\nTrees 0{own}.\nA tree 0\nThen x=0.\n{notice.strip()}\nNotes" for i in range(5)}


def test_wrapper_stays_as_small_as_the_template():
    merged = None
    for i in range(400):
        node = wrap(parse(f"<main><h1 id='title-{i}'>T</h1><section id='part-{i}'><p>a</p></section><h2 id='end-{i}'>b</h2></main>"))
        merged = node if merged is None else combine(merged, node)
    assert [c.label for c in merged.children[0].children] == ["h1", "section", "h2"]
