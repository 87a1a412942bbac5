"""Page and vector operators, on small rows made up for the tests."""

import numpy as np
import pytest

from targetwise.llm import embeddings, html_text
from targetwise.llm.components import connected_components

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First   line,<b> bold</b>.<br><p>Second &eacute;.</p><form><input>Send</form>
<aside>More</aside><ul><li>one<li>two</ul><section id="comments"><p>Nice post, thanks a lot for it!</p></section></article>
<footer>&copy; 2020</footer></body></html>"""


def test_article_text():
    assert html_text.main_text(PAGE) == "A & B\nFirst line, bold.\nSecond é.\none\ntwo"


def test_text_without_an_article_element():
    body = "".join(f"<p>Sentence {i}, with some more words in it, and an end.</p>" for i in range(5))
    page = f"<body><div class=menu><a>x</a></div><div><div>{body}</div></div><div><a>About</a></div></body>"
    assert html_text.main_text(page).count("\n") == 4 and "About" not in html_text.main_text(page)


@pytest.mark.parametrize("wrapper", [
    "div class='site has-sidebar'", "div class=no-sidebar", "div class='content-sidebar-wrap'", "div class='post comments-open'",
    "form id=page", "div class=widget"])
@pytest.mark.parametrize("holder", ["article", "div"])
def test_wrappers_keep_the_text_they_hold(wrapper, holder):
    page = f"<body><{wrapper}><{holder}><p>A first sentence, with words.</p><svg/><p>A second one, with more.</p></{holder}>"
    page += f"</{wrapper.split()[0]}><div class='cookie-notice'>We use cookies.</div></body>"
    assert html_text.main_text(page) == "A first sentence, with words.\nA second one, with more."


def test_a_long_quotation_leaves_the_other_paragraphs():
    headline, plain, item = "A headline of some forty characters here", "Some words, and more of them, in a row. " * 4, "An item, short"
    quotation = "A long quotation, with marks; it goes on. " * 40
    page = f"<body><div><div><h1>{headline}</h1></div><div><p>{plain}</p><blockquote><p>{quotation}</p></blockquote>"
    page += f"<ul><li>{item}</li></ul><p>{plain}</p></div></div><div><a>About</a></div></body>"
    assert html_text.main_text(page).split("\n") == [headline, plain.strip(), quotation.strip(), item, plain.strip()]


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain < text"), (4, "<p>open <b>tags"), (5, "<!-- never closed <p>x"), (6, "<div><script>x")]
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found == {1: ("", 0), 2: ("", 0), 3: ("plain < text", 12), 4: ("open tags", 9), 5: ("", 0), 6: ("", 0)}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * 0.35
    x[250:280] = x[0]
    x = x.astype(np.float32).astype(float)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(300)
    while (new := np.array([group[row].min() for row in linked])).tolist() != group.tolist():
        group = new
    want = {i: (int(linked[i].sum()) - 1, int(group[i]), int(group[i]) == i) for i in range(300)}
    want |= {300 + i: (0, 300 + i, True) for i in range(len(odd))}
    for tile in (40, 8192):
        got = embeddings.near_duplicate_vectors(table, tile=tile, leading=6).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert embeddings.near_duplicate_vectors(table.where("vec_id > 299")).count() == len(odd)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 400).selectExpr("id * 7 % 401 a", "(id + 1) * 7 % 401 b").repartition(5)
    found = connected_components(chain).collect()
    assert len(found) == 399 and {r.root for r in found} == {1}


STORY = "".join(f"<p>Paragraph {i} tells the story, with enough words in it to read as plain prose, one after another.</p>" for i in range(6))
LINES = [f"Paragraph {i} tells the story, with enough words in it to read as plain prose, one after another." for i in range(6)]


# Invented pages: the story, and what stands around or within it.
@pytest.mark.parametrize("page", [
    f"<div>{STORY}</div><article><p>Teaser one</p></article>",
    *[f"<article>{STORY}<div {name}><p>Something else, that nobody asked for.</p></div></article>" for name in (
        'class="ad-slot-3"', 'class="subscribe-now"', 'class="comments-section"', 'id="comment-12"')],
    f'<article>{STORY}<ul><li><a href="/a">Another story</a><li><a href="/b">One more story</a></ul></article>',
    f'<div class="content-sidebar-wrap has-sidebar"><main>{STORY}</main></div>',
    f'<div class="post comments-open">{STORY}</div>',
    "<div>" * 4000 + STORY + "</div>" * 4000,
    f"<article>{STORY}</article>" + "<div><b>" * 4000,
])
def test_only_the_story_is_kept(page):
    assert html_text.main_text(page).split("\n") == LINES


def test_a_stray_quote_ends_no_tag():
    assert html_text.main_text(f'<article>{STORY}<p>See <a title="5" disk" href=x>the disk</a>, and <i title="a > b">more</i> of it.</p></article>').split(
        "\n") == [*LINES, "See the disk, and more of it."]
