import random

import pytest

from ledgerlens.llm import extraction as op
from ledgerlens.llm.html_blocks import blocks_of

PAGE = """<!DOCTYPE html><html><head><title>Head line</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>The site</p></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<%s><h1>Fish &amp; chips</h1><p>First   paragraph,
 with <b>bold and <a href="#">linked</a> words.<br><p>Second &copy; paragraph &lt;here&gt; is longer than the first one was.
<div class="ad">Buy now!</div><p>Third paragraph ends the story of the day.</p></%s>
<section class="comments"><h3>Comments</h3><p>I liked this a lot, thank you.</p></section>
<form><label>Mail</label><button>Send</button></form><aside>More stories</aside><footer>&copy; site</footer></body></html>"""
STORY = ("Fish & chips\nFirst paragraph, with bold and linked words.\nSecond © paragraph <here> is longer than the first one was.\n"
         "Third paragraph ends the story of the day.")


@pytest.mark.parametrize("form", ["article", 'div class="post-content"', "main"])
def test_article_is_told_from_what_surrounds_it(form):
    assert op.main_text(PAGE % (form, form.split(" ")[0]), op.block_field()) == STORY


def test_held_out_layouts():
    rng, wrong, blocks = random.Random(1234), 0, 0
    for _ in range(200):
        page = blocks_of(op.layout_page(rng))
        kept = op.block_field().decode(page)
        wrong += sum((b.label == op.MAIN) != k for b, k in zip(page, kept))
        blocks += len(page)
    assert wrong < 0.01 * blocks


def test_only_line_breaks_part_words():
    page = "<p>inter<wbr>national<img src='a.png'>ly<br>known <br> place<hr>end</p>"
    assert [b.text for b in blocks_of(page)] == ["internationally known place", "end"]


def test_every_page_gives_a_row(spark):
    html = [None, "", "<", "plain text only, without a tag.", "<article><p>" + "word " * 100_000 + "</article>", "<p>" * 3000 + "deep",
            "<article><p>a\x00b</p></article>", "<script>never closed", PAGE % ("article", "article")]
    pages = spark.createDataFrame([(i, h, i) for i, h in enumerate(html)], "page_id long, html string, text int")
    rows = {r.page_id: r.text for r in op.extract_main_text(pages).collect()}
    assert len(rows) == len(html) and rows[0] == rows[1] == rows[7] == ""
    assert rows[4] == " ".join(["word"] * 100_000) and rows[8] == STORY
    assert op.extract_main_text(pages.limit(0)).count() == 0
