"""Main text of pages made up for the test, and of all pages of the smallest table."""

import html
import re

from airgrid.llm.main_text import extract_main_text, main_text, page_texts

PAGE = """<!DOCTYPE html><html><head><title>Site | A title</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><header><h1>The Site</h1></header><nav><ul><li><a href="/x">Menu, one.</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, a lot of them, and we would like you to agree to that.</p></div>
<article><header><h1>A  title</h1></header><p><b>First&nbsp;bold</b> words,<br>then &lt;more&gt; &amp; more.<p>Second, with
<a href="y">a link</a>.</p><!-- <p>hidden</p> --><div class='ad'>Buy this now, it is very good, and cheap.</div>
<ul><li>one<li>two</ul><blockquote>Quoted.</blockquote></article>
<aside><p>Other stories, long enough to look like an article, with commas.</p></aside>
<div id="comments"><p>First! I am a reader, and I have a lot to say about this.</p></div>
<form><label>Name</label><button>Send</button></form><footer><p>&copy; The Site, all rights reserved.</p></footer></body>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == ("A title\n\nFirst bold words, then <more> & more.\n\nSecond, with a link.\n\none\n\ntwo"
                               "\n\nQuoted.")


def test_wrappers_named_after_their_surroundings():
    article = "<article><h1>A title</h1><p>The first sentence, and more.</p></article>"
    prose = "<h1>A title</h1><p>The first sentence, and more.</p>"
    comments = '<div id="comments"><article><p>First! I have a lot to say, and more to say than the text.</p></article></div>'
    for start, end in [('<div class="content has-sidebar">', "</div>"), ("<div class='no-sidebar'>", "</div>"),
                       ("<div id=page_with-banner>", "</div>"), ('<form action="/">', "</form>"),
                       ('<form><div class="sidebar-right">', "</div></form>"), ('<div class="comments-open">', "</div>")]:
        side = '<div class="sidebar"><p>Other, news.</p></div><nav>Menu, one.</nav>'
        for text in (article, prose):
            assert main_text(f"<body>{start}{text}{side}{end}</body>") == "A title\n\nThe first sentence, and more.", start
        assert main_text(f"<body>{start}{article}{side}{end}{comments}</body>") == (
                "A title\n\nThe first sentence, and more."), start


def test_long_comments_and_adverts_stay_out():
    for text in ("<article><p>A short text, whole.</p></article>", "<div><p>A short text, whole.</p></div>"):
        for name in ("comments", "ad", "cookie-notice", "related"):
            other = f'<div class="{name}"><article><p>{"Much more text, by others. " * 20}</p></article></div>'
            assert main_text(f"<body>{text}{other}</body>") == "A short text, whole."


def test_short_blocks_of_pages_without_an_article_element():
    prose = f"<p>{'Some words, and more of them, in a sentence. ' * 9}</p>"
    short = ("<ul><li>one<li><a href=x>two</a></ul><table><tr><th>Year<th>Sum<tr><td>2001<td>17</table>"
             "<figure><img src=x><figcaption>A caption</figcaption></figure>")
    menu = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"
    texts = ["A title", "one", "two", "Year", "Sum", "2001", "17", "A caption"]
    for page in (f"<div>{menu}</div><div><div><h1>A title</h1></div>{prose}{short}{prose}</div>",
                 f"<div>{menu}</div><div><div><h1>A title</h1></div><div>{prose}{short}{prose}</div></div>",
                 f"{menu}<div><h1>A title</h1></div><div>{prose}<h2>Part</h2>{short}</div>",
                 f"{menu}<section><div><h1>A title</h1></div><div>{prose}</div><div>{short.replace('<a href=x>', '')}</div></section>"):
        got = main_text(f"<html><body>{page}</body></html>").split("\n\n")
        assert [t for t in got if len(t) < 100 and t != "Part"] == texts, page


def test_drawings_without_an_end_tag():
    for drawing in ("<svg class='icon' viewBox=\"0 0 9 9\"/>", '<svg><path d="M0"/><text>drawn</text></svg>',
                    '<svg width=9><title>Icon</title><path d="M0 0">', '<svg><g><a href="x"><text>map</text></a></g></svg>'):
        page = f"<article><h1>A {drawing}title</h1><p>The first, {drawing}</p><p>and the second, sentence.</p></article>"
        assert main_text(page).split("\n\n")[1:] == ["The first,", "and the second, sentence."], drawing
        assert main_text(page.replace(f"{drawing}title", "title")).startswith("A title\n\n")


def test_sections_named_after_their_topic():
    told = "The company held a third of it in spring, and a good deal more of it by the end of the year."
    for name in ("market-share", "job-search", "tasting-menu", "social_history"):
        part = f'<section id="{name}"><h2>A part</h2><p>{told}</p></section>'
        bar = f'<div class="{name}"><a href=x>Send, now</a> <a href=y>Print</a></div><ul class="share"><li>Share this.</ul>'
        assert main_text(f"<article><p>{told}</p>{part}{bar}</article>") == f"{told}\n\nA part\n\n{told}", name
        hidden = f'<div class="comments">{part}</div>'
        assert main_text(f"<article><p>{told}</p>{hidden}</article>") == told


def test_odd_pages(spark):
    rows = [(1, None, None, 1), (2, "u", "", 1), (3, "u", "plain, text < 3", 1), (4, "u", "<p>" * 20_000 + "x", 1),
            (5, "u", "<nav>only</nav>", 1), (6, "u", "<article><p>cut off in the mid", 1), (7, "u", "<div" * 9000, 1)]
    got = {r.page_id: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert [got[i].text for i in (1, 2, 3, 4, 5, 6)] == ["", "", "plain, text < 3", "x", "", "cut off in the mid"]
    assert all(r.n_chars == len(r.text) for r in got.values()) and len(got) == 7


def test_pages_of_a_table(spark, tiny):
    """The pages there keep all their text in one article element without other parts."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    rows = page_texts(spark, tiny).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(b for b in blocks if b)
