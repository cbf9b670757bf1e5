"""Test main text extraction on synthetic articles in a variety of HTML layouts."""

from random import Random

import pytest

from metaferry.llm.main_text import extract_main_text, extract_text_from_html
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import expected_rows, create_df, collect_rows

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p>By someone</p></header>{paragraphs}<div class="ad">{short}</div>
        <footer>{short}</footer></article><section id="comments"><article><p>{long}</p></article>
        </section></main><aside><p>{long}</p></aside><footer>{short}</footer>""",
    "classes": """<div class="cookie-notice">{short}</div><div id="page" class="has-sidebar">
        <div class="post"><h1>{title}</h1><div class="entry">{paragraphs}</div></div>
        <div class="sidebar"><p>{long}</p></div><div class="comment-list"><p>{long}</p></div></div>
        <form><label>{short}</label><button>Send</button></form>""",
    "nameless": """<div>{menu}</div><div><p>{short}</p></div><div><div><h1>{title}</h1>{paragraphs}
        </div><div><h3>More</h3><p>{short}</p>{menu}</div></div><div><div><b>Ann</b><p>{long}</p>
        </div><div><b>Bo</b><p>{short}</p></div></div><div>{short}</div>""",
    "generated classes": """<div class="x1">{menu}</div><div class="x2"><h1>{title}</h1>{boxes}
        </div><div class="x3"><div>{short}</div><div>{short}</div></div>
        <div class="x4">{short}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{short}
        <tr><td>{short}</table>""",
    "wrapped in a form": """<form><nav>{menu}</nav><div><h1>{title}</h1>{sections}</div></form>""",
    "flat": """<div>{menu}</div><div>{short}</div><h1>{title}</h1>{paragraphs}<div>{short}</div>""",
    "own header": """<div class="header"><h1>The Site</h1></div><div class="post">
        <div class="post-header"><h1>{title}</h1>Today</div>{paragraphs}</div>""",
    "inline adverts": """<article><h1>{title}</h1>{first}<span class="ad">{short}</span>{rest}
        <ins class="advert"> <b class="x">{short}</b> </ins></article>""",
    "compound names": """<article><h1>{title}</h1>{paragraphs}<div class="cookieNotice">{short}
        </div><div class="adsbox">{short}</div><ol class="commentlist"><li><p>{long}</ol>
        <div id="userComments"><p>{long}</p></div></article>""",
    "lesser headline": """<header><h1>The Site</h1><p>{long}<p>{long}</header><article><header>
        <div><h2>{title}</h2></div>Today</header>{paragraphs}</article>""",
    "linked headline": """<div><h1><a href="/">Site</a></h1></div><article><h2><a href="/a">{title}
        </a></h2>{paragraphs}<aside><h1>See also</h1>{menu}</aside></article>""",
    "comments as articles": """<article><h1>{title}</h1>{paragraphs}<footer>{long}</footer>
        <div><article><p>{long}</p></article><article><p>{short}</p></article></div></article>""",
    "comments with a headline": """<article><h1>{title}</h1>{paragraphs}</article>
        <section class="comments"><h1>What our readers say</h1><p>{long}<p>{long}</section>""",
    "split by an advert": """<div class="a"><h1>{title}</h1></div><div class="b">{first}</div>
        <div class="promo">{short}</div><div class="b">{rest}</div><footer>{short}</footer>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("n_paragraphs", [1, 2, 12])
def test_extracts_article_from_each_layout(layout, n_paragraphs):
    rng = Random(n_paragraphs)
    texts = [generate_prose(rng, 3).replace("\n", " ") for _ in range(n_paragraphs)]
    texts[5:6] = ["Yes"][: n_paragraphs > 5]

    def render_paragraphs(template, selection=slice(None)):
        return "".join(map(template.format, texts[selection]))

    body = LAYOUTS[layout].format(
        title="A headline",
        menu=MENU,
        short=generate_prose(rng, 1),
        long=generate_prose(rng, 4),
        paragraphs=render_paragraphs("<p>{}"),
        boxes=render_paragraphs("<div>{}</div>"),
        lines=render_paragraphs("{}<br><br>"),
        sections=render_paragraphs("<section><div><p>{}</p></div></section>"),
        first=render_paragraphs("<p>{}</p>", slice(1)),
        rest=render_paragraphs("<p>{}</p>", slice(1, None)),
    )
    page = f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{body}</body></html>"
    assert extract_text_from_html(page) == "\n".join(["A headline", *texts])


def test_keeps_short_blocks_between_paragraphs():
    long_text = generate_prose(Random(1), 5).replace("\n", " ")
    page = f"""<div><p>{long_text}</p><h2>Part two</h2><ul><li>one<li>two</ul>{MENU}
        <table><tr><td>7<td>8</table><p><a href="/x">A link</a></p><p>{long_text}</p></div>"""
    expected = [long_text, "Part two", "one", "two", "7", "8", "A link", long_text]
    assert extract_text_from_html(page).split("\n") == expected


@pytest.mark.parametrize(
    "heading",
    [
        '<h2 id="related-work">Related work</h2>',
        '<h2 class="section-header">Related work</h2>',
        '<h2><a href="#related">Related work</a></h2>',
        "<section><header><h2>Related work</h2></header></section>",
    ],
)
def test_article_headings_are_not_treated_as_boilerplate(heading):
    long_text = generate_prose(Random(1), 5).replace("\n", " ")
    page = f"<article><p>{long_text}</p>{heading}<p>{long_text}</p></article>"
    assert extract_text_from_html(page).split("\n") == [
        long_text,
        "Related work",
        long_text,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; b &lt;i&gt; &#233;&#x1F600; &copy</p>", "a &amp; b <i> é😀 ©"),
        ("<p> one\n\ttwo&nbsp; <b>th</b>ree </p><P>four</P>", "one two three\nfour"),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><p>yes<!-- <p>no --></p>',
            "yes",
        ),
        (
            '<p title="a > b">1 < 2<span hidden>no</span><svg><g>no</g></svg> ok</p>',
            "1 < 2 ok",
        ),
        (
            '<div style="DISPLAY: none"><p>no</p></div><p><b>open<br><p>next</b></i>',
            "open\nnext",
        ),
        ("<p>cut off <a href='x", "cut off"),
        (
            '<div class="left-sidebar"><div class="menu">no</div><p>Text.</p></div>',
            "Text.",
        ),
        ("<article>one</p>two</br>three</article>", "one\ntwo\nthree"),
        (
            '<script src=/a/>no</script><noframes>no</noframes><script src="b"/>yes',
            "yes",
        ),
        ('<pre><span class="comment"># set</span> x = 1</pre>', "# set x = 1"),
        (
            '<pre><span class="comment"># set</span> <span class="name">x</span></pre>',
            "# set x",
        ),
        ('<p><img class="share">A picture first.</p>', "A picture first."),
        ("<![weird]>plain text", "plain text"),
        (f"<nav>{MENU}</nav><article></article><footer>Only furniture.</footer>", ""),
    ],
)
def test_handles_markup_and_html_entities(page, text):
    assert extract_text_from_html(page) == text


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "<", "<div>x", "</p>", "<a b='", "<p>x<b hidden>", "9"]
)
def test_parses_malformed_markup_in_linear_time(junk):
    assert extract_text_from_html("<p>Fine, so far.</p>&#" + junk * 30_000) is not None


def test_keeps_all_text_from_page_with_many_dom_paths():
    page = "".join(f'<div class="c{n}"><p>Line {n}.</p></div>' for n in range(30_000))
    assert extract_text_from_html(f"<article>{page}</article>").count("\n") == 29_999


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_prose(Random(2), 20_000)
    rows = [
        *[(1, "<p>é😀</p>")] * 2,
        (None, None),
        (2, ""),
        (3, "<p>" + long_text.replace("\n", "<p>")),
    ]
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string, text string")
    )
    assert collect_rows(
        extract_main_text(pages), "page_id", "text", "n_chars"
    ) == expected_rows(
        *[(1, "é😀", 2)] * 2, (None, "", 0), (2, "", 0), (3, long_text, len(long_text))
    )
    assert extract_main_text(pages.limit(0)).collect() == []
