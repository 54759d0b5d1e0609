"""Main text of made-up pages of several layouts."""

from __future__ import annotations

import time

from lakeworks.llm.main_text import extract_main_text, main_text

PROSE = ["The river rose in the night, and by morning the lower road was gone.",
         "Nobody had expected it; the last flood was forty years ago.", "So.",
         "Repairs will take until autumn, the council says, if the money is found."]


def test_layouts():
    paragraphs = "".join(f"<p>{p}</p>" for p in PROSE)
    nav = "<nav><ul><li><a href='/a'>News, sport.</a></li><li><a>Weather</a></li></ul></nav>"
    comments = "<div id='comments'><p>First! What a story, really, I could not stop reading it.</p></div>"
    want = " ".join(["River floods road", *PROSE])
    assert main_text(f"<html><head><title>T</title></head><body>{nav}<article><h1>River floods road</h1>{paragraphs}"
                     f"{comments}</article><footer>&copy; A. B.</footer>") == want
    links = "".join(f"<li><a href='{k}'>Link {k}</a></li>" for k in range(30))
    assert main_text(f"<body><div><ul>{links}</ul></div><div class='post'><h2>River floods road</h2>{paragraphs}</div>"
                     f"<div>Imprint</div><form>Your name, please.</form></body>") == want
    assert main_text(f"<body><aside>Ad, ad.</aside><div class='cookie-notice'>We use cookies, as you know.</div>"
                     f"<main><section><h1>River floods road</h1>{paragraphs}</section></main></body>") == want


def test_markup_and_references():
    page = ("<article><p>A&amp;B &lt;i&gt; caf&eacute;&#33;<b>bold</b>er\n\t text<br>next<p>un<i>closed <!-- no <p> -->end"
            "<script>var t='</p>';</script><style>p{}</style><p title=\"a>b\">last</article>")
    assert main_text(page) == "A&B <i> café!bolder text next unclosed end last"


def test_odd_pages(spark):
    start = time.time()
    for odd in ("<a" * 40_000, "<!--" * 40_000, '<"' * 40_000, "<script>" * 40_000, "<p>" * 40_000, "&" * 40_000,
                "<div>a" * 40_000 + "</x></p>" * 40_000):
        main_text(odd)
    assert time.time() - start < 30
    assert main_text("word " * 100_000) == ("word " * 100_000).strip()
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<nav>menu</nav>", "x"), (3, "u", "plain < text", "x"), (None, None, "<p>a", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect())
    assert got == [(0, "a"), (1, ""), (2, ""), (3, ""), (3, "plain < text")]
    assert extract_main_text(pages.filter("page_id = 9")).collect() == []


def test_labels_on_wrappers_keep_the_article():
    paragraphs = "".join(f"<p>{p}</p>" for p in PROSE)
    want = " ".join(["River floods road", *PROSE])
    side = "<div class='sidebar'><p>Also read: the mayor, the bridge, the bill.</p></div>"
    for wrapper in ("div class='content-sidebar-wrap'", "div class='site has-sidebar'", "div class='elementor-widget x'",
                    "article class='post category-social'", "div class='comments-open'", "form id='aspnetForm'"):
        tag = wrapper.split()[0]
        assert main_text(f"<body><{wrapper}><h1>River floods road</h1>{paragraphs}{side}</{tag}>"
                         f"<div class='footer'>Imprint, terms.</div></body>") == want, wrapper
    comments = "<p>First! What a story, really, I could not stop reading it.</p>" * 8
    assert main_text(f"<body><div class='site has-sidebar'><div><h1>River floods road</h1>{paragraphs}</div>"
                     f"<div id='comments'>{comments}</div></div></body>") == want


def test_content_outside_the_largest_section_is_kept():
    first, links = "".join(f"<p>{p}</p>" for p in PROSE * 4), "".join(f"<li><a href='{k}'>Link {k}</a></li>" for k in range(30))
    second = f"<h2>Later</h2><p>{PROSE[0]}</p><p>{PROSE[1]}</p>"
    want = " ".join(["River floods road", *PROSE * 4, "Later", *PROSE[:2]])
    for tag in ("section", "article", "div"):
        assert main_text(f"<body><div><ul>{links}</ul></div><main><{tag}><h2>River floods road</h2>{first}</{tag}>"
                         f"<{tag}>{second}</{tag}></main></body>") == want
