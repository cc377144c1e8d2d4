"""Main text of small made-up pages."""

from cachelens.llm import pages

LONG = "The ferry leaves the old harbour at noon and returns in the evening, when the lamps along the quay are lit again."
PAGES = {
    "plain": (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>"
              f"<div class='ad'>Buy now.</div><article><h1>Ferry &amp; harbour</h1><p><b>{LONG}<br><p>Two\n  tides.</p></article>"
              "<footer>&copy; site</footer>", f"Ferry & harbour\n{LONG}\nTwo tides."),
    "divs": (f"<div id=menu><a href=a>One</a> <a href=b>Two</a></div><div class=content><h1>Title</h1><p>{LONG}</p><script>var a='</p>';</script>"
             f"<p>{LONG}</p></div><div class=comments><p>{LONG}</p></div><div class=footer>Imprint</div>", f"Title\n{LONG}\n{LONG}"),
    "cut": (f"<nav><a href=x>Home</a></nav><article><p>{LONG}</p><p>{LONG[:50]}&am", f"{LONG}\n{LONG[:50]}&am"),
    "empty": ("", ""), "null": (None, ""), "no text": ("<p> </p><br>", ""),
    "deep": ("<div>" * 3000 + f"<p>{LONG}</p>", LONG),
}


def test_main_text(spark):
    table = spark.createDataFrame([(k, None, h, "x") for k, (h, _) in PAGES.items()], "page_id string, url string, html string, text string")
    got = {r.page_id: r for r in pages.page_texts(table).collect()}
    assert {k: r.text for k, r in got.items()} == {k: t for k, (_, t) in PAGES.items()}
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert pages.page_texts(table.limit(0)).count() == 0


def test_an_open_head_ends_where_the_body_starts():
    model = pages.train()
    for start in ("<html><head><title>T</title><meta charset=utf-8><script>var a;</script><body>", "<head><title>T</title><link href=x>"):
        assert pages.main_text(f"{start}<article><p>{LONG}</article>", model) == LONG
    assert [text for _, text, _ in pages.blocks("<head><title>T</title>\nFerry<p>Tide")] == ["Ferry", "Tide"]


def test_layouts_are_learned():
    model = pages.train()
    for line in pages.LAYOUTS.strip().splitlines():
        found, labels = pages.labelled(line)
        assert pages.decode(found, model) == labels, line


#: Starts, ends and boilerplate of made-up pages with names that the training layouts don't have; TEXT is the main text.
HELD_OUT = """
<div>TEXT</div>
<section>TEXT</section>
<div class=wrapper><div class=row>TEXT</div></div>
<div id=header-wrap>TEXT</div>
<div id=header-wrap><nav><a href=x>Home</a></nav><div>TEXT</div></div>
TEXT
<body>TEXT<footer>Imprint</footer>
<div class=prose>TEXT</div><div class=footer>Imprint</div>
<div class=storytext>TEXT</div><aside>OTHER</aside>
<div id=mw-parser-output>TEXT</div><div id=footer-places><a href=p>Privacy</a></div>
<header><a href=x>Home</a></header><div class=field-item>TEXT</div>
<nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav><div><div><div>TEXT</div></div></div>
<div class=topbar><a href=x>Log in</a></div><div class=reader>TEXT</div>
<center><table><tr><td>TEXT</td></tr></table></center>
<table><tr><td><a href=x>Home</a></td><td>TEXT</td></tr></table>
<div class=td-post-content>TEXT</div><div class=comments><p>OTHER</p></div>
<div class=single><div class=left>TEXT</div><div class=sidebar><p>OTHER</p></div></div>
<div class=page-body>TEXT</div><div class=cookie-banner><p>We use cookies.</p></div>
<div class=cookie-consent><p>We use cookies.</p></div><div class=view>TEXT</div>
<main>TEXT</main><form><label>Mail</label><p>Subscribe to our letter.</p></form>
<div role=main>TEXT</div><div role=navigation><a href=x>Next</a></div>
<div class=lesson>TEXT</div><section class=comments><ul><li>OTHER</ul></section>
<div class=news-detail>TEXT<div class=ad>Buy now.</div></div>
<div class=recipe>TEXT</div><div class=related><a href=x>More recipes</a></div>
<div class=chapter>TEXT</div><div class=pagination><a href=x>Next</a></div>
<div class=doc><div class=breadcrumb><a href=x>Docs</a></div>TEXT</div>
<div class=app><div class=view>TEXT</div></div>
<span>TEXT</span>
<div class=product><div class=description>TEXT</div></div><footer><p>All rights reserved.</p></footer>
<div class=grid><div class=cell>TEXT</div><div class=newsletter><p>Join us today.</p></div></div>
<div class=letter>TEXT</div><div class=copyright>2020 The Harbour</div>
<div class=magazine><section>TEXT</section><section class=promo><p>OTHER</p></section></div>
<article>TEXT</article><div class=share><a href=x>Share</a></div>
"""


def test_main_text_is_found_in_unknown_layouts():
    model, failed = pages.train(), []
    text, other = f"<h1>Ferry</h1><p>{LONG}</p><p>Two tides a day.</p><p>{LONG}</p>", LONG.replace("ferry", "bus")
    for layout in HELD_OUT.strip().splitlines():
        got = pages.main_text(layout.replace("TEXT", text).replace("OTHER", other), model)
        if got != f"Ferry\n{LONG}\nTwo tides a day.\n{LONG}":
            failed.append((layout, got))
        if pages.main_text(layout.replace("TEXT", f"<p>{LONG}</p>").replace("OTHER", other), model) != LONG:
            failed.append((layout, "one paragraph"))
    assert not failed
