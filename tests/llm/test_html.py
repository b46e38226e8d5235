"""Main-text extraction on made-up pages."""

from ledgerlens.llm.html import extract_main_text, main_text

PROSE = "This is a sentence, and it is long enough to read. Here is another one; it ends too."


def test_article_without_the_rest():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- ad --><div class="ad">Buy now, today.</div>
    <article><h1>A &amp; B</h1><p><b>First  one.<br><p>{PROSE}</p><ul><li>item</li></ul><!-- x --></article>
    <div class="comments"><p>{PROSE} A reader says so.</p></div><aside>{PROSE}</aside><footer>&copy; site</footer></body></html>"""
    assert main_text(page) == f"A & B\nFirst one.\n{PROSE}\nitem"


def test_page_without_marked_parts():
    links = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(9))
    page = f"<body><ul>{links}</ul><div><p>{PROSE}</p><p>{PROSE}</p></div><div>Log in</div></body>"
    assert main_text(page) == f"{PROSE}\n{PROSE}"


def test_wrappers_named_like_asides():
    rest = '<nav><a href="/">Home</a></nav><div class="comments"><p>So true, I say.</p></div>'
    text = f"<h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>"
    want = f"Title\n{PROSE}\n{PROSE}"
    assert main_text(f'<body class="has-sidebar">{rest}<div>{text}</div></body>') == want
    assert main_text(f'<body><div id="search-results">{text}</div>{rest}</body>') == want
    assert main_text(f'<body><form action="/"><div class="with-menu">{rest}<div>{text}</div></div></form></body>') == want
    assert main_text(f'<main class="social"><article class="post widget">{text}</article>{rest}</main>') == want
    thread = f'<div class="comments"><p>{PROSE} {PROSE} {PROSE}</p></div>'
    assert main_text(f"<body><article>{text}</article>{thread}</body>") == want


def test_long_comments_behind_a_short_article():
    comments = f'<div class="comments">{f"<p>{PROSE} So I say.</p>" * 8}</div>'  # made up
    for start, end in (("<article>", "</article>"), ("<div>", "</div>"), ("", "")):
        assert main_text(f"<body>{start}<h1>Title</h1><p>{PROSE}</p>{end}{comments}</body>") == f"Title\n{PROSE}"


def test_megabytes_of_broken_markup():
    assert main_text("<a " * 350_000) == main_text("</ " * 350_000) == main_text("<div>" * 200_000) == ""
    assert main_text("<div>x, " * 100_000).count("x,") == 100_000
    assert main_text("<b><div>" * 50_000 + PROSE + "</b>" * 50_000) == PROSE
    assert main_text('<p title="a>b">' + PROSE + '</p><p title="never closed>' + PROSE) == PROSE


def test_lists_tables_and_links_of_an_article():
    items = "".join(f"<li>item number {k} of the short list here</li>" for k in range(3))
    links = "".join(f'<li><a href="/{k}">Source {k}</a></li>' for k in range(3))
    text = f"<p>{PROSE * 3}</p><ul>{items}</ul><table><tr><td>one</td><td>2</td></tr></table><p>{PROSE * 3}</p><ol>{links}</ol>"
    want = [PROSE * 3, *(f"item number {k} of the short list here" for k in range(3)), "one", "2", PROSE * 3,
            *(f"Source {k}" for k in range(3))]
    menu = '<div><ul><li><a href="/">Home</a></li><li><a href="/b">Topics</a></li></ul></div>'
    for tag in ("article", "div"):
        assert main_text(f"<body><div>{menu}<{tag}>{text}</{tag}>{menu}</div></body>").split("\n") == want


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words, no tags."), (4, "<p>cut of"), (5, "<"), (6, "<nav>x</nav>"), (7, "a <b>b</b>c &am")]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got == {1: "", 2: "", 3: "plain words, no tags.", 4: "cut of", 5: "<", 6: "", 7: "a bc &am"}
    assert extract_main_text(df.limit(0)).collect() == []
