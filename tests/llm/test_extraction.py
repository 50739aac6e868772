from itertools import product

from rosterlink.llm import extraction

# Made-up pages of one host and what their articles say.
FRAME = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header><a href='/'>Home</a></header>"
         "<nav><ul>{menu}</ul></nav><div class='cookie-notice'>Cookies!</div><main>{main}</main><aside>More</aside>"
         "<section id=comments><p>Nice {menu}</p></section><footer>Bye</footer></body></html>")


def page(main, links=2):
    return FRAME.format(menu="".join(f"<li><a href=/{i}>m{i}</a></li>" for i in range(links)), main=main)


PAGES = [
    (page("<h1>A &amp; b</h1><p>One  <b>two</b><br>three<p>Four"), "A & b\nOne two three\nFour"),
    (page("<h1>C</h1><p>Five</p><div class=ad>Buy</div><p>Six &lt;b&gt;</p>", 5), "C\nFive\nSix <b>"),
    (page("<h1>D</h1><form>Mail <input></form><ul><li>x<li>y</ul>", 1), "D\nx\ny"),
    (page("<p>cut off in <a href=x>a link"), "cut off in a link"),
    (page("".join(f"<p>{i}</p>" for i in range(2000))), "\n".join(map(str, range(2000)))),
    ("", ""), (None, ""), ("<", "<"),
]


def test_articles_only(spark):
    rows = [(i, "http://h.example/x" if i < 5 else None, h, "clash") for i, (h, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string").repartition(3)
    got = extraction.main_texts(pages, "page_id").collect()
    assert len(got) == len(rows)
    for row in got:
        if row.page_id < 7:
            assert row.text.split("m0")[0].strip() == PAGES[row.page_id][1] or row.text == PAGES[row.page_id][1]


def extracted(*pages):
    """The texts of made-up pages of one host."""
    wrapper = None
    for text in pages:
        tokens, texts, _ = extraction.tokenize(text)
        items = extraction.forget_texts(extraction.fold(tokens, texts))
        wrapper = items if wrapper is None else extraction.align(wrapper, items)
    return [extraction.page_text(text, wrapper) for text in pages]


def test_pages_without_an_article_element_keep_links_and_lone_texts():
    only = "<body><ul><li><a>Home</a> | <a>News</a></ul><h1>Title</h1><p>See <a>the report</a> now</p></body>"
    assert extracted(only) == ["Title\nSee the report now"]
    assert extracted(only, only) == ["Title\nSee the report now"] * 2
    frame = "<body><div>All rights reserved</div><h1>{0}</h1><p>Text {0}</p>{1}</body>"
    assert extracted(frame.format("A", ""), frame.format("B", "<blockquote>Said once</blockquote>"),
                     frame.format("C", "")) == ["A\nText A", "B\nText B\nSaid once", "C\nText C"]


def test_names_of_elements_around_the_article_do_not_drop_it():
    article = "<article class='post comments-open'><h1>Title</h1><p>Text</p><div class=share>Tell</div></article>"
    beside = "<div class=sidebar>Links</div><div id=comments><article class=comment><p>A longer comment</p></article></div>"
    for page in (f"<body class='has-sidebar'>{article}{beside}</body>",
                 f"<body><div id='search-content'>{article}</div>{beside}</body>",
                 f"<body><div class='search'>{article}<div class=ad>Buy</div></div></body>",
                 f"<body><div class='has-sidebar'><main>{article}</main>{beside}</div></body>",
                 f"<body><main><div class='has-sidebar'>{article}</div></main>{beside}</body>",
                 "<body class='has-sidebar'><div id='search-content'><h1>Title</h1><p>Text</p></div>"
                 "<div id=comments><p>A longer comment</p></div></body>"):
        assert extracted(page) == ["Title\nText"]
    found = "<div class='search-result'><article><p>{}</p></article></div>"
    assert extracted("<body>" + "".join(map(found.format, "abc")) + "</body>") == ["a\nb\nc"]


def test_any_order_of_blocks_keeps_every_text():
    blocks = ["<p>{}</p>", "<h2>{}</h2>", "<div><p>{}</p></div>", "<ul><li>{}</li><li>x</li></ul>", "<div><h2>{}</h2><p>y</p></div>"]
    more = {blocks[3]: "\nx", blocks[4]: "\ny"}
    for count in range(1, 7):
        for chosen in product(blocks, repeat=count):
            page = "".join(block.format(f"w{i}") for i, block in enumerate(chosen))
            expected = "\n".join(f"w{i}{more.get(block, '')}" for i, block in enumerate(chosen))
            assert extracted(f"<article>{page}</article>") == [expected]


def test_stray_quotes_end_with_their_tag():
    assert extracted("<article><p title=it's>One</p><p \">Two</p><p title = '>' class=\"a>b\">Three</p></article>") \
        == ["One\nTwo\nThree"]


def test_wrapper_has_repeated_and_optional_groups():
    wrapper = None
    for text, _ in PAGES[:3]:
        tokens, texts, _ = extraction.tokenize(text)
        items = extraction.forget_texts(extraction.fold(tokens, texts))
        wrapper = items if wrapper is None else extraction.align(wrapper, items)
    kinds = str(wrapper)
    assert "['+', True" in kinds and "['+', False" in kinds


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert extraction.main_texts(pages, "page_id").count() == 0
