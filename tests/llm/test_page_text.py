"""Main text of small made-up pages."""

import time

import pytest

from posrecon.llm.page_text import extract_text, main_text

BODY = "<h1>A title</h1><p>One &amp; two,\n  three.</p><p>More <b>bold</b> text <a href=x>here</a>.</p>"
TEXT = "A title\nOne & two, three.\nMore bold text here."
AROUND = {
    "menu": "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>{}",
    "header": "<header><p>The site's own long slogan, on each and every page</p></header>{}",
    "footer": "{}<footer>&copy; Somebody, all of the rights in the world reserved</footer>",
    "sidebar": "{}<aside><p>Also worth reading is this long other piece</p></aside>",
    "advert": "<div class='ad'>Buy a thing today, it is cheap and good and cheap</div>{}",
    "notice": "<div id='cookie-notice'><p>We use cookies to make all of this better for you</p></div>{}",
    "form": "{}<form><p>Write to us about this article here</p><input name=a><button>Send</button></form>",
    "script": "<script>var t = '</p>' + 1 < 2;</script><style>p > b {{color: red}}</style><!-- a note -->{}",
    "comments": "{}<section class='comments'><div><p>I do not agree with this at all, and neither should you.</p></div></section>",
}


@pytest.mark.parametrize("around", AROUND)
@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div class='text'>{}</div>", "<main><div>{}</div></main>"])
def test_only_the_article_stays(around, holder):
    page = "<!DOCTYPE html><html><head><title>T</title></head><body>" + AROUND[around].format(holder.format(BODY)) + "</body></html>"
    assert main_text(page) == TEXT


LINKS = "<ul><li><a href=/a>First source</a></li><li><a href=/b>Second source</a></li></ul>"


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div class='text'>{}</div>", "<main><div>{}</div></main>", "{}"])
def test_linked_blocks_of_the_article_stay(holder):
    body = f"<h1><a href=/t>A title</a></h1><p>One, two, three and four.</p><p><a href=/p>A linked paragraph</a></p><p>More of it.</p><h2>Sources</h2>{LINKS}"
    page = f"<body><nav>{LINKS}</nav>{holder.format(body)}</body>"
    assert main_text(page) == "A title\nOne, two, three and four.\nA linked paragraph\nMore of it.\nSources\nFirst source\nSecond source"


def test_lists_of_links_around_an_article_without_an_element_go():
    assert main_text(f"<body><div class=ad>x</div>{LINKS}{BODY}{LINKS}<footer>y</footer></body>") == TEXT
    assert main_text("<body><b>one</b> <i>two</i></body>") == "one two"


def test_names_of_article_parts_say_nothing():
    parts = "<div class='share-price'><p>12 euros a share.</p></div><div class=related-work><p>Others wrote too.</p></div><p class=notice>Mind this.</p>"
    dropped = "<div class='ad slot'><p>Buy.</p></div><ul id=share-buttons><li>Tell it</li></ul><div class='cookie-notice'>Cookies.</div>"
    assert main_text(f"<article>{BODY}{parts}{dropped}</article>") == f"{TEXT}\n12 euros a share.\nOthers wrote too.\nMind this."


def test_title_beside_the_text_stays():
    text = "<p>One and two and three.</p><p>And four and five.</p>"
    for page in ("<div id=content><h1>Title</h1><div class=text>{}</div></div>", "<h1>Title</h1><div><div>{}</div></div>",
                 "<p>Some slogan</p><div><h1>Title</h1> <div>{}</div></div>"):
        assert main_text(f"<body>{page.format(text)}</body>") == "Title\nOne and two and three.\nAnd four and five."


def test_time_does_not_grow_with_the_square_of_open_tags():
    began = time.process_time()
    assert main_text("<div><span>" * 100_000 + "deep" + "</b></p>" * 100_000) == "deep"
    assert time.process_time() - began < 30


def test_comments_inside_the_article_go():
    assert main_text(f"<article>{BODY}<div class='comment-list'><p>Nice.</p></div></article>") == TEXT


def test_unclosed_tags_and_sections():
    assert main_text("<body><article><h1>A<p><b>one<br><p>two</article><footer>x</footer>") == "A\none\ntwo"
    parts = "".join(f"<section><h2>Part {i}</h2><p>Some text of it.</p></section>" for i in range(3))
    assert main_text(f"<body><div>{parts}</div></body>").count("Some text of it.") == 3


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    pages = spark.createDataFrame([(i, h, 1) for i, h in enumerate([None, "", "<nav>x</nav>", "just text", deep])],
                                  "page_id long, html string, text int")
    assert [r["text"] for r in extract_text(pages).orderBy("page_id").collect()] == ["", "", "", "just text", "deep"]
