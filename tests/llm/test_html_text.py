import itertools

from pyspark.sql import functions as F

from haulage.llm.html_text import follow, main_blocks, main_text

PROSE = "This is the text of an article that goes on for a while, with all the words that are to be found in it."

# Invented pages.
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p><p>no";</script></head>
<body class="comment-open"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><div>We use</div> cookies</div><!-- <p>hidden</p> -->
<article><header><h1>A &amp; B</h1></header><p>One<b>two</b> &nbsp; three<br>four<p>ÉPA!! NO!!</p><p>x &lt; y</p>
<div class="ad">Buy <div>now</div>!</div><p class="promo">Buy more<p>last &#233;</p>
<section class="comments"><article><p>{PROSE}</p></article></section></article>
<aside>{PROSE}</aside><form>Mail <input></form><footer>&copy; site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert " ".join(main_blocks(PAGE)) == "A & B Onetwo three four ÉPA!! NO!! x < y last é"


def test_short_blocks_follow_their_neighbours_without_an_article_element():
    page = f"<div><a href=x>Home</a></div><p>menu</p><div><a href=y>More</a></div><h1>Title</h1><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p><div>{'Xyz ' * 40}</div><p>end</p>"
    assert main_blocks(page) == ["Title", PROSE, "Short.", PROSE]


def test_links_inside_an_article_go_and_adverts_do_not_sway_headings():
    page = f"<article><div class=ad>Buy</div><h1>Title</h1><div class=ad>Buy</div><p>{PROSE}</p><p>Short.</p><ul><li><a href=x>More news</a><li>of</ul></article>"
    assert main_blocks(page) == ["Title", PROSE, "Short."]
    assert main_blocks(page.replace("article>", "div>")) == ["Title", PROSE, "Short."]


def test_text_stays_where_no_block_is_decided():
    russian = "Это довольно длинный абзац, в котором нет ни одного знакомого слова, и он продолжается ещё некоторое время."
    for text in ("Short note.", "plain text", russian):
        assert main_blocks(f"<nav><a href=/>Home</a></nav><p>{text}</p><p><a href=x>Next</a></p><footer>site</footer>") == [text]


def follow_by_definition(labels):
    """Every undecided label is looked up by its distance to all decided ones."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    return [labels[min(decided, key=lambda d: (abs(d - i), not labels[d]))] for i in range(len(labels))]


def test_undecided_blocks_follow_the_nearest():
    for labels in itertools.product((True, False, None), repeat=6):
        if any(x is not None for x in labels):
            assert follow(list(labels)) == follow_by_definition(labels)


def test_broken_and_odd_pages(spark):
    pages = [None, "", "<div class='ad'>ad<article><p>text", "plain < text", "<p", f"<p>{PROSE}</p><script>x", "<article>" + "<p>word</p>" * 50_000]
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, html string").select("i", main_text(F.col("html")).alias("t")).orderBy("i").collect()
    assert [r.t for r in rows[:6]] == ["", "", "text", "plain < text", "", PROSE]
    assert rows[6].t == " ".join(["word"] * 50_000)
