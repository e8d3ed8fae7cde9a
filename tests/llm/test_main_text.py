"""Test that articles are extracted in full and without boilerplate. Inline pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_prose, sort_rows, with_conflicting_columns
from wavetally.llm import jobs
from wavetally.llm.main_text import Page, extract_main_text

A = generate_prose(1, 40)
B = generate_prose(2, 30)
OTHER = generate_prose(3, 300)
MENU = '<div><a href="/">Home</a> | <a href="/about">About this site</a></div>'
LAYOUTS = {
    "furniture inside the article": f"""<header>Site</header><article><header><h1>T</h1></header>
        <p>{A}<span class="ad">Buy</span></p><aside>{OTHER}</aside><form><p>Sign up</p></form>
        <div hidden>x</div><p>{B}</p><section id="comments"><article>{OTHER}</article></section>
        <footer>By us</footer></article><div class="cookie-notice">{OTHER}</div>""",
    "headline beside the body": f"""{MENU}<div class="post post-17"><h1>T</h1>
        <div class="body"><p>{A}</p><p>{B}</p></div></div><div>Imprint</div>""",
    "wrapper named like furniture": f"""<form><div class="layout-sidebar"><div class="text">
        <h1>T</h1><p>{A}<p>{B}</div><div class="sidebar">{A}</div></div></form>""",
    "table layout": f"""<table><tr><td class=l>{MENU}<td class=c><h2>T</h2>{A}<p>{B}
        <tr><td>(c)</table>""",
    "no containers": f"<title>X</title>{MENU}<h1>T</h1><p>{A}</p><ul><li>{B}</ul>",
    "unnamed remarks after the body": f"""<div class=x><h1>T</h1><div class=y>{A}</div>
        <div class=y>{B}</div><div class=z><div><p>{A}</div><div><p>{A}</div></div></div>""",
    "lead between headline and body": f"""<div class="post comments-open"><div class=top><h1>T</h1>
        </div>{A}<div class=rest><p>{B}</div></div><div class=z>Imprint</div>""",
    "longer teaser": f"""<main><article class=full><h1>T</h1><div><p>{A}</div><p>{B}</article>
        </main><article class=card><h2>More</h2>{OTHER}</article>""",
}


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def extract_single_page_text(source):
    page = Page(source)
    return page.text_under(page.best_path())


def test_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text), "body>article"))
    assert sort_rows(jobs.page_texts(spark, data_dir).collect()) == sort_rows(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    assert extract_single_page_text(LAYOUTS[layout]) == f"T\n\n{A}\n\n{B}"


def test_handles_markup_entities_and_whitespace():
    source = """<ARTICLE><P title="a>b">x &lt;b&gt;&amp;amp; 1 < 2<!-- <p>no --> <b>bo</b>ld<br>next
        &nbsp;<script>"</p>"</script>&#x1F642;</P><p> </p><pre>a\n  <a href=/>b</a></pre>"""
    assert extract_single_page_text(source) == "x <b>&amp; 1 < 2 bold next 🙂\n\na b"


def test_host_majority_vote_overrides_minority_and_preserves_second_template(
    spark, as_if_large
):
    def build_story_html(n, text, comments):
        return f'<div class="story s{n}"><p>{text}</div><div class="talk"><p>{comments}</div>'

    rows = [
        (n, f"https://www.news.example/{n}", build_story_html(n, A, "Hi"))
        for n in range(30)
    ]
    wiki_html = f"<div class=wiki>{A}</div>"
    rows += [(n, f"http://News.example:80/{n}", wiki_html) for n in range(30, 45)]
    comment_heavy_html = build_story_html(50, "Brief.", OTHER)
    rows += [
        (n, f"https://news.example/{n}", comment_heavy_html) for n in range(45, 65)
    ]
    rows += [(65, "https://other.example/", comment_heavy_html)]
    texts = dict(
        extract_main_text(create_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )
    assert [texts[n] for n in range(66)] == 45 * [A] + 20 * ["Brief."] + [OTHER]


def test_edge_cases(spark):
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "not a url", "", ""),
        (None, None, "bare text", "bare text"),
        (3, "http://a.example/", "<p>twice", "twice"),
        (3, "http://a.example/", "<p>twice", "twice"),
        (4, None, "<nav>only a menu</nav><p", ""),
        (5, None, "<div>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
        (6, None, "<p>word" * 50_000, "\n\n".join(["word"] * 50_000)),
        (7, None, "&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}"),
    ]
    result = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, [case[:3] for case in cases]))
    )
    expected = [(page_id, text, "extra") for page_id, _, _, text in cases]
    assert sort_rows(result.select("page_id", "text", "host").collect()) == sort_rows(
        expected
    )


def test_empty_table(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
