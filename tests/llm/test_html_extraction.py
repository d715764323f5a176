"""HTML main-text extraction tests. All pages here, including their notices, ads and reader comments, are synthetic."""

import html
import json
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from replycast.llm import queries
from replycast.llm.html_pages import ParsedPage
from replycast.llm.html_templates import Template, infer_templates, extract_main_text
from replycast.operators import joins
from replycast.sources.tables import create_local_dataframe
from tests.llm.corpus import LONG_TEXT, prose, sort_rows

LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>By {side}</header>"
        "{first}<div class='adSlot'>{advert}</div>{rest}<footer>{side}</footer></article>"
        "<section id='comments'><article><p>{comment}</p></article></section></main><aside>{side}</aside>"
        "<form><label>Mail</label><input><button>Go</button></form>"
    ),
    "unnamed": (
        "<div class='x1'><div class='qa'>{menu}</div><div class='qb'>We store small files on your device.</div>"
        "<div class='qc'><h1>{title}</h1>{first}<p>Support us with a gift.</p>{rest}</div>"
        "<div class='qd'><p>{side}</p></div><div class='qe'><p>{comment}</p></div></div>"
    ),
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div><p>{side}</p></div><p>All rights kept.</p>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{advert}<tr><td>All rights kept.</table>",
    "wrapped": (
        "<form><div class='sidebar-layout'><div class='sidebar'>{side}</div>"
        "<div class='post'><h1>{title}</h1><section>{first}</section><section>{rest}</section></div></div></form>"
    ),
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and article text. For every fourth seed, the article is shorter than the boilerplate."""
    sizes = [3, 2] if seed % 4 == 0 else [40] * (3 + seed % 4)
    title = prose(seed, 5)
    paragraphs = [prose(100 * seed + n, size) for n, size in enumerate(sizes, start=1)]
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{prose(seed + n, 2)}</a>" for n in range(3 + seed % 3)
        )
        + "</ul>",
        side=prose(-1 - seed, 20),
        advert=prose(7000 + seed, 10),
        comment=prose(8000 + seed, 30),
    )
    return (
        f"<html><head><title>{title}</title></head><body>{body}</body></html>",
        "\n\n".join([title, *paragraphs]),
    )


def pages(spark, rows):
    df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in ("host", "text", "template", "page", "token")}
    )


def extract_without_template(markup: str) -> str:
    return Template(None).main_text(ParsedPage(markup))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<p> a\n\tb <b>c</b>d </p><p></p><P>&lt;p&gt; &amp;amp; &#233;&#xe9; 1 < 2",
            "a b cd\n\n<p> &amp; éé 1 < 2",
        ),
        ("<p>one<br>line<br> <br>next<hr>last", "one line\n\nnext\n\nlast"),
        (
            "<script>a='</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='>'>yes</p><script>cut",
            "yes",
        ),
        (
            "<article><p><b>open<br><p>next</b></p><ul><li>a<li>b</ul></article><p>outside",
            "open\n\nnext\n\na\n\nb",
        ),
        (
            "<p>shown<span hidden>no</span><span class='ad'>no</span></p><div style='display: none'>no</div>",
            "shown",
        ),
        (
            "<article><p><a href=/>All link</a></p><ul><li><a href=/>Menu</a></ul><p>x</article>",
            "All link\n\nx",
        ),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        ("<nav>menu</nav><footer>only furniture</footer>", ""),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_parses_markup_leniently(markup, text):
    assert extract_without_template(markup) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&'\"= a",
                "<div>",
                "</div>",
                "<p>",
                "<a>",
                "</a>",
                "<td>",
                "<h1>",
                "<!--",
            ]
        )
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_without_template("".join(fragments)).split("\n\n")
    )


def test_long_deeply_nested_pages_are_not_truncated():
    assert (
        extract_without_template("<div>" * 20_000 + LONG_TEXT + "<b>" * 20_000)
        == LONG_TEXT
    )


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_per_host_templates_remove_boilerplate(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    pages_by_url = {
        f"https://{layout}.example.org/{seed}": page(layout, seed)
        for layout in LAYOUTS
        for seed in range(1, 9)
    }
    pages_df = pages(
        spark,
        [(n, url, markup) for n, (url, (markup, _)) in enumerate(pages_by_url.items())],
    )
    actual = {row.url: row.text for row in extract_main_text(pages_df).collect()}
    assert actual == {url: text for url, (_, text) in pages_by_url.items()}
    markup, article = page("unnamed", 4)
    assert extract_without_template(markup) != article


def test_tokens_with_same_occurrence_vector_form_equivalence_class(spark):
    list_pages = [
        "<h2>Items</h2><ul>" + "".join(f"<li>{n}-{item}" for item in range(n)) + "</ul>"
        for n in (1, 2, 3)
    ]
    (row,) = infer_templates(
        pages(spark, [(n, "http://a.example/", x) for n, x in enumerate(list_pages)])
    ).collect()
    markup_flags = [
        [member["is_markup"] for member in token_class["members"]]
        for token_class in json.loads(row.template)
    ]
    assert markup_flags == [[1, 1, 0, 1, 1, 1], [1, 1]]


def test_out_of_order_or_interleaved_classes_are_invalid():
    class_members = [
        [{"token": token, "is_markup": 1, "prose": 0} for token in pair]
        for pair in ((1, 2), (3, 4))
    ]
    template = Template(
        json.dumps(
            [{"support": 5, "size": 2, "members": members} for members in class_members]
        )
    )
    assert template.valid_tokens([1, 3, 9, 4, 3, 4, 2]) == {1, 2, 3, 4}
    assert (
        template.valid_tokens([1, 4, 3, 2])
        == template.valid_tokens([1, 3, 2, 4])
        == {1, 2}
    )


def test_duplicates_and_shared_passages_are_not_treated_as_boilerplate(spark):
    shared = [prose(seed, 30) for seed in range(4)]
    articles = {f"http://copies.example/{n}": shared for n in range(5)}
    articles |= {
        f"http://near.example/{n}": [*shared, prose(10 + n, 30)] for n in range(5)
    }
    articles |= {
        f"http://quotes.example/{n}": [prose(20 + n, 30), *shared[: 2 * (n < 4)]] * 2
        for n in range(8)
    }
    rows = [
        (1, url, "<article><p>" + "<p>".join(blocks) + "</article>")
        for url, blocks in articles.items()
    ]
    actual = {
        row.url: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert actual == {url: "\n\n".join(blocks) for url, blocks in articles.items()}


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, None, "<p>a"), (None, "no url", None), (2, "http://b.example", "")]
    rows += [(3, "http://c.example", "<p>c")] * 3
    expected = [(page_id, url, (markup or "")[3:]) for page_id, url, markup in rows]
    assert sort_rows(extract_main_text(pages(spark, rows)).collect()) == sort_rows(
        expected
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_sample_main_text_matches_article_elements(spark, small):
    def extract_article(markup: str) -> str:
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    rows = pq.read_table(f"{small}/pages.parquet").to_pylist()
    expected = [
        (
            row["page_id"],
            row["url"],
            extract_article(row["html"]),
            len(extract_article(row["html"])),
        )
        for row in rows
    ]
    assert sort_rows(queries.page_main_texts(spark, small).collect()) == sort_rows(
        expected
    )
