import random
from itertools import compress

import numpy as np
import pytest

from rowferry.llm.decision_tree import DecisionTree
from rowferry.llm.html_blocks import FEATURES, PageParser
from rowferry.llm.main_text import extract_main_text, fit_block_tree
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import assert_same_rows, create_df, collect_records

PAGES_SCHEMA = "page_id long, url string, html string, main_text string, text string"


def made_up_page(seed):
    """Generate a page of plain divs where only adjacent blocks distinguish short article text from menu captions."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    def build_menu():
        links = [
            f'<div><a href="/">{random_text(2, 6)}</a></div>'
            for _ in range(rng.randint(2, 5))
        ]
        return f"{links[0]}<div>{random_text(2, 6)}</div>{''.join(links[1:])}"

    article = [
        text
        for _ in range(rng.randint(1, 3))
        for text in (random_text(20, 60), random_text(2, 6), random_text(20, 60))
    ]
    html = (
        build_menu() + "".join(f"<div>{text}</div>" for text in article) + build_menu()
    )
    return seed, None, html, "\n\n".join(article), "extra"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33;\n\t c&nbsp;d &eacute;&#x1F600; &unknown; </p>",
            ["a &lt; b! c d é😀 &unknown;"],
        ),
        (
            '<title>t</title><script>s = "</p><p>x"</script><style>p{}</style><!-- <p>c -->shown',
            ["shown"],
        ),
        (
            "<p><b>un<i>closed<br>line<p>next</div></b> on<ul><li>one<li>two</ul>tail",
            ["unclosed line", "next on", "one", "two", "tail"],
        ),
        (
            '<p title="a > b">1 < 2 <span hidden>no <span>never</span></span><svg/>yes<![odd[x]]>',
            ["1 < 2 yes"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("", []),
    ],
    ids=["references", "unseen", "unclosed", "odd markup", "deep", "empty"],
)
def test_parses_html_into_blocks(html, blocks):
    assert [block.text for block in PageParser(html).blocks] == blocks
    assert PageParser(html).features().shape == (len(blocks), len(FEATURES))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<div><span hidden>no</div><p>one<form><button><div>no</div>never</form>two",
            ["one", "two"],
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65; &amp", ["\ufffdA &"]),
        ("<!-->one <!-- no --!>two <", ["one two <"]),
        ("<p>cut off " + "<a " * 50_000, ["cut off"]),
        ("<p>cut off " + "<!-- a > " * 50_000, ["cut off"]),
    ],
    ids=[
        "unclosed and unseen",
        "overlong references",
        "odd comments",
        "unended tags",
        "unended comments",
    ],
)
def test_parses_malformed_html(html, blocks):
    """The malformed inputs are synthetic."""
    assert [block.text for block in PageParser(html).blocks] == blocks


def test_features_capture_adjacent_blocks_and_page_regions():
    page = PageParser(
        '<form><div class="topNav"><a href="/">ab</a> cd</div><article><header><h1>title</h1></header>'
        f'<p>{generate_text(1, 30)}</p><div id="comments"><article>me too</article></div></article></form>'
    )
    features = page.features()
    assert features[1, :6].tolist() == [1, 0, 2, 0.5, 30, 0]
    assert [
        set(compress(FEATURES[8:], flags)) - {"in_densest_element"}
        for flags in features[:, 8:]
    ] == [
        {"in_furniture", "beside_article"},
        {"is_heading", "in_article", "in_titled_text"},
        {"in_article", "in_titled_text"},
        {"in_furniture", "in_article", "in_titled_text"},
    ]


def test_groups_non_semantic_markup_by_body_text_and_title():
    page = PageParser(
        '<div><h1>site</h1><ul><li><a href="/">home</a></ul></div><h1>title</h1>'
        f"<p>{generate_text(1, 30)}</p><ul><li>one<li>two</ul><div><p>small print</p></div>"
    )
    features = dict(zip(FEATURES, page.features().T.tolist(), strict=True))
    assert features["group_words"] == [2, 2, 33, 33, 33, 33, 2]
    assert features["group_link_density"] == [0.5, 0.5, 0, 0, 0, 0, 0]
    assert features["in_titled_text"] == [0, 0, 1, 1, 1, 1, 0]


def test_decision_tree_learns_known_rule():
    features = np.random.default_rng(0).integers(0, 10, (2000, 3)).astype(float)
    labels = (features[:, 0] > 6) | ((features[:, 2] <= 3) & (features[:, 0] > 1))
    tree = DecisionTree.fit(features[:1000], labels[:1000], depth=4, leaf_rows=5)
    assert (tree.predict(features[1000:]) == labels[1000:]).all()
    assert "unused" not in tree.describe(["first", "unused", "third"])


def test_extracts_main_text_from_held_out_pages(spark):
    tree = fit_block_tree(
        create_df(spark, list(map(made_up_page, range(40))), PAGES_SCHEMA)
    )
    held_out = list(map(made_up_page, range(100, 200)))
    extracted_df = extract_main_text(create_df(spark, held_out, PAGES_SCHEMA), tree)
    assert dict(extracted_df.select("page_id", "text").collect()) == {
        page[0]: page[3] for page in held_out
    }


def test_handles_edge_case_pages_and_empty_input(spark):
    empty_df = create_df(spark, [], PAGES_SCHEMA)
    keep_all_tree = fit_block_tree(empty_df)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>😀", "😀"),
        *[(3, "<p>a<p>b", "a\n\nb")] * 2,
    ]
    cases.append((4, LONG_TEXT.replace("\n", "<p>"), LONG_TEXT.replace("\n", "\n\n")))
    pages_df = create_df(
        spark,
        [(page_id, None, html, None, "extra") for page_id, html, _ in cases],
        PAGES_SCHEMA,
    )
    expected = [
        {"page_id": page_id, "url": None, "text": text, "n_chars": len(text)}
        for page_id, _, text in cases
    ]
    assert_same_rows(
        collect_records(extract_main_text(pages_df, keep_all_tree)), expected
    )
    assert fit_block_tree(pages_df) == DecisionTree(False)
    assert extract_main_text(empty_df, keep_all_tree).count() == 0
