import html
import re

import numpy as np
import pytest

from modelyard.llm.corpus import read_pages
from modelyard.llm.extraction import BlockLabeller
from modelyard.llm.jobs import extract_main_text
from modelyard.llm.markup import Zone, parse_leaf_blocks
from modelyard.llm.recurrent import BiLstm
from tests.llm.corpora import (
    collect_multiset,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from tests.llm.sites import (
    SEMANTIC_SITE_TEMPLATES,
    NON_SEMANTIC_SITE_TEMPLATES,
    render_site_page,
)

ARTICLE = [prose(6, 0), *(prose(60, seed) + "." for seed in (1, 2, 3))]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE)
LINKS = "".join(f'<li><a href="/{n}">{prose(2, n)}</a></li>' for n in range(5))


@pytest.fixture(scope="module")
def labeller(spark, tiny_dir):
    return BlockLabeller.fit(read_pages(spark, tiny_dir))


def extract(spark, labeller, pages):
    pages_df = with_clashing_columns(
        documents(spark, enumerate(pages)).toDF("doc_id", "html"), "text", "n_blocks"
    )
    return [
        text
        for _, text in sorted(collect_by_id(labeller.extract(pages_df), "text").items())
    ]


def reference_article(page):
    """Extract the article text from a sample page, relying on the layout all sample pages share."""
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_pages_outside_training_sample_are_extracted_exactly(spark, medium_dir):
    expected = {
        page.page_id: reference_article(page.html)
        for page in read_pages(spark, medium_dir).collect()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in extract_main_text(spark, medium_dir).collect()
    }
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_removes_all_boilerplate_types(spark, labeller):
    page = f"""<body class="has-sidebar"><header>{prose(4, 9)}</header><div id=cookieBanner><p>{prose(30, 8)}.</div>
        <main><article>{BODY}<div class="ad-slot">{prose(9, 7)}</div><form><p>{prose(20, 6)}</p></form></article>
        <section class="comments"><article><p>{prose(70, 5)}.</p></article></section></main>
        <aside><p>{prose(50, 4)}.</p><ul>{LINKS}</ul></aside><footer>{prose(7, 3)}</footer>"""
    assert (
        extract(spark, labeller, [page, f"<form>{page}</form>"])
        == ["\n".join(ARTICLE)] * 2
    )


def test_keeps_content_with_misleading_ids_and_removes_in_article_boilerplate(
    spark, labeller
):
    anchors = ["methods", "discussion", "related-work", "side-effects", "binary-search"]
    cases = {
        f'<section id="{anchor}"><h2>{{0}}</h2><p>{{1}}</p></section>': "{0}\n{1}"
        for anchor in anchors
    }
    cases |= {
        f'<section id="{anchor}"><p>{{1}}</p></section>': "{1}" for anchor in anchors
    }
    cases |= {
        '<h2 id="social-impact">{0}</h2><p>{1}</p>': "{0}\n{1}",
        '<div id="code-comments"><h2>Code comments</h2><p>{1}</p></div>': "Code comments\n{1}",
        '<p>{0} <span class="ad">{2}</span> {1}</p>': "{0} {1}",
        '<p>{1}</p><section id="comments"><h2>Comments</h2><p>{2}</p></section>': "{1}",
        "<script src=//host/>{2}</script><p>{1}</p>": "{1}",
        '<script src="a.js"/>{2}</script><p>{1}</p>': "{1}",
        '<video src="a.webm"><p>{2}</p></video><p>{1}</p>': "{1}",
    }
    pages, articles = [], []
    for seed in range(20):
        texts = (
            prose(2, seed),
            prose(20 + 3 * seed, 100 + seed) + ".",
            prose(9, 200 + seed),
        )
        pages += [
            f"<nav><ul>{LINKS}</ul></nav><article>{BODY}{case.format(*texts)}</article>"
            for case in cases
        ]
        articles += [
            "\n".join([*ARTICLE, expected_template.format(*texts)])
            for expected_template in cases.values()
        ]
    assert extract(spark, labeller, pages) == articles


def test_extracts_page_without_semantic_markup(spark, labeller):
    page = f"<body><div><ul>{LINKS}</ul></div><div>{BODY}</div><div><ul>{LINKS}</ul></div><div>&copy; {prose(5, 9)}"
    assert extract(spark, labeller, [page]) == ["\n".join(ARTICLE)]


@pytest.mark.parametrize("site", SEMANTIC_SITE_TEMPLATES)
def test_semantic_layouts_are_extracted_exactly(spark, labeller, site):
    pages, articles = zip(*(render_site_page(site, seed) for seed in range(20)))
    assert extract(spark, labeller, pages) == list(articles)


@pytest.mark.parametrize("site", NON_SEMANTIC_SITE_TEMPLATES)
def test_non_semantic_layouts_keep_articles_with_minimal_boilerplate(
    spark, labeller, site
):
    pages, articles = zip(*(render_site_page(site, seed) for seed in range(20)))
    actual_lines, expected_lines = (
        set("\n".join(texts).split("\n"))
        for texts in (extract(spark, labeller, pages), articles)
    )
    assert expected_lines <= actual_lines
    assert sum(map(len, actual_lines - expected_lines)) < 0.05 * sum(
        map(len, expected_lines)
    )


def test_boilerplate_element_is_wrapper_only_if_it_contains_title_and_most_text():
    def parse_zones(page):
        return [block.path.zone for block in parse_leaf_blocks(page)]

    assert parse_zones(f"<div class=sidebar-left>{BODY}<aside>more") == [
        Zone.UNMARKED
    ] * 4 + [Zone.CLUTTER]
    assert parse_zones("<div class=widget>" * 3000 + BODY) == [Zone.UNMARKED] * 4
    assert (
        parse_zones(f"<article>{BODY * 2}</article><aside>{BODY}")
        == [Zone.ARTICLE] * 8 + [Zone.CLUTTER] * 4
    )
    assert parse_zones(
        f"<article>short</article><div id=comments><article>{ARTICLE[1]}"
    ) == [Zone.ARTICLE, Zone.CLUTTER]


def test_block_records_common_ancestor_depth_with_previous_block():
    blocks = parse_leaf_blocks("<div><div><p>a<p>b</div><p>c<br>d</div><p>e")
    assert [block.joint for block in blocks] == [0, 2, 1, 2, 0]


def test_handles_edge_case_pages(spark, labeller):
    lines = [prose(1 + n % 30, n) for n in range(6000)]
    long_page = f"<nav><ul>{LINKS}</ul></nav><article><p>{'<p>'.join(lines)}</article><footer>end</footer>"
    pages = [
        None,
        "",
        "<script>only()</script>",
        f"<nav><ul>{LINKS}",
        long_page,
        "<article>" + "<div>" * 5000 + BODY,
    ]
    assert extract(spark, labeller, pages) == [
        "",
        "",
        "",
        "",
        "\n".join(lines),
        "\n".join(ARTICLE),
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, no_docs):
    pages = documents(spark, [(None, None), *[(1, f"<article>{BODY}")] * 2])
    result_df = BlockLabeller.fit(pages, "text").extract(pages, "text")
    assert collect_multiset(result_df, "doc_id", "text") == {
        (None, ""): 1,
        (1, "\n".join(ARTICLE)): 2,
    }
    assert BlockLabeller.fit(no_docs, "text").extract(no_docs, "text").collect() == []


def test_labeller_save_load_round_trip(labeller, out):
    labeller.save(out)
    np.testing.assert_equal(
        tuple(BlockLabeller.load(out).network), tuple(labeller.network)
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<P>un<B>bro</b>ken\n  words<br/>next", ["unbroken words", "next"]),
        (
            "&lt;b&gt; &amp;amp; &#233;&#xE9;&nbsp;&nosuch; 1 < 2",
            ["<b> &amp; éé &nosuch; 1 < 2"],
        ),
        ('<a title="a > b">x</a><script>"</p>"</SCRIPT >y<!-- <p>z -->', ["xy"]),
        (
            "<p>a<span hidden>b</span><i style='display: none'>c</i></div>d<style>p{",
            ["ad"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><a href='", ["a", "b", "c"]),
        ("<script src=a />b<svg/><script>c</script><title/>d", ["bd"]),
        (
            "<p>a <b class=promo>b</b> c<pre>d <i class=comment># e</i>",
            ["a c", "b", "d # e"],
        ),
        ("&#" + "9" * 5000, ["�"]),
    ],
    ids=[
        "inline",
        "references",
        "scripts",
        "hidden",
        "unclosed",
        "self-closed",
        "insets",
        "huge number",
    ],
)
def test_parses_leaf_block_text(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(5 * weights.astype(np.float64) for weights in BiLstm.random(3, 2, rng))
    )
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(-1, 2, 9)

    def compute_loss():
        logits = network.logits(inputs, offsets)
        return (np.logaddexp(0, logits) - labels * logits)[labels >= 0].mean()

    for weights, gradients in zip(network, network.gradient(inputs, offsets, labels)):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )


def test_context_is_bidirectional_and_stops_at_sequence_boundaries():
    rng = np.random.default_rng(0)
    network = BiLstm.random(3, 4, rng)
    inputs = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 7, 9])
    baseline_logits = network.logits(inputs, offsets)
    inputs[4] += 1
    assert np.flatnonzero(
        network.logits(inputs, offsets) != baseline_logits
    ).tolist() == [2, 3, 4, 5, 6]
