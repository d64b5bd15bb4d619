import re
from html import unescape

import numpy as np
import pytest

from roadledger.llm import bilstm
from roadledger.llm.html_blocks import BlockParser
from roadledger.llm.html_extraction import extract_main_text, train_block_labeller
from roadledger.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_and_check_passthrough,
    generate_text,
    table,
    with_conflicting_columns,
)

# Synthetic pages with layouts that do not appear in the sample tables.
ARTICLE = [
    "A title",
    *(
        generate_text(seed, num_words).capitalize() + "."
        for seed, num_words in enumerate([60, 35, 3, 80])
    ),
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(5))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{generate_text('chatter', 40).capitalize()}.</p>"
LAYOUTS = [
    f"<header><h1>The site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><h2>Replies</h2><article>{BOILERPLATE_HTML}</article></section></main><aside>{BOILERPLATE_HTML}</aside>',
    f'<div class="cookie-bar">{BOILERPLATE_HTML}<button>Fine</button></div><div id="wrap" class="has-sidebar">'
    f'<div class="post-body">{BODY}<div class="adSlot">{BOILERPLATE_HTML}</div></div><div class="comment">{BOILERPLATE_HTML}</div></div>',
    f'<table><tr><td class="q1">{LINKS}<td class="q2">{BODY}</table><div>&copy; 2024 <a href="/">The site</a></div>',
    f"<div>{LINKS}</div><div>{BODY}</div><form><label>Your name</label><textarea>Words</textarea></form>",
    f'<form><div class="menu">{LINKS}</div><div id="content">{BODY}<div hidden>{BOILERPLATE_HTML}</div></div></form>',
    BODY,
]


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_block_labeller(read_corpus_table(spark, small_dir, "pages"))


def extract_texts(spark, labeller, html_pages):
    pages_df = with_conflicting_columns(
        table(
            spark,
            [(n, html, 0) for n, html in enumerate(html_pages)],
            "n long, html string, text int",
        )
    )
    return [
        row.text
        for row in collect_and_check_passthrough(extract_main_text(pages_df, labeller))
    ]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<P>a &amp;lt; <b>b</b>c&nbsp;\n d&#233;<BR>e", ["a &lt; bc dé", "e"]),
        (
            '<title>t</title><script>x="</p><p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="endless references"
        ),
        ("</div><svg/>a<li>b<li>c<style>cut off", ["a", "b", "c"]),
        ("<p class=it's>a</p><p>b's</p><a href=\"cut", ["a", "b's"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in BlockParser().read(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    seq_lengths = np.array([3, 0, 5, 1])
    weights = {
        name: matrix.astype(float)
        for name, matrix in bilstm.init_weights(4, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1, 0])

    def compute_loss(weight_overrides):
        logits = bilstm.log_odds(weights | weight_overrides, inputs, seq_lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in bilstm.compute_gradients(
        weights, inputs, seq_lengths, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * np.sum(gradient * perturbation), rel=1e-4
        )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    rng = np.random.default_rng(0)
    seq_lengths = np.array([3, 2])
    weights = bilstm.init_weights(4, rng)
    inputs = rng.normal(size=(5, 4))
    perturbed_inputs = inputs + (np.arange(5) == 1)[:, None]
    logit_changed = bilstm.log_odds(weights, inputs, seq_lengths) != bilstm.log_odds(
        weights, perturbed_inputs, seq_lengths
    )
    assert logit_changed.tolist() == [True, True, True, False, False]


def test_extracts_article_from_held_out_pages(spark, labeller, large_dir):
    def extract_expected_text(html):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    rows = extract_main_text(
        read_corpus_table(spark, large_dir, "pages"), labeller
    ).collect()
    assert (
        np.mean([row.text == extract_expected_text(row.html) for row in rows]) >= 0.995
    )


def test_extracts_article_from_unseen_layouts(spark, labeller):
    assert extract_texts(spark, labeller, LAYOUTS) == ["\n".join(ARTICLE)] * len(
        LAYOUTS
    )


def test_handles_edge_case_pages(spark, labeller):
    long_html = f"<article>{BODY * 2000}"
    nested_html = "<div>" * 50_000 + f"<article>{BODY}" + "</p>" * 50_000
    texts = extract_texts(
        spark,
        labeller,
        [None, "", "<<<", f"<nav>{LINKS}</nav>", long_html, nested_html, nested_html],
    )
    assert texts[:2] + texts[3:] == [
        "",
        "",
        "",
        "\n".join(ARTICLE * 2000),
        *["\n".join(ARTICLE)] * 2,
    ]


def test_handles_empty_input(spark):
    pages_df = table(spark, [], "html string")
    assert (
        extract_main_text(pages_df, train_block_labeller(pages_df, layouts=20))
        .select("text")
        .collect()
        == []
    )
