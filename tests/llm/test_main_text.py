"""Test HTML block parsing, BiLSTM gradients and main-text extraction on unseen layouts."""

import random

import numpy as np
import pytest

from rxtally.llm.html_blocks import ARTICLE, CHROME, UNMARKED, parse_leaf_blocks
from rxtally.llm.layouts import SyntheticPageGenerator
from rxtally.llm.lstm import BiLSTM
from rxtally.llm.main_text import extract_main_text, fit_block_labeller
from tests.llm.support import sort_by_key, random_text, table

PAGES_SCHEMA = "page_id bigint, html string, text int"

# Synthetic page layouts. The labeller is trained only on the first one.
LAYOUTS = [
    "<nav>{menu}</nav><article><h1>{title}</h1>{body}</article><footer>{short}</footer>",
    """<body class="has-sidebar"><div id="cookieBar"><p>{short}<button>ok</button></div>
       <header><h1>{short}</h1>{menu}</header><main><article><header><h1>{title}</h1></header>
       <div class="ad-slot">{short}</div>{body}<section id="comments"><article><p>{long}</article>
       </section></article><aside><p>{long}</aside></main><form><label>{short}</label></form>""",
    """<div class="top-menu">{menu}</div><div class="post"><h2>{title}</h2>{body}</div>
       <div class="comment"><p>{long}</p></div><div class="site-foot">{short}</div>""",
    """<div role="navigation">{menu}</div><main><h1>{title}</h1>{body}</main>
       <div class="sidebar"><h3>{short}</h3>{menu}</div><footer><p>{long}</footer>""",
    "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{menu}</div><div>{short}</div>",
]


def generate_page(
    rng: random.Random, layout: str, paragraphs: int = 0
) -> tuple[str, str]:
    """Return the HTML of a random page and its expected main text."""
    title = random_text(rng, 5)
    body = [
        random_text(rng, rng.randint(8, 80)) + "."
        for _ in range(paragraphs or rng.randint(3, 9))
    ]
    html = layout.format(
        menu="<ul>"
        + "".join(f"<li><a href='/'>{random_text(rng, 1)}</a>" for _ in range(5))
        + "</ul>",
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in body),
        short=random_text(rng, 6),
        long=random_text(rng, 40) + ".",
    )
    return html, "\n".join([title, *body])


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (None, []),
        ("plain &amp; simple", ["plain & simple"]),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</style ><!-- <p>c -->x",
            ["x"],
        ),
        (
            "<p>a<b>b</b> <i>c</i>\n\t d<br>e<p>&nbsp;<p>&lt;p&gt; &#233;",
            ["ab c d", "e", "<p> é"],
        ),
        ("<a title='1>2'>a</a> 1 < 2 </b></div>b<p", ["a 1 < 2", "b"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><svg/>d<script>e",
            ["a", "b", "c", "d"],
        ),
        (
            "<p>a <i class=ad>b<b>c</b></i> d<i hidden>e</i>.<p>f",
            ["a d.", "b c e", "f"],
        ),
        ("<pre>a <span class=comment># b</span></pre>", ["a # b"]),
    ],
)
def test_parses_blocks_from_malformed_and_edge_case_html(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


def test_regions_end_when_their_element_closes():
    html = "<article><p><b>a<p>b<div class=ad>c</div>d <i class=ad>e</i><p hidden>f</article>g"
    expected_regions = [ARTICLE, ARTICLE, CHROME, ARTICLE, CHROME, CHROME, UNMARKED]
    assert [block.region for block in parse_leaf_blocks(html)] == expected_regions


def test_parses_deeply_nested_and_unclosed_html_in_linear_time():
    html = "<div><b>x" * 30_000 + "</i></p>" * 30_000 + "<a " * 30_000
    assert len(parse_leaf_blocks(html)) == 30_000


def test_synthetic_pages_have_one_label_per_block():
    generator = SyntheticPageGenerator(["a <b> &amp;", "c d e."])
    pages = [generator.page() for _ in range(300)]
    assert all(len(parse_leaf_blocks(page.html)) == len(page.labels) for page in pages)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM(inputs=3, hidden=2)
    network.weights = {
        name: rng.normal(0, 0.5, w.shape) for name, w in network.weights.items()
    }
    inputs = rng.normal(size=(8, 3))
    offsets = np.array([0, 2, 2, 7, 8])
    labels = np.array([1, 0, np.nan, 1, 1, 0, 0, 1])

    def compute_loss() -> float:
        logits = network.logits(inputs, offsets)
        return np.nansum(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(inputs, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.fixture(scope="module")
def labeller(spark):
    rng = random.Random(7)
    rows = [(page_id, generate_page(rng, LAYOUTS[0])[0], 0) for page_id in range(60)]
    return fit_block_labeller(
        table(spark, PAGES_SCHEMA, [*rows, rows[0], (None, "a", 0), (99, None, 0)])
    )


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_main_text_from_unseen_pages(spark, labeller, layout):
    rng = random.Random(layout)
    htmls, texts = zip(*(generate_page(rng, LAYOUTS[layout]) for _ in range(50)))
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, html, 0) for page_id, html in enumerate(htmls)]
    )
    extracted = sort_by_key(extract_main_text(pages_df, labeller), "page_id")
    exact_matches = sum(row.text == text for row, text in zip(extracted, texts))
    # The last layout has no semantic containers or class names, so allow a few errors.
    assert exact_matches >= (45 if layout == len(LAYOUTS) - 1 else 50)


def test_removes_inline_ads_and_hidden_text_without_splitting_sentences(
    spark, labeller
):
    html, text = generate_page(random.Random(9), LAYOUTS[0])
    inline_spans = (
        "<span class='ad'>ko li</span>",
        "<span style='display: none'>mu ne</span>",
    )
    rows = [
        (n, html.replace(".</p>", f"{span}.</p>"), 0)
        for n, span in enumerate(inline_spans)
    ]
    extracted = extract_main_text(table(spark, PAGES_SCHEMA, rows), labeller).collect()
    assert [row.text for row in extracted] == [text, text]


def test_keeps_all_text_of_short_pages_without_boilerplate(spark, labeller):
    rows = [
        (0, "<html><body><p>bako limu nera</p></body></html>", 0),
        (1, "<p>soti vuza</p>", 0),
    ]
    extracted = sort_by_key(
        extract_main_text(table(spark, PAGES_SCHEMA, rows), labeller), "page_id"
    )
    assert [row.text for row in extracted] == ["bako limu nera", "soti vuza"]


def test_handles_empty_long_and_duplicate_pages(spark, labeller):
    html, text = generate_page(random.Random(8), LAYOUTS[0], paragraphs=5000)
    rows = [
        (None, None, 0),
        (1, "", 0),
        (2, "<nav><a>ba</a></nav>", 0),
        (3, html, 0),
        (3, html, 0),
    ]
    extracted = sort_by_key(
        extract_main_text(table(spark, PAGES_SCHEMA, rows), labeller), "page_id"
    )
    assert [row.text for row in extracted] == ["", "", "", text, text]


def test_fit_and_extract_handle_empty_input(spark):
    pages_df = table(spark, PAGES_SCHEMA, [])
    assert extract_main_text(pages_df, fit_block_labeller(pages_df)).collect() == []
