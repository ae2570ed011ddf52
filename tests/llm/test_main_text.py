import html
import re

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, random_text, with_conflicting_columns
from tickwarden.llm.arrays import Ragged
from tickwarden.llm.corpus import read_corpus
from tickwarden.llm.html_blocks import extract_block_features, leaf_blocks
from tickwarden.llm.html_layouts import generate_synthetic_page
from tickwarden.llm.lstm import (
    ForwardPass,
    TrainingSettings,
    fit_labeller,
    init_parameters,
)
from tickwarden.llm.main_text import train_block_labeller
from tickwarden.llm.queries import page_main_texts

# All pages defined here are synthetic.
ARTICLE = [
    "A headline",
    random_text(1, 60),
    "Short.",
    random_text(2, 35),
    random_text(3, 80),
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
COMMENT = f"<div><a href=/u>A reader</a></div><p>{random_text(4, 25)}</p>"
LAYOUTS = {
    "tags": f"""<header><h1>The site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <section id=comments><h2>Comments</h2><article>{COMMENT}</article></section></main>
        <aside><p>{random_text(5, 40)}</aside><form><p>Write to us<button>Send</button></form>
        <footer><p>{random_text(6, 20)}</footer>""",
    "names": f"""<body class=has-sidebar><div class=cookieBanner><p>{random_text(7, 20)}</div>
        <div id=top-menu>{LINKS}</div><div class='post col-8'>{BODY}
        <div class=ad-slot>{random_text(8, 15)}</div></div><div class=comment>{COMMENT}</div>
        <div role=contentinfo>{random_text(9, 12)}</div>""",
    "nothing": f"""<div class=q1>{LINKS}</div><div class=zz>{BODY}</div><div class=k>
        <h3>Replies</h3><div>{COMMENT}</div><div>{COMMENT}</div></div>
        <div><p>&copy; A site</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(
        with_conflicting_columns(read_corpus(spark, sample_dir, "pages"))
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a\n\tb<b>c</b> &lt;i&gt; &amp;amp; &#233;<br>d", ["a bc <i> &amp; é d"]),
        (
            "<title>t</title><script>x='</p>'</script>a<!-- b --><style>p{}</style>c",
            ["ac"],
        ),
        ("<p><b>a<br><p>b</p></i></div>c<hr>d", ["a", "b", "c", "d"]),
        ("<div hidden><p>a</div><p style='display: none'>b<p>c", ["c"]),
        ("<p>a<svg><title>b</title><path/></svg> c<![if x]> d<![endif]>", ["a c d"]),
        ("<table><tr><td>a<td>b<tr><td>1 < 2</table>", ["a", "b", "1 < 2"]),
        ("<P title='>' CLASS=x>a</P><a href='b", ["a"]),
        (f"&#{'9' * 5000};&nbsp;", ["\ufffd"]),
    ],
    ids=lambda value: value[:20] if isinstance(value, str) else "",
)
def test_leaf_blocks(page, texts):
    assert [block.text for block in leaf_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    sequences = Ragged.of_sizes(rng.normal(size=(9, 4)), [2, 0, 6, 1])
    parameters = init_parameters(4, TrainingSettings(embedding=3, hidden=2))
    parameters = {
        name: rng.normal(size=value.shape) for name, value in parameters.items()
    }
    d_logits = rng.normal(size=9)
    for name, gradient in (
        ForwardPass(parameters, sequences).gradients(d_logits).items()
    ):
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            ForwardPass(
                {**parameters, name: parameters[name] + sign * delta}, sequences
            ).logits
            @ d_logits
            for sign in (1, -1)
        )
        assert (gradient * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        ), name


def test_labeller_learns_bidirectional_context():
    """Labels are positive only from the start marker through the end marker."""
    markers = np.sort(np.random.default_rng(0).integers(0, 12, (400, 2)), axis=1)
    positions = np.arange(12)[:, None]
    features = (positions == markers[:, None, :]).reshape(-1, 2).astype(np.float32)
    labels = ((positions.T >= markers[:, :1]) & (positions.T <= markers[:, 1:])).ravel()
    sequences = Ragged.of_sizes(features, [12] * 400)
    parameters = fit_labeller(
        sequences, labels.astype(np.float32), TrainingSettings(steps=200)
    )
    assert np.mean((ForwardPass(parameters, sequences).logits > 0) == labels) > 0.99


@pytest.mark.parametrize("marked_by", LAYOUTS)
def test_extracts_article_without_boilerplate(labeller, marked_by):
    assert labeller.extract([LAYOUTS[marked_by]]) == ["\n\n".join(ARTICLE)]


def test_accuracy_on_unseen_layouts_and_words(labeller):
    texts = [random_text(seed, 1 + seed) for seed in range(100)]
    pages, labels = zip(
        *(generate_synthetic_page(texts, seed) for seed in range(10**6, 10**6 + 300))
    )
    predictions = (
        ForwardPass(labeller.parameters, extract_block_features(pages)).logits > 0
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.98


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [random_text(seed, 20) for seed in range(6000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    nested_page = f"<article>{'<div>' * 20_000}{BODY}"
    pages = [
        None,
        "",
        " ",
        f"<nav>{LINKS}",
        "<script>never closed",
        long_page,
        nested_page,
        nested_page,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(pages), "page_id long, html string")
    )
    rows = pages_df.select("page_id", labeller.main_text("html")).collect()
    texts = [text for _, text in sorted(rows)]
    assert texts == [*[""] * 5, "\n\n".join(paragraphs), *["\n\n".join(ARTICLE)] * 2]


def test_labeller_trains_on_synthetic_layouts_when_input_is_empty(spark):
    empty_df = spark.createDataFrame([], "html string")
    labeller = train_block_labeller(empty_df)
    assert labeller.extract([LAYOUTS["tags"]]) == ["\n\n".join(ARTICLE)]
    assert empty_df.select(labeller.main_text("html")).isEmpty()


def test_query_extracts_article_blocks_from_every_page(spark, large_dir):
    results_by_id = collect_by_id(page_main_texts(spark, large_dir), "page_id")
    pages = read_corpus(spark, large_dir, "pages").collect()
    assert len(results_by_id) == len(pages)
    for page in pages:
        fragments = re.split(
            "<h1>|<p>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n\n".join(filter(None, blocks))
        assert tuple(results_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
