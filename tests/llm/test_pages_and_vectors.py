"""Main text on held-out sample pages, top products against brute force, and the recurrent network's slopes."""

import time

import numpy as np
import pytest

from loanrisk.llm import recurrent_network as network
from loanrisk.llm.bit_sliced_search import highest_products
from loanrisk.llm.main_text import default_field, extract_main_text, leaf_blocks
from loanrisk.llm.sample_pages import sample_pages
from pyspark.sql import functions as F


def test_main_text_of_held_out_pages():
    wrong = blocks = 0
    for page, main in sample_pages(150, seed=77):
        found = leaf_blocks(page)
        wrong += sum((b.text in set(main)) != label for b, label in zip(found, default_field().decode(found)))
        blocks += len(found)
    assert wrong < 0.01 * blocks


def test_main_text_of_odd_pages(spark):
    pages = [(1, "u", None), (2, "u", ""), (3, None, "<nav><a href=x>Menu</a></nav><article><h1>A &lt;b&gt;</h1><p>One <b>two\n three.<br>Four"
                                                     "<p>Five &amp; six.</article><footer>&copy; us</footer>")]
    found = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[k]["text"] for k in (1, 2, 3)] == ["", "", "A <b> One two three. Four Five & six."]
    assert found[3]["n_chars"] == len(found[3]["text"])


def test_highest_products(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 0.2, (400, 16)), 3)
    vectors[50:90] = vectors[50]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(400, None), (401, [float("nan")] * 16), (402, [None] * 16)]
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        others = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        expected += [(q, rank, int(k), int(scores[k])) for rank, k in enumerate(others, start=1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, highest_products(frame, F.col("vec_id") % 10 == 0).collect())) == expected
    assert highest_products(frame.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert highest_products(frame.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("part", ['<a x="y" ', '<a ">" ', "<div>", '<a x="', "<script ", "<!-", "<div></p>"])
def test_broken_pages_take_time_in_proportion(part):
    start = time.process_time()
    for tail in ("", ">"):
        leaf_blocks(part * (500_000 // len(part)) + tail)
    assert time.process_time() - start < 5


def test_blocks_of_broken_markup():
    texts = [[block.text for block in leaf_blocks(page)] for page in (
        None, "", "a > b", "<p>one<p>two <b>bold</b></div>", "<p>x</p><!-- > unclosed", "x<script>a > b", "1 < 2 <!-- y", '<p a=">">z')]
    assert texts == [[], [], ["a > b"], ["one", "two bold"], ["x"], ["x"], ["1 < 2"], ["z"]]


def test_network_slopes_and_scores():
    rng = np.random.default_rng(0)
    weights = {k: (v + rng.normal(0, 0.1, v.shape)) for k, v in network.new_weights(rng.random(96) * 100).items()}
    tokens = rng.integers(0, 96, (3, 7))
    tokens[2, 5:] = -1

    def loss() -> float:
        texts = [row[1:][row[1:] >= 0] for row in tokens]
        return -sum(network.score(weights, [t], first)[0] for t, first in zip(texts, tokens[:, 0])) / sum(map(len, texts))

    slopes, _ = network.window_slopes(weights, tokens.T, np.zeros((3, network.HIDDEN)))
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, around = weights[name][place], []
        for step in (1e-4, -1e-4):
            weights[name][place] = value + step
            around.append(loss())
        weights[name][place] = value
        assert np.isclose((around[0] - around[1]) / 2e-4, slope[place], rtol=0.02, atol=1e-4), name
