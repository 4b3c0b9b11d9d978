"""Main-text extraction from web pages using gradient-boosted trees over DOM nodes and tree-constrained decoding.

The model scores how likely each element or text node is to contain main text. If a node contains main text, so do its
ancestors, so decoding selects the most likely ancestor-closed set of nodes. As a result, a prose-like comment is
dropped along with its comment section, while a misleadingly named wrapper is kept because it contains the article.
"""

from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from matchmill.llm.batches import annotate
from matchmill.llm.boosting import BoostedTrees, fit_trees
from matchmill.llm.dom import DomForest
from matchmill.llm.page_layouts import MAIN_LETTER, generate_example_pages
from matchmill.llm.sampling import bounded_sample

# Conservative estimate of the fraction of pages that have an <article> element.
_SELF_LABELLED_FRACTION = 0.25


def extract_text(
    pages: DataFrame, model: BoostedTrees, carry: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """Extract the main ``text`` from each row's full ``html``, passing through the ``carry`` columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a single space
    in document order. The headline in the article's own header is kept. Unclosed and unmatched tags are tolerated.
    Pages that are null, empty or have no main text yield an empty string. Nodes with tied scores are dropped. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    """
    return annotate(
        pages, "html", partial(_extract_main_texts, model), "text string", carry
    )


def train_extractor(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    num_layouts: int = 1000,
    seed: int = 0,
) -> BoostedTrees:
    """Train the extractor on ``num_layouts`` synthetic pages and on crawled pages with a single article element.

    Crawled pages are sampled by hash, up to ``max_pages`` pages of at most ``max_page_bytes`` each. If the crawl is
    empty or has no such pages, the model is trained on the synthetic pages alone.
    """
    candidates = pages.select("html").filter(
        (octet_length("html") <= max_page_bytes) & col("html").contains("<article")
    )
    sample = bounded_sample(
        candidates,
        xxhash64("html", lit(seed)),
        max_pages,
        _SELF_LABELLED_FRACTION * pages.count(),
    )
    crawled = DomForest(row.html for row in sample.collect())
    synthetic = DomForest(generate_example_pages(num_layouts, seed))

    is_main = np.zeros(len(synthetic.parents), bool)
    is_main[synthetic.is_text] = [
        text.startswith(MAIN_LETTER) for text in synthetic.texts
    ]
    features = [synthetic.features()]
    labels = [synthetic.sum_up(is_main) > 0]
    if len(crawled.parents):
        is_main, is_labelled = _labels_from_markup(crawled)
        features.append(crawled.features()[is_labelled])
        labels.append(crawled.sum_up(is_main)[is_labelled] > 0)
    return fit_trees(np.concatenate(features), np.concatenate(labels), seed=seed)


def _labels_from_markup(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of main-text nodes and a mask of all nodes on pages with exactly one innermost article.

    Main text is text inside an innermost article and outside all page chrome. The headline is included even when it is
    inside the article's own header.
    """
    chrome = forest.looks_like_chrome()
    non_chrome = forest.nearest(chrome) < 0
    articles = forest.has_role("article") & non_chrome
    articles &= forest.sum_up(articles) == 1
    has_one_article = forest.sum_up(articles)[forest.roots] == 1
    headlines = forest.has_role("headline")[forest.parents] & (
        forest.nearest(chrome & ~forest.looks_like_header()) < 0
    )
    return (
        forest.is_text & (non_chrome | headlines) & (forest.nearest(articles) >= 0),
        has_one_article[forest.pages],
    )


def decode(forest: DomForest, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes to keep: the ancestor-closed set that maximizes the sum of logits."""
    gains = logits.astype(float)
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parents[level], np.maximum(gains[level], 0))
    selected = gains > 0
    for level in forest.levels:
        selected[level] &= selected[forest.parents[level]]
    return selected


def _extract_main_texts(model: BoostedTrees, pages: pa.Array) -> dict:
    forest = DomForest(pages.to_pylist())
    selected = decode(forest, model.logits(forest.features()))[forest.is_text]
    blocks = list(compress(forest.texts, selected))
    page_offsets = np.searchsorted(
        forest.pages[forest.is_text][selected], np.arange(len(pages) + 1)
    )
    return {
        "text": pa.array(
            [" ".join(blocks[start:end]) for start, end in pairwise(page_offsets)],
            pa.string(),
        )
    }
