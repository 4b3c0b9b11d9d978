import html
import re
from collections import Counter

import numpy as np
import pytest

from matchmill.llm import jobs
from matchmill.llm.dom import DomForest
from matchmill.llm.html_extraction import decode, extract_text, train_extractor
from matchmill.llm.page_layouts import MAIN_LETTER, generate_example_pages
from tests.llm.corpus import bag, table
from tests.llm.sites import TEMPLATES, generate_site_page
from tests.support import sample_dir, stored

PAGES_SCHEMA = "page_id bigint, html string"
# These pages, including the ads and reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields were under water. Farmers moved their herds uphill."
SECOND_PARAGRAPH = "Engineers expect the dam to hold, although they will inspect it twice a day until the weekend."
ARTICLE_HTML = f"<h1>Floods &amp; fields</h1><p>{FIRST_PARAGRAPH}<p>Yes.<h2>What <i>n</i>ext</h2><p>\n {SECOND_PARAGRAPH} <a href=x>Map</a><br>End"
ARTICLE_TEXT = (
    f"Floods & fields {FIRST_PARAGRAPH} Yes. What next {SECOND_PARAGRAPH} Map End"
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>World news</a><li><a href=/about>About</a></ul>"
READER_COMMENT = "I have lived by this river for forty years, and I cannot remember anything like it. Thanks for reporting."
LAYOUTS = [
    f"<title>T</title><script>a='</p>'</script><style>p{{}}</style><nav>{MENU_HTML}</nav>"
    f"<!-- x --><article>{ARTICLE_HTML}</article>",
    f"<body class='has-sidebar'><header><h1>Daily</h1>{MENU_HTML}</header><div id=cookieNotice>We use cookies. Accept?</div>"
    f"<main><article>{ARTICLE_HTML}<div class='ad-slot'>Buy boots, now at half price.</div><footer>Tags</footer></article>"
    f"<section id=comments>{f'<article><p>{READER_COMMENT}</p></article>' * 5}</section></main><aside><p>{READER_COMMENT}</aside>",
    f"<body><div class=menu>{MENU_HTML}</div><div id=wrap><div class='entry-content'>{ARTICLE_HTML}</div><div class=sidebar>"
    f"<p>{READER_COMMENT}</div></div><div class=comments><div class=comment>{READER_COMMENT}</div></div>"
    "<div class=footer>© Daily</div>",
    f"<body><div class=a1>{MENU_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><a>Terms</a> <a>Privacy</a></div>",
    f"<body><form><div class=nav>{MENU_HTML}</div><div id=content>{ARTICLE_HTML}<div hidden>Secret.</div></div></form>",
    f"<body><article>{ARTICLE_HTML}<form><p>Sign up for our letter.<input><button>Go</button></form></article></div></b>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(table(spark, [], PAGES_SCHEMA))


def test_extracts_article_from_unseen_layouts(spark, model):
    assert dict(
        extract_text(table(spark, enumerate(LAYOUTS), PAGES_SCHEMA), model).collect()
    ) == dict.fromkeys(range(7), ARTICLE_TEXT)


@pytest.mark.parametrize("site", TEMPLATES)
def test_exact_match_rate_is_at_least_95_percent_per_site(spark, model, site):
    pages, expected_texts = zip(
        *(generate_site_page(TEMPLATES[site], seed) for seed in range(100))
    )
    result = extract_text(table(spark, enumerate(pages), PAGES_SCHEMA), model).collect()
    assert sum(text == expected_texts[page_id] for page_id, text in result) >= 95


def test_handles_empty_malformed_and_large_pages(spark, model):
    cases = {
        None: "",
        "": "",
        "<script>never closed <p>text": "",
        f"<body><nav>{MENU_HTML}</nav>": "",
        f"<![odd[ x ]]><article><p>{FIRST_PARAGRAPH} 1 < 2 &#x1F600; &bogus;": f"{FIRST_PARAGRAPH} 1 < 2 😀 &bogus;",
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}": " ".join(
            [FIRST_PARAGRAPH] * 20_000
        ),
        f"{'<div>' * 3000}<article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
    }
    rows = [*enumerate(cases), (0, None), (None, "")]
    assert bag(extract_text(table(spark, rows, PAGES_SCHEMA), model), "*") == Counter(
        (page_id, cases[page]) for page_id, page in rows
    )
    assert extract_text(table(spark, [], PAGES_SCHEMA), model).isEmpty()


def test_held_out_layouts_are_labelled_accurately(model):
    forest = DomForest(generate_example_pages(300, seed=99))
    predictions = decode(forest, model.logits(forest.features()))[forest.is_text]
    assert (
        np.mean(predictions == [text.startswith(MAIN_LETTER) for text in forest.texts])
        > 0.96
    )


def test_decode_overrides_node_predictions_inconsistent_with_tree():
    forest = DomForest(["<div><p>kept</p></div><div><p>dropped</p></div>"])
    assert (
        decode(forest, np.array([1, -2, 3, 3, -5, 1, 1])).tolist()
        == [True] * 4 + [False] * 3
    )


def test_job_extracts_articles_from_sample_data(spark):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in stored(sample_dir("sf0.1"), "pages")
    }
    result = jobs.page_texts(spark, sample_dir("sf0.1")).collect()
    assert [
        row.page_id
        for row in result
        if (row.text, row.n_chars) != (expected[row.page_id], len(row.text))
    ] == []
    assert len(result) == len(expected)
