import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm.dom import DomForest

TAGS = "p div li ul td a span button svg br".split()
MARKUP = [
    "text",
    " ",
    *(
        template.format(tag)
        for tag in TAGS
        for template in ("<{}>", "<{} hidden>", "</{}>")
    ),
]


@pytest.mark.parametrize(
    "html, shown",
    [
        ("<nav>Home<button>Menu</nav><p>Story", ["Home", "Story"]),
        ("<div><a><svg><path d='M0'>Logo</a></div><p>Story", ["Story"]),
        ("<p>One<span hidden>no</p><p>Two", ["One", "Two"]),
        (
            "<p hidden><b>no<p>One<p style='display: none'>no<div>Two</div>",
            ["One", "Two"],
        ),
        ("<ul><li hidden>no<ul><li>no</ul>no<li>One</ul>", ["One"]),
        ("<div><div hidden><div>no</div>no</div>One</div>", ["One"]),
        (
            "<p>Wo<noscript><p>no</p></noscript><img hidden>rd<video>No player</video></p>",
            ["Word"],
        ),
        ("<body hidden><p>One<select><option>no", ["One"]),
    ],
)
def test_hidden_elements_follow_browser_closing_rules(html, shown):
    assert DomForest([html]).texts == shown


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(MARKUP)).map("".join), min_size=1))
def test_arbitrary_markup_parses_to_one_tree_per_page(pages):
    forest = DomForest(pages)
    is_non_root = forest.depths > 0
    assert len(forest.roots) == len(pages)
    assert (forest.pages[forest.parents] == forest.pages).all()
    assert (forest.depths[forest.parents] + is_non_root == forest.depths).all()
    assert not forest.is_text[forest.parents].any()
