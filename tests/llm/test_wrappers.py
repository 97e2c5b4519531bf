"""Test main-text extraction on synthetic sites with known article text."""

from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    PAGE_SCHEMA,
    to_multiset,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame
from tillhouse.llm.tree_matching import matching_size
from tillhouse.llm.wrappers import extract_main_text, induce_wrappers, main_text

SHAPES = st.recursive(
    st.tuples(st.sampled_from("ab"), st.just(())),
    lambda subtrees: st.tuples(
        st.sampled_from("ab"), st.lists(subtrees, max_size=3).map(tuple)
    ),
    max_leaves=7,
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


def article(seed: int) -> list[str]:
    recurring_quote = ["A saying that a third of the articles quote."] * (seed % 3 == 0)
    return [
        generate_text(seed, 5),
        *(generate_text(f"{seed} {n}", 40) for n in range(2 + seed % 4)),
        *recurring_quote,
    ]


def unmarked_page(seed: int) -> str:
    """Build an HTML page with no semantic markup identifying the article."""
    title, *paragraphs = article(seed)
    optional_banner = f"<div class=zz>{generate_text(f'flash {seed}', 6)}</div>" * (
        seed % 4 == 1
    )
    return f"""<html><body>{optional_banner}<div class=qa>{generate_text("motto", 300)}</div>
        <div class=qb><div class=qc><h2>{title}</h2>{"".join(f"<p>{text}" for text in paragraphs)}
            <p>Thank you for reading our paper.</p></div>
        <div class=qd>{generate_text(f"offer {seed}", 12)}</div></div>
        <div class=qe>Printed at {seed} o'clock</div></body></html>"""


def marked_page(seed: int) -> str:
    title, *paragraphs = article(seed)
    return f"""<!DOCTYPE html><title>{title}</title><form><div class="page has-sidebar"><header>Site</header>
        <nav><ul><li><a href=/>{generate_text(f"menu {seed}", 2)}</a></ul></nav><div id=cookieNotice>We use cookies</div>
        <main><article><header><h1>{title}</h1></header><div class=ad>{generate_text(f"ad {seed}", 9)}</div>
        {"".join(f"<p>{text}</p>" for text in paragraphs)}<footer>Tags</footer></article>
        <section id=comments><article><p>{generate_text(f"reader {seed}", 400)}</p></article></section></main>
        <aside>{generate_text(f"aside {seed}", 30)}</aside><footer>&copy; {seed}</footer></div></form>"""


def test_wrappers_are_induced_per_host_and_generalize_to_unseen_pages(
    spark, many_partitions
):
    def make_pages(page_ids):
        hosts = [("small", marked_page), *[("Big", unmarked_page)] * 4]
        return [
            (n, f"https://{hosts[n % 5][0]}.example/{n}", hosts[n % 5][1](n))
            for n in page_ids
        ]

    assert main_text(unmarked_page(1)) != "\n".join(article(1))
    wrappers = induce_wrappers(frame(spark, PAGE_SCHEMA, make_pages(range(150))))
    extracted_df = extract_main_text(
        frame(spark, PAGE_SCHEMA, make_pages(range(200))), wrappers
    )
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        (n, "\n".join(article(n))) for n in range(200)
    )


def test_extract_main_text_handles_edge_cases(spark):
    long_article = [generate_text(n, 3) for n in range(20_000)]
    cases = [
        *(
            (n, "http://copies.example/", marked_page(1), "\n".join(article(1)))
            for n in (1, 1, 2, 3, None)
        ),
        *(
            (
                n,
                "http://one.example/",
                f"<p>{generate_text(1, 50)}</p><footer>{n}</footer>",
                generate_text(1, 50),
            )
            for n in range(4)
        ),
        (
            4,
            "http://copies.example/",
            "<div class=other><p>Another layout</p></div>",
            "Another layout",
        ),
        (5, None, marked_page(5), "\n".join(article(5))),
        (6, "http://a.example/", None, ""),
        (7, "no host", "", ""),
        (8, "http://a.example/", "<nav>Only a menu</nav>", ""),
        (
            9,
            "http://long.example/",
            "".join(f"<p>{text}" for text in long_article),
            "\n".join(long_article),
        ),
        (10, "http://deep.example/", "<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(frame(spark, PAGE_SCHEMA, cases))
    )
    assert to_multiset(extracted_df) == to_multiset(
        (n, url, text) for n, url, _, text in cases
    )
    assert extract_main_text(frame(spark, PAGE_SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;amp; &lt;i&gt; &#233;<b>c</B>d </p>",
            "a b &amp; <i> écd",
        ),
        ("<p><b>one<br><p>two<ul><li>three<li>four</ul>", "one\ntwo\nthree\nfour"),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes',
            "yes",
        ),
        (
            "<p>1 < 2 <span class=ad>no <span>no</span> no</span>and <a href=x>3</a><button>no</button>",
            "1 < 2 and 3",
        ),
        (
            "<p>shown</p><p hidden>no</p><p style='display: none'>no</p><p>cut off<a href='",
            "shown\ncut off",
        ),
        ("plain text &#" + "9" * 5000 + ";", "plain text \ufffd"),
    ],
    ids=[
        "spaces and references",
        "implied ends",
        "raw text",
        "inline",
        "hidden",
        "no markup",
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert main_text(html) == text


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.sampled_from(
            "< > / = ' \" ! -- & # p div li td a nav article script <p> </div> x".split()
            + [" "]
        )
    )
)
def test_whitespace_is_normalized_for_arbitrary_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


@DETERMINISTIC_SETTINGS
@given(SHAPES, SHAPES)
def test_tree_matching_finds_maximum_order_preserving_matching(left_tree, right_tree):
    def compute_max_matching(left, right) -> int:
        sizes = range(min(len(left[1]), len(right[1])) + 1)
        pairings = (
            (a, b)
            for size in sizes
            for a in combinations(left[1], size)
            for b in combinations(right[1], size)
        )
        return (
            1 + max(sum(map(compute_max_matching, a, b)) for a, b in pairings)
            if left[0] == right[0]
            else 0
        )

    assert matching_size(left_tree, right_tree) == compute_max_matching(
        left_tree, right_tree
    )
