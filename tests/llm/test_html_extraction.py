"""Test article extraction from HTML. All sites, pages and reader comments are synthetic."""

import html
import json
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from joulebook.llm import queries
from joulebook.llm.html_extraction import Block, article_text, extract_articles
from joulebook.llm.html_layouts import Layout, align, match_trees
from joulebook.llm.html_trees import parse_page
from joulebook.sources.tables import create_small_df
from tests.llm.corpora import prose, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string").coalesce(
            2
        )
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a&amp;b &lt;i&gt;\n &#233;&nbsp; <b>bo</b>ld<br>x<p><b>open<p>end",
            ["a&b <i> é bold x", "open", "end"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><!-- <p>no --><style>p{}</style>text",
            ["text"],
        ),
        (
            "<main><div>one<ul><li>two<li>three</ul>four</div></p></div>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            "<header>h</header><div class='cookieBar'>c</div><p hidden>x</p><p>a<span class=ad>b</span>",
            ["a"],
        ),
        (
            "<form><main><header><h1>title</h1></header><p>body</p></main></form><form>search</form>",
            ["title", "body"],
        ),
        (
            "<article class='post tag-social'><h2 id=related-work>a</h2><p><i class=share-price>b",
            ["a", "b"],
        ),
        ("<div>" * 5000 + "deep" + "<i>" * 5000, ["deep"]),
        ("<div>" * 5000 + "<nav>menu</nav><p>deep</p><form>search</form>", ["deep"]),
        (
            "<form><h1>title</h1><p>body</p><footer>imprint</footer></form>",
            ["title", "body"],
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article><h1></h1></article><footer>imprint</footer>",
            [],
        ),
        ("<p>a &#" + "9" * 5000 + "; b <![bad]>", ["a � b"]),
    ],
    ids="inline unshown unclosed furniture wrapped topical deep buried form none malformed".split(),
)
def test_extracts_article_from_single_page(page, texts):
    layout, blocks = parse_page(page)
    actual = article_text(
        layout,
        -1,
        True,
        1,
        [Block(*block, constant=False)._asdict() for block in blocks],
    )
    assert actual == "\n\n".join(texts)


def test_parse_page_keeps_all_visible_blocks_including_boilerplate():
    _, blocks = parse_page(
        "<div>one<ul><li>two<li>three</ul>four</div></p></div>five<nav>six"
    )
    assert [block[1] for block in blocks] == [
        "one",
        "two",
        "three",
        "four",
        "five",
        "six",
    ]


def flatten_tree(
    tree: list, parent: int | None = None, nodes: list | None = None
) -> list:
    """Flatten a nested [label, *children] tree into a preorder list of (parent index, label) nodes."""
    nodes = [] if nodes is None else nodes
    node_idx = len(nodes)
    nodes.append((parent, tree[0]))
    for child in tree[1:]:
        flatten_tree(child, node_idx, nodes)
    return nodes


def test_tree_matching_score_equals_brute_force_optimum():
    rng = random.Random(1)

    def make_tree(depth: int) -> list:
        return [
            rng.choice(["div", "div wide", "p"]),
            *(make_tree(depth - 1) for _ in range(rng.randint(0, depth))),
        ]

    def get_best_score(a: list, b: list) -> int:
        if a[0] != b[0] and not (a[0][:3] == b[0][:3] and a[1:] and b[1:]):
            return 0
        pairings = (
            (x, y)
            for n in range(len(a))
            for x in combinations(a[1:], n)
            for y in combinations(b[1:], n)
        )
        return (
            1
            + (a[0] == b[0])
            + max(sum(map(get_best_score, *pairing)) for pairing in pairings)
        )

    for _ in range(150):
        trees = [
            ["body", *(make_tree(2) for _ in range(rng.randint(0, 5)))]
            for _ in range(2)
        ]
        page, seed = (Layout(flatten_tree(tree)) for tree in trees)
        pairs = match_trees(page, seed)
        assert sum(
            1 + (page.labels[a] == seed.labels[b]) for a, b in pairs.items()
        ) == get_best_score(*trees)
        assert all(
            pairs[page.parents[a]] == seed.parents[b] for a, b in pairs.items() if a
        )
        assert [b for _, b in sorted(pairs.items())] == sorted(set(pairs.values()))


def test_long_child_lists_are_matched_in_order():
    page, seed = (
        Layout(flatten_tree(["body", *[[a]] * 700, *[[b]] * 800]))
        for a, b in (("p", "div"), ("div", "p"))
    )
    matched_nodes = [b for _, b in sorted(match_trees(page, seed).items())]
    assert len(matched_nodes) == 701
    assert matched_nodes == sorted(matched_nodes)


def test_alignment_matches_subtrees_after_inserted_sibling():
    seed = json.dumps(
        flatten_tree(["body", ["div", ["ul", ["li"]]], ["div", ["h1"], ["p"]]])
    )
    page = json.dumps(
        flatten_tree(
            [
                "body",
                ["div"],
                ["div", ["ul", ["li"]]],
                ["div wide", ["h1"], ["figure"], ["p"]],
            ]
        )
    )
    slots = align(page, seed)
    seed_slots = align(seed, seed)
    assert [slot for slot in slots if slot in seed_slots] == seed_slots
    assert [idx for idx, slot in enumerate(slots) if slot not in seed_slots] == [1, 7]


def test_query_extracts_article_from_every_page(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_articles(spark, data_dir).collect()) == sorted(expected)


def test_learns_templates_without_semantic_markup(spread_spark):
    rng, cases = random.Random(0), []

    def add_case(url: str | None, template: str, *blocks: str) -> None:
        paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
        page = template.format(
            title=blocks[0], paragraphs=paragraphs, teaser=prose(rng, 20)
        )
        cases.append((len(cases), url, page, "\n\n".join(blocks)))

    div_template = (
        "<div><h1>Daily Gazette</h1></div><div>{teaser}</div>"
        "<div><h1>{title}</h1><div>Print this</div>{paragraphs}<p>All rights reserved.</p></div>"
        "<div><h3>Readers say</h3><p>{teaser}</p></div><div>"
        + prose(rng, 900)
        + "</div>"
    )
    table_template = (
        "<table><tr><td>Home<td><h1>{title}</h1>{paragraphs}<td>{teaser}</table>"
    )
    semantic_template = "<nav>Home</nav><article><h1>{title}</h1>{paragraphs}</article>"
    misleading_templates = {
        "wrapper": "<div class='content has-sidebar'><article><h2>{title}</h2>{paragraphs}</article></div>",
        "bare": "<div class='content has-sidebar'><h1>{title}</h1>{paragraphs}<div class=sidebar>{teaser}</div></div>",
        "paper": "<article><h1>{title}</h1><p>%s</p><section id=related-work><p>%s</p></section></article>",
        "lead": "<main><h1>{title}</h1><div class=lead>%s</div><div class=body>%s</div></main>",
        "post": "<h1>{title}</h1><div class=lead>%s</div><div class=ad-slot>{teaser}</div><div class=body>%s</div>",
        "talk": "<article><h1>{title}</h1>{paragraphs}<div id=comments-area>"
        + "<p>{teaser}</p>" * 40,
    }
    shared_paragraphs = [prose(rng, 50) for _ in range(3)]
    for n in range(8):
        banner = "<div>Breaking news</div>" * (n % 3 == 0)
        add_case(
            f"https://boxes.example/{n}",
            banner + div_template,
            f"Title {n}",
            *(prose(rng, 60) for _ in range(n % 3 + 1)),
        )
        add_case(
            f"https://cells.example/{n}", table_template, f"Title {n}", prose(rng, 80)
        )
        for host, template in misleading_templates.items():
            parts = (prose(rng, 30), prose(rng, 60))[:: -1 if host == "paper" else 1]
            add_case(
                f"https://{host}.example/{n}",
                template % parts if "%s" in template else template,
                f"Title {n}",
                *parts,
            )
        add_case(
            f"https://copies.example/{n}", semantic_template, "Same", *shared_paragraphs
        )
        add_case(
            f"https://versions.example/{n}",
            semantic_template,
            "Same",
            *shared_paragraphs,
            f"Update {n}",
        )
    add_case("HTTP://user@Boxes.example:80/short", div_template, "Brief", "Two words")
    add_case(
        "https://alone.example",
        "<div>{teaser}</div>" + semantic_template,
        "Short",
        "text",
    )
    add_case(None, semantic_template, "No address", "text")
    add_case(
        "https://long.example",
        semantic_template,
        "Long",
        *(f"Paragraph {n}" for n in range(20_000)),
    )
    cases += [
        (None, "https://boxes.example/x", None, ""),
        (None, "no url", "", ""),
        cases[0],
    ]

    actual = extract_articles(
        pages(spread_spark, [case[:3] for case in cases])
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*case[:2], case[3], len(case[3])) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(pages(spark, [])).collect() == []
