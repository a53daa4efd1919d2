"""Extract articles from web pages by wrapper induction.

Pages from the same host are assumed to share a template. Each page's tree is aligned with the host's most common
layout, which assigns every text block to a slot. Text that is constant within its slot is template text. The slot with
the most variable text locates the article region, and that region's variable slots are the content. Tags and class
names such as ``sidebar`` provide markup evidence about a slot, which is weighed against the text it contains.
"""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from joulebook.llm.frames import text_or_empty
from joulebook.llm.html_layouts import CONTENT_TAGS, Layout, align, read_layout
from joulebook.llm.html_trees import FLOW_TAGS, parse_page
from joulebook.operators.joins import lookup_join
from joulebook.sources.workspace import store
from joulebook.workers import make_row_udf

# Minimum pages per host needed to override the markup or to classify a plain paragraph as template text.
MIN_PAGES = 4
# Each unit of markup evidence multiplies the weight of a slot's text by this factor.
EVIDENCE_FACTOR = 32.0
_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PARSED_PAGE_SCHEMA = "layout string, blocks array<struct<node: int, text: string, link: boolean, evidence: double>>"
_LAYOUT_KEY = ["host", "layout_hash"]


class Block(NamedTuple):
    node: int
    text: str
    link: bool
    evidence: float
    constant: bool


def parse_pages(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Parse and store each page's ``id``, ``url``, ``host``, ``layout``, text ``blocks`` and ``content`` hash."""
    parse_udf = make_row_udf(pages.sparkSession, parse_page, _PARSED_PAGE_SCHEMA)
    df = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        parse_udf(text_or_empty(html_col)).alias("page"),
    )
    # Duplicate pages may differ in their menus and adverts, so hash only the blocks most likely to be article text.
    df = df.withColumn("likeliest", array_max("page.blocks.evidence"))
    content_hash = xxhash64(
        F.filter("page.blocks", lambda block: block["evidence"] > col("likeliest") - 1)[
            "text"
        ]
    )
    # A page without a host gets a synthetic one derived from its content hash.
    host = coalesce(
        nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")),
        concat(lit("/"), content_hash),
    )
    key_cols = {
        "host": host,
        "content": content_hash,
        "layout_hash": md5("page.layout"),
    }
    return store(
        df.withColumns(key_cols).select("id", "url", *key_cols, "page.*"),
        "parsed-pages",
    )


def _align_host_layouts(parsed_df: DataFrame) -> DataFrame:
    """Compute the ``slots`` of each host's distinct layouts. A layout is aligned once, however many pages use it."""
    layouts_df = parsed_df.groupBy(*_LAYOUT_KEY, "layout").count()
    seeds_df = layouts_df.groupBy("host").agg(
        max_by("layout", struct("count", "layout_hash")).alias("seed")
    )
    slots = make_row_udf(parsed_df.sparkSession, align, "array<long>")("layout", "seed")
    return store(
        lookup_join(layouts_df, seeds_df, ["host"], ["layout_hash"]).select(
            *_LAYOUT_KEY, slots.alias("slots")
        ),
        "layouts",
    )


def _hash_slot_text(block: Column) -> Column:
    """Hash a block's text together with its slot."""
    return xxhash64(get("slots", block["node"]), block["text"])


def induce_wrappers(parsed_df: DataFrame, constant_share: float = 0.8) -> DataFrame:
    """Learn a wrapper from all pages of each host and return one row per host and layout.

    Each row has the ``slots`` of the layout's nodes and the host's ``constants``, ``n_pages`` and ``main`` slot. A text
    is constant if it appears in the same slot on at least ``constant_share`` of the host's pages, and on at least two.
    Pages are deduplicated by content hash. This bounds a host's constants to roughly its average blocks per page.
    """
    layouts_df = _align_host_layouts(parsed_df)
    blocks_df = parsed_df.select(
        *_LAYOUT_KEY, "id", "content", explode("blocks").alias("block")
    )
    slot_texts_df = lookup_join(blocks_df, layouts_df, _LAYOUT_KEY, ["id"]).select(
        "host",
        "content",
        get("slots", "block.node").alias("slot"),
        _hash_slot_text(col("block")).alias("filling"),
        when(col("block.link"), 0)
        .otherwise(octet_length("block.text"))
        .alias("weight"),
        "block.evidence",
    )
    group_cols = ["host", "slot", "filling", "weight"]
    max_evidence = F.max("evidence").alias("evidence")
    slot_texts_df = slot_texts_df.groupBy(*group_cols, "content").agg(max_evidence)
    slot_texts_df = slot_texts_df.groupBy(group_cols).agg(
        max_evidence, count("content").alias("count")
    )
    page_counts_df = parsed_df.groupBy("host").agg(
        count_distinct("content").alias("n_pages")
    )

    is_constant = col("count") >= greatest(lit(2), col("n_pages") * constant_share)
    slot_stats = lookup_join(
        slot_texts_df, page_counts_df, ["host"], ["filling"]
    ).groupBy("host", "n_pages", "slot")
    slot_stats = slot_stats.agg(
        (
            F.sum(when(~is_constant, col("weight")))
            * F.pow(EVIDENCE_FACTOR, F.max("evidence"))
        ).alias("varying"),
        (
            F.sum(when(is_constant, -1).otherwise(1) * col("weight") * col("count")) > 0
        ).alias("mostly_varies"),
        collect_list(when(is_constant, col("filling"))).alias("constants"),
    )
    hosts_df = slot_stats.groupBy("host", "n_pages").agg(
        F.max(
            when(col("varying") > 0, struct("varying", "slot", "mostly_varies"))
        ).alias("main"),
        flatten(collect_list(when(size("constants") > 0, col("constants")))).alias(
            "constants"
        ),
    )
    return lookup_join(layouts_df, hosts_df, ["host"], ["layout_hash"])


def _find_main_node(
    layout: Layout, main: int, n_pages: int, blocks: list[Block]
) -> int | None:
    """Return the page's main content node, or None if it has no article.

    Uses the node in the host's main slot unless the page lacks that slot or its markup overrides it.
    """
    candidates = [block for block in blocks if block.evidence > -1]
    marked_blocks = [
        block for block in candidates if block.node in layout.marked and not block.link
    ]
    has_enough_pages = n_pages >= MIN_PAGES
    if (
        main >= 0
        and layout.evidence(main) > -1
        and (has_enough_pages or main in layout.marked or not marked_blocks)
    ):
        return main
    if main >= 0 and has_enough_pages and not layout.marked:
        return main
    # Apparent boilerplate with a headline, such as a form wrapping the whole page, may still be the article.
    headlines = [block for block in blocks if layout.tags[block.node] == "h1"]

    def rank_block(block: Block) -> tuple:
        return (
            not block.constant,
            not block.link,
            len(block.text) * EVIDENCE_FACTOR**block.evidence,
        )

    best_block = max(
        marked_blocks or candidates or headlines, key=rank_block, default=None
    )
    return best_block and best_block.node


def _find_article_node(layout: Layout, main: int) -> int:
    """Return the ``article`` or ``main`` element enclosing the main node, or else the container of its body text."""
    ancestors = layout.ancestors(main)
    for node in ancestors:
        if layout.tags[node] in CONTENT_TAGS:
            return node
    for node in ancestors[:-1]:
        tag, label = layout.tags[node], layout.labels[node]
        is_text = tag in FLOW_TAGS and not (tag == "td" and layout.children[node])
        n_same_label = sum(
            layout.labels[sibling] == label
            for sibling in layout.children[layout.parents[node]]
        )
        if not is_text and (
            n_same_label == 1 or (label == tag and layout.children[node])
        ):
            return node
    return 0


def _find_boilerplate_nodes(layout: Layout, main: int, blocks: list[Block]) -> set[int]:
    """Return the nodes of subtrees whose boilerplate score is at least their share of variable paragraph text."""
    total_chars, prose_chars = [0] * len(layout.tags), [0] * len(layout.tags)
    for block in blocks:
        is_paragraph = layout.labels[block.node] in ("p", layout.labels[main])
        total_chars[block.node] += len(block.text)
        prose_chars[block.node] += len(block.text) * (
            is_paragraph and not block.constant and not block.link
        )
    total_chars, prose_chars = (
        list(accumulate(counts, initial=0)) for counts in (total_chars, prose_chars)
    )
    # Score the main node's ancestors as zero: their labels do not distinguish one part of the article from another.
    scores = dict.fromkeys(layout.ancestors(main), 0.0)
    boilerplate_nodes = set()
    for node, (parent, end) in enumerate(zip(layout.parents, layout.ends, strict=True)):
        if node not in scores:
            scores[node] = scores[parent] + (node_score := layout.suspicion(node))
            if parent in boilerplate_nodes or (
                node_score
                and scores[node] * (total_chars[end] - total_chars[node])
                >= prose_chars[end] - prose_chars[node]
            ):
                boilerplate_nodes.add(node)
    return boilerplate_nodes


def article_text(
    layout_json: str, main: int, main_varies: bool, n_pages: int, blocks: list[dict]
) -> str:
    """Apply a wrapper to one page and return its article text.

    ``main`` is the page's node in the host's main slot, or -1 if it has none.
    """
    layout, blocks = read_layout(layout_json), [Block(**block) for block in blocks]
    if not blocks or (main := _find_main_node(layout, main, n_pages, blocks)) is None:
        return ""
    article_node = _find_article_node(layout, main)
    boilerplate_nodes = _find_boilerplate_nodes(layout, main, blocks)
    blocks = [block for block in blocks if block.node not in boilerplate_nodes]
    article_blocks = [
        block
        for block in blocks
        if article_node <= block.node < layout.ends[article_node]
        and (article_node or not block.link)
    ]

    def is_prose(block: Block) -> bool:
        return block.node == main or (
            article_node > 0 and layout.labels[block.node] in FLOW_TAGS
        )

    # If most prose is constant, the host's pages are versions of one article rather than instances of a template.
    page_varies = (
        sum(
            len(block.text) * (-1 if block.constant else 1)
            for block in article_blocks
            if is_prose(block)
        )
        > 0
    )

    def is_template(block: Block) -> bool:
        in_variable_content = page_varies or (main_varies and block.node == main)
        return block.constant and (
            not is_prose(block) or (in_variable_content and n_pages >= MIN_PAGES)
        )

    content_blocks = [block for block in article_blocks if not is_template(block)]
    headline_nodes = [
        block.node
        for block in blocks
        if layout.tags[block.node] == "h1" and not block.constant
    ]
    if not any(layout.tags[block.node] == "h1" for block in article_blocks):
        # The article has no headline, so prepend the nearest preceding one and any lead text in between.
        start = max(
            (node for node in headline_nodes if node < article_node),
            default=article_node,
        )
        content_blocks[:0] = [
            b
            for b in blocks
            if b.node == start < article_node
            or (start < b.node < article_node and not (b.constant or b.link))
        ]
    return "\n\n".join(block.text for block in content_blocks)


def extract_articles(
    pages: DataFrame,
    constant_share: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, URL, article ``text`` (blocks separated by a blank line) and ``n_chars``.

    Null or empty HTML yields an empty string. A page that is the only one on its host, or whose URL is null or has no
    host, has no constants and is extracted from its own markup and text alone. Duplicate pages count once, so their
    article is not mistaken for template text. Ties between layouts or slots are broken by hash, not by row order.
    There is no limit on page length or nesting depth.
    """
    parsed_df = parse_pages(pages, id_col, url_col, html_col)
    df = lookup_join(
        parsed_df, induce_wrappers(parsed_df, constant_share), _LAYOUT_KEY, ["id"]
    )
    blocks = transform(
        "blocks",
        lambda block: block.withField(
            "constant", array_contains("constants", _hash_slot_text(block))
        ),
    )
    main_node = coalesce(array_position("slots", col("main.slot")), lit(0)) - 1
    text = make_row_udf(pages.sparkSession, article_text, "string")(
        "layout", main_node, "main.mostly_varies", "n_pages", blocks
    )
    df = df.select(
        col("id").alias(id_col), col("url").alias(url_col), text.alias("text")
    )
    return df.withColumn("n_chars", length("text").cast("long"))
