"""Parse an HTML page into its layout (the tree of block elements) and its text blocks."""

import json
import re
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass, field
from html.parser import HTMLParser

from joulebook.llm.html_layouts import BOILERPLATE_TAGS, BOILERPLATE_WORDS, read_layout

# Elements that make up body text. Adjacent siblings with the same shape collapse into one layout node.
FLOW_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address ul ol li dl dt dd figure figcaption "
    "table caption thead tbody tfoot tr th td section".split()
)
BLOCK_TAGS = (
    FLOW_TAGS
    | BOILERPLATE_TAGS
    | set("div article main header hgroup center details summary fieldset".split())
)
NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg iframe object button select textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to (open tags it implicitly closes, tags that limit the scope of the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    label: str
    children: list["_Element"] = field(default_factory=list)
    has_text: bool = False
    # Preorder index in the layout: initially relative to the parent, then converted to an absolute index.
    node: int = 0
    # Id shared by elements with identical layout subtrees. None if the element has no visible content.
    shape: int | None = None


class _TreeBuilder(HTMLParser):
    """Builds the tree of block elements, omitting inline markup and inferring missing end tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body", "body", has_text=True)]
        # Text blocks in document order, as (element, text, whether it is all link text).
        self.blocks: list[tuple[_Element, str, bool]] = []
        self._path = self.elements.copy()
        # Stack of open elements, as (tag, whether it hides its content, whether it is in ``_path``).
        self._open: list[tuple[str, bool, bool]] = []
        self._n_open = Counter()
        self._n_hiding = 0
        self._text: list[str] = []
        self._only_links = True

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((self._path[-1], text, self._only_links))
                self._path[-1].has_text = True
            self._text, self._only_links = [], True

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            nearest_tag = next(
                (
                    e.tag
                    for e in reversed(self._path)
                    if e.tag in tags_to_close or e.tag in scope_tags
                ),
                None,
            )
            if nearest_tag in tags_to_close:
                self.handle_endtag(nearest_tag)

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        attributes = dict(attrs)
        label_text = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        words = [word.lower() for word in _WORD_PATTERN.findall(label_text)]
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = (
            tag in NON_CONTENT_TAGS or "hidden" in attributes or "display:none" in style
        )
        on_path = tag in BLOCK_TAGS and not self._n_hiding
        if on_path:
            self.end_block()
            self._end_implied(tag)
            self.elements.append(_Element(tag, " ".join([tag, *words])))
            self._path[-1].children.append(self.elements[-1])
            self._path.append(self.elements[-1])
        elif words and not (self._n_open["pre"] or self._n_open["code"]):
            # Inline elements have no slot to classify later, so filter inline boilerplate here.
            is_hidden |= BOILERPLATE_WORDS.issuperset(words)
        self._open.append((tag, is_hidden, on_path))
        self._n_open[tag] += 1
        self._n_hiding += is_hidden

    def handle_endtag(self, tag):
        while self._n_open.get(tag):
            closed_tag, is_hidden, on_path = self._open[-1]
            if closed_tag in BLOCK_TAGS and not self._n_hiding:
                self.end_block()
            if on_path:
                self._path.pop()
            self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_hiding -= is_hidden
            if closed_tag == tag:
                return

    def handle_data(self, data):
        if not self._n_hiding:
            self._text.append(data)
            self._only_links &= bool(self._n_open.get("a")) or data.isspace()


def _build_layout_nodes(elements: list[_Element]) -> list[tuple[int | None, str]]:
    """Assign each element's ``node`` index and return (parent, label) pairs. An ``article`` is kept even if empty."""
    shape_ids, subtree_sizes = {}, {}
    for element in reversed(elements):
        child_shapes, size = [], 1
        for child in (child for child in element.children if child.shape is not None):
            if not (child.tag in FLOW_TAGS and child_shapes[-1:] == [child.shape]):
                child_shapes.append(child.shape)
                size += subtree_sizes[child.shape]
            child.node = size - subtree_sizes[child.shape]
        if child_shapes or element.has_text or element.tag == "article":
            element.shape = shape_ids.setdefault(
                (element.label, *child_shapes), len(shape_ids)
            )
            subtree_sizes[element.shape] = size
    nodes = {0: (None, elements[0].label)}
    for element in elements:
        for child in (child for child in element.children if child.shape is not None):
            child.node += element.node
            nodes[child.node] = element.node, child.label
    return [nodes[node] for node in range(len(nodes))]


def parse_page(html: str) -> tuple[str, list[tuple[int, str, bool, float]]]:
    """Return a page's layout as JSON and its visible text blocks in document order.

    Each block is (node, text, whether it is all link text, markup evidence that it belongs to the article).
    """
    builder = _TreeBuilder()
    # Older versions of HTMLParser raise on a malformed declaration; keep the text parsed up to that point.
    with suppress(AssertionError):
        builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
        builder.close()
    builder.end_block()
    layout_json = json.dumps(
        _build_layout_nodes(builder.elements), separators=(",", ":")
    )
    get_evidence = read_layout(layout_json).evidence
    return layout_json, [
        (element.node, text, is_link, get_evidence(element.node))
        for element, text, is_link in builder.blocks
    ]
