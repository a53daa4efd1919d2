"""Page layout trees, markup-based boilerplate scoring, and layout alignment by simple tree matching (Yang, 1991).

All tree traversals are iterative, so there is no limit on nesting depth.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import product

import numpy as np
from xxhash import xxh64_intdigest

CONTENT_TAGS = frozenset(["article", "main"])
# Tags that indicate boilerplate on any site, and the role, class or id words that suggest the same.
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsor sponsored".split()
)
# Words that describe an element's position or presentation rather than its content.
LAYOUT_WORDS = frozenset(
    "area bar block bottom box container inner item left list outer right section site slot top widget wrapper".split()
)
# These elements are often named after their topic, so they are penalised only if all non-layout words are boilerplate.
_TOPICAL_TAGS = CONTENT_TAGS | set("h1 h2 h3 h4 h5 h6".split())


class Layout:
    """A tree built from (parent, label) pairs in preorder, so a node's subtree is ``range(node, ends[node])``.

    A label is a tag followed by the words in its class, id and role. ``twins`` maps each node to a canonical node:
    the last one with an identical subtree.
    """

    def __init__(self, nodes: Sequence[Sequence]):
        self.parents, self.labels = map(list, zip(*nodes, strict=True))
        self.tags = [label.partition(" ")[0] for label in self.labels]
        self.children = [[] for _ in nodes]
        self.ends = [0] * len(nodes)
        self.twins = [0] * len(nodes)
        node_by_shape = {}
        for node, parent in enumerate(self.parents[1:], 1):
            self.children[parent].append(node)
        for node, children in reversed(list(enumerate(self.children))):
            self.ends[node] = self.ends[children[-1]] if children else node + 1
            self.twins[node] = node_by_shape.setdefault(
                (self.labels[node], *(self.twins[child] for child in children)), node
            )

    def ancestors(self, node: int) -> list[int]:
        """Return the node followed by its ancestors, nearest first."""
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path

    def numbered(self, nodes: list[int]) -> dict[tuple[str, int], int]:
        """Key each node by its label and the number of earlier nodes in the list with the same label."""
        label_counts, node_by_key = Counter(), {}
        for node in nodes:
            node_by_key[self.labels[node], label_counts[self.labels[node]]] = node
            label_counts[self.labels[node]] += 1
        return node_by_key

    @cached_property
    def marked(self) -> set[int]:
        """The ``article`` and ``main`` nodes and all their descendants."""
        content_nodes = set()
        for node, (tag, parent) in enumerate(zip(self.tags, self.parents, strict=True)):
            if tag in CONTENT_TAGS or parent in content_nodes:
                content_nodes.add(node)
        return content_nodes

    def suspicion(self, node: int) -> float:
        """Return a node's boilerplate score from 0 to 1, based on its own label."""
        tag, *words = self.labels[node].split()
        if tag in BOILERPLATE_TAGS or (tag == "header" and node not in self.marked):
            return 1.0
        ratio = sum(word in BOILERPLATE_WORDS for word in words) / (
            sum(word not in LAYOUT_WORDS for word in words) or 1
        )
        return float(ratio == 1) if tag in _TOPICAL_TAGS else ratio

    @cached_property
    def doubts(self) -> list[float]:
        """The cumulative boilerplate score of each node, summed over the node and its ancestors."""
        cumulative_scores = [0.0]
        for node, parent in enumerate(self.parents[1:], 1):
            cumulative_scores.append(cumulative_scores[parent] + self.suspicion(node))
        return cumulative_scores

    def evidence(self, node: int) -> float:
        """Return the markup evidence for (positive) or against (negative) a node being part of the article."""
        return (node in self.marked) - self.doubts[node]


@lru_cache(maxsize=64)
def read_layout(layout: str) -> Layout:
    """Deserialise the layout JSON produced by ``parse_page``."""
    return Layout(json.loads(layout))


def _compute_alignment_scores(
    rows: Sequence[int], columns: Sequence[int], score_fn: Callable[[int, int], int]
) -> np.ndarray:
    """Return the best order-preserving alignment score of ``rows`` against each prefix of ``columns``."""
    scores = np.zeros(len(columns) + 1, int)
    get_row_scores = lru_cache(maxsize=16)(
        lambda row: np.array([score_fn(row, column) for column in columns], int)
    )
    for row in rows:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + get_row_scores(row))
        )
    return scores


def _align_sequences(
    rows: Sequence[int], columns: Sequence[int], score_fn: Callable[[int, int], int]
) -> list[tuple[int, int]]:
    """Return the index pairs of the optimal alignment, computed in linear space (Hirschberg, 1975)."""
    if len(rows) <= 1 or not columns:
        scores = _compute_alignment_scores(rows, columns, score_fn)
        return [(0, int(scores.argmax()) - 1)] if scores[-1] else []
    mid = len(rows) // 2
    forward = _compute_alignment_scores(rows[:mid], columns, score_fn)
    backward = _compute_alignment_scores(rows[mid:][::-1], columns[::-1], score_fn)
    split = int((forward + backward[::-1]).argmax())
    right_pairs = _align_sequences(rows[mid:], columns[split:], score_fn)
    return _align_sequences(rows[:mid], columns[:split], score_fn) + [
        (row + mid, column + split) for row, column in right_pairs
    ]


def match_trees(page: Layout, seed: Layout) -> dict[int, int]:
    """Match as many page nodes to seed nodes as possible, preserving parent-child relationships and sibling order.

    Matched nodes have the same tag. A match scores double if classes and ids also agree, and these may differ only
    when both nodes have children. Identical subtrees are scored once.
    """

    def get_canonical_children(a: int, b: int) -> tuple[list[int], list[int]]:
        return [page.twins[child] for child in page.children[a]], [
            seed.twins[child] for child in seed.children[b]
        ]

    def score_node_pair(a: int, b: int) -> int:
        if page.labels[a] == seed.labels[b]:
            return 2
        return int(
            page.tags[a] == seed.tags[b] and bool(page.children[a] and seed.children[b])
        )

    scores, stack = {}, [(0, 0)]
    while stack:
        for pair in product(*map(set, get_canonical_children(*stack.pop()))):
            if pair not in scores and (node_score := score_node_pair(*pair)):
                scores[pair] = node_score
                stack.append(pair)

    def get_score(a: int, b: int) -> int:
        return scores.get((a, b), 0)

    for pair in sorted(scores, reverse=True):
        scores[pair] += int(
            _compute_alignment_scores(*get_canonical_children(*pair), get_score)[-1]
        )
    matches = [(0, 0)]
    for a, b in matches:
        matches += [
            (page.children[a][i], seed.children[b][j])
            for i, j in _align_sequences(*get_canonical_children(a, b), get_score)
        ]
    return dict(matches)


def _assign_slots(
    layout: Layout, known_slots: dict[int, int], namespace: str
) -> list[int]:
    slots = {0: 0} | known_slots
    for parent, children in enumerate(layout.children):
        for key, node in layout.numbered(
            [child for child in children if child not in known_slots]
        ).items():
            slots[node] = (
                xxh64_intdigest(f"{namespace} {slots[parent]} {key}".encode()) >> 1
            )
    return [slots[node] for node in range(len(slots))]


def align(layout: str, seed: str) -> list[int]:
    """Return the slot of each node in a layout: an id shared by corresponding nodes across a host's pages.

    A node missing from the ``seed`` layout derives its slot from its parent's slot and its own label, so optional
    sections also align.
    """
    page_tree = read_layout(layout)
    seed_tree = read_layout(seed)
    seed_slots = _assign_slots(seed_tree, {}, "seed")
    return _assign_slots(
        page_tree,
        {
            node: seed_slots[seed_node]
            for node, seed_node in match_trees(page_tree, seed_tree).items()
        },
        "optional",
    )
