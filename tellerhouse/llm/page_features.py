"""Language-independent categorical features for DOM nodes."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np

from tellerhouse.llm.dom import CLUTTER_HINT, NODE_KINDS, TEXT, DomForest, Node
from tellerhouse.llm.tree_model import Trees

# Each node has one active feature per group, out of at most _VALUES_PER_GROUP values.
N_FEATURE_GROUPS = 12
_VALUES_PER_GROUP = 128
N_FEATURES = N_FEATURE_GROUPS * _VALUES_PER_GROUP

_SENTENCE_ENDS = tuple(".!?。！？")
_PROSE_CHARS = 80


class PageBatch:
    """Columnar DOM nodes for a batch of pages, with text statistics and structural landmarks."""

    def __init__(self, html: Iterable[str | None]):
        forest = DomForest(html)
        self.texts = forest.texts
        self._controls = forest.controls
        flat_nodes = np.fromiter(chain.from_iterable(forest.nodes), np.int64)
        self._nodes = nodes = Node(*flat_nodes.reshape(-1, len(Node._fields)).T)
        self.depths = nodes.depth
        self.trees = Trees(nodes.parent, nodes.depth)
        self.roots = np.flatnonzero(nodes.parent < 0)
        self.page = np.cumsum(nodes.parent < 0) - 1
        self._numbers = np.arange(len(self.page))

        self._in_main = self._below(self._is("article", "main"))
        self._marginal = self._is("aside", "dialog", "footer", "menu", "nav")
        self._marginal |= self._is("header") & ~self._in_main
        has_boilerplate_hint = (nodes.hints & CLUTTER_HINT > 0) | self._is("form")
        # Ignore boilerplate hints on elements that wrap the main content.
        wraps_content = self._above(
            self._is("main") | (self._is("h1") & ~self._below(self._marginal))
        )
        self._clutter = self._marginal | (has_boilerplate_hint & ~wraps_content)
        self._clean = ~self._below(self._clutter)

    def joined(self, mask: np.ndarray) -> list[str]:
        """Join the selected text nodes of each page, separating blocks with a blank line."""
        blocks: list[list[str]] = [[] for _ in self.roots]
        leaves = np.flatnonzero(mask & self._is(TEXT))
        for leaf, page in zip(leaves.tolist(), self.page[leaves].tolist()):
            blocks[page].append(self.texts[leaf])
        return ["\n\n".join(page) for page in blocks]

    def marked_up(self) -> np.ndarray:
        """Flag the nodes in ``<article>`` on pages that have exactly one, ignoring boilerplate."""
        articles = self._is("article") & self._clean
        return self._below(articles & (self._per_page(articles) == 1)) & self._clean

    def features(self) -> np.ndarray:
        nodes = self._nodes
        subtree_sums = self.trees.subtree_sums
        is_text = self._is(TEXT)
        chars = subtree_sums(nodes.chars)
        non_link_chars = subtree_sums(nodes.chars - nodes.link_chars)
        link_density_bin = np.digitize(
            1 - non_link_chars / chars.clip(1), [0.01, 0.25, 0.5, 0.85]
        )
        length_bin = np.digitize(chars, [1, 15, 40, _PROSE_CHARS, 200, 600])
        tag_group = np.select(
            [
                is_text,
                self._is("p", "pre", "blockquote"),
                self._is(*"h1 h2 h3 h4 h5 h6".split()),
            ],
            [0, 1, 2],
            3 + self._is("div", "section"),
        )

        is_title = self._first(self._is("h1") & self._clean & (link_density_bin < 4))
        prose_chars = np.where(
            is_text & self._clean & (link_density_bin < 3), non_link_chars, 0
        )
        after_title = self._numbers > self._per_page(is_title * self._numbers)
        is_lead = self._first(
            (prose_chars >= _PROSE_CHARS) & after_title & ~self._below(is_title)
        )
        # Attribute each paragraph's text to the container it shares with its siblings.
        is_only_text = (subtree_sums(is_text)[nodes.parent] == 1) & (nodes.depth > 1)
        containers = np.where(
            is_only_text, nodes.parent[nodes.parent], nodes.parent
        ).clip(0)
        container_chars = np.bincount(containers, prose_chars, len(prose_chars))
        has_most_prose = (
            container_chars
            == np.maximum.reduceat(container_chars, self.roots)[self.page]
        ) & (container_chars > 0)
        is_article = self._first(
            self._is("article")
            & self._clean
            & (self._above(is_title) | (length_bin > 4))
        )

        flags = np.zeros((3, len(is_text)), bool)
        flags[0, self._controls] = True
        flags[1, list(self.texts)] = ["©" in text for text in self.texts.values()]
        flags[2, list(self.texts)] = [
            text.endswith(_SENTENCE_ENDS) for text in self.texts.values()
        ]
        has_control, has_copyright, has_sentence = map(self._above, flags)
        has_title_or_lead = self._above(is_title | is_lead)
        text_share_bin = np.digitize(
            non_link_chars / non_link_chars[self.roots][self.page].clip(1),
            [0.05, 0.2, 0.5, 0.8],
        )
        feature_groups = [
            nodes.kind * 2 + self._in_data_table(),
            (nodes.hints * 2 + has_title_or_lead) * 2 + is_text,
            self._clutter * 1,
            link_density_bin * 5 + tag_group,
            length_bin * 5 + tag_group,
            text_share_bin * 5 + tag_group,
            ((has_control * 2 + has_copyright) * 2 + has_title_or_lead) * 5 + tag_group,
            has_sentence * 5 + tag_group,
            self._relation(is_title) * 5 + tag_group,
            self._relation(np.isin(self._numbers, containers[is_lead])) * 5 + tag_group,
            self._relation(self._first(has_most_prose)) * 5 + tag_group,
            self._relation(is_article) * 5 + tag_group,
        ]
        return (
            np.column_stack(feature_groups)
            + np.arange(N_FEATURE_GROUPS) * _VALUES_PER_GROUP
        ).astype(np.int16)

    def _in_data_table(self) -> np.ndarray:
        """Flag nodes in data tables, which unlike layout tables have header cells or a caption."""
        tables = self._is("table")
        innermost = tables & (self.trees.subtree_sums(tables) == 1)
        return self._below(innermost & self._above(self._is("caption", "th")))

    def _relation(self, is_landmark: np.ndarray) -> np.ndarray:
        """Encode each node's position relative to its page's landmark node (at most one per page)."""
        contains_landmark = self._above(is_landmark)
        parents = self._nodes.parent
        after_landmark = self._numbers > self._per_page(is_landmark * self._numbers)
        depth_diff = (self._per_page(is_landmark * self.depths) - self.depths).clip(
            0, 2
        )
        conditions = [
            self._per_page(is_landmark) == 0,
            is_landmark,
            contains_landmark,
            is_landmark[parents],
            self._below(is_landmark),
            ~contains_landmark[parents],
        ]
        return np.select(
            conditions,
            list(range(len(conditions))),
            len(conditions) + 2 * depth_diff + after_landmark,
        )

    def _is(self, *tags: str) -> np.ndarray:
        return np.isin(self._nodes.kind, [NODE_KINDS[tag] for tag in tags])

    def _above(self, mask: np.ndarray) -> np.ndarray:
        return self.trees.subtree_sums(mask) > 0

    def _below(self, mask: np.ndarray) -> np.ndarray:
        return self.trees.path_sums(mask) > 0

    def _per_page(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(np.int64), self.roots)[self.page]

    def _first(self, mask: np.ndarray) -> np.ndarray:
        running_count = np.cumsum(mask)
        return mask & (
            running_count - (running_count - mask)[self.roots][self.page] == 1
        )
