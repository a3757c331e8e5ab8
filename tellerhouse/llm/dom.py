"""Parse possibly malformed HTML into trees of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

TEXT, PAGE = "#text", "#page"
NODE_KINDS = {
    tag: kind_id
    for kind_id, tag in enumerate(
        f"""{TEXT} {PAGE} address article aside blockquote caption center dd details dialog div dl
        dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main
        menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
    )
}

# Bit flags derived from attributes. Region names also occur inside articles, e.g. entry-header.
CONTENT_HINT = 1
REGION_HINT = 2
CLUTTER_HINT = 4
_HIDDEN = 8
_HINT_WORDS = {
    CONTENT_HINT: "article body content entry headline main post prose story text",
    REGION_HINT: """aside bottom foot footer head header masthead menu nav rail side sidebar top
        topbar widget widgets""",
    CLUTTER_HINT: """ad ads adsbygoogle advert advertisement advertising adverts alert banner
        breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo
        cookie cookies copyright dialog discussion disqus gdpr login modal navbar navigation
        newsletter notice overlay pager pagination popup promo recommended related replies reply
        respond responses search share sharing signup skip social sponsor sponsored subscribe
        tags toolbar""",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_IGNORED_TAGS = set(
    "area base body col embed head html img link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_NON_TEXT_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
# Open elements that a block's start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_LEAF_BLOCK_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as has-sidebar or modal-open describe page state, not the element's role.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:(?:has|no|with|without)[-_]+[\w-]+|[a-z]+[-_](?:closed|disabled|enabled|open)\b)"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches overlong decimal character references, which must be shortened before integer conversion.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A DOM node, indexed in document order. The root of each page has parent -1."""

    parent: int
    depth: int
    kind: int
    hints: int
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    hints: int
    linked: bool
    silent: bool


class DomForest:
    """DOM trees for a batch of pages: all ``nodes``, leaf ``texts`` by node index, and the indices
    of nodes with form ``controls``. Text in scripts, styles and hidden elements is excluded.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.nodes: list[Node] = []
        self.texts: dict[int, str] = {}
        self.controls: list[int] = []
        self._known_hints = {"": 0}
        for html in pages:
            self._read(html or "")

    def _read(self, html: str) -> None:
        self._stack = [_OpenElement(PAGE, len(self.nodes), 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks = [0]
        self._run: list[tuple[str, _OpenElement]] = []
        self.nodes.append(Node(-1, 0, NODE_KINDS[PAGE], 0))
        position = 0
        while True:
            markup = _MARKUP_PATTERN.search(html, position)
            self._add_text(html[position : markup.start() if markup else None])
            if not markup:
                return self._end_run()
            position = markup.end()
            closing, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if closing:
                self._end(tag)
            elif tag and tag not in _IGNORED_TAGS:
                if tag in _FORM_CONTROL_TAGS:
                    self.controls.append(self._stack[-1].block)
                if tag not in _RAW_TEXT_END_PATTERNS:
                    self._start(tag, attributes)
                elif not attributes.endswith("/"):
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].silent:
            decoded = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._run.append((decoded, self._stack[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "input"):
            return self._add_text(" ")
        if tag == "hr":
            return self._end_run()
        if attributes not in self._known_hints:
            self._known_hints[attributes] = _extract_hints(attributes)
        hints = self._known_hints[attributes]
        if tag in NODE_KINDS:
            self._start_block(tag, hints)
        elif tag == "a" or not attributes.endswith("/"):
            parent = self._stack[-1]
            suppress_text = parent.silent or tag in _NON_TEXT_TAGS or hints >= _HIDDEN
            in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
            self._push(
                _OpenElement(
                    tag, parent.block, parent.hints | hints, in_link, suppress_text
                )
            )

    def _start_block(self, tag: str, hints: int) -> None:
        self._end_run()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            open_tag := self._stack[self._blocks[-1]].tag
        ) in _LEAF_BLOCK_TAGS or open_tag in tags_to_close:
            self._pop_to(self._blocks[-1])
        parent = self._stack[-1]
        self._push(
            _OpenElement(
                tag,
                len(self.nodes),
                0,
                parent.linked,
                parent.silent or hints >= _HIDDEN,
            )
        )
        self.nodes.append(
            Node(parent.block, len(self._blocks), NODE_KINDS[tag], hints % _HIDDEN)
        )
        self._blocks.append(len(self._stack) - 1)

    def _end(self, tag: str) -> None:
        """Close the innermost matching element. A misplaced formatting tag does not close blocks."""
        stack_indices = self._places.get(tag)
        if stack_indices and (
            tag in NODE_KINDS
            or tag in _NON_TEXT_TAGS
            or stack_indices[-1] > self._blocks[-1]
        ):
            self._pop_to(stack_indices[-1])

    def _push(self, element: _OpenElement) -> None:
        self._places[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _pop_to(self, stack_index: int) -> None:
        while self._blocks[-1] >= stack_index:
            self._end_run()
            self._blocks.pop()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end_run(self) -> None:
        if not self._run:
            return
        fragments, self._run = self._run, []
        text = " ".join("".join([fragment for fragment, _ in fragments]).split())
        if text:
            hints, link_chars = _HIDDEN - 1, 0
            for fragment, element in fragments:
                if not fragment.isspace():
                    hints &= element.hints
                    link_chars += len(fragment.strip()) * element.linked
            self.texts[len(self.nodes)] = text
            parent = self._stack[-1].block
            depth = len(self._blocks)
            self.nodes.append(
                Node(
                    parent,
                    depth,
                    NODE_KINDS[TEXT],
                    hints,
                    len(text),
                    min(link_chars, len(text)),
                )
            )


def _extract_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_PART_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", value)):
                hints |= _HINT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            hints |= _HIDDEN
    return hints
