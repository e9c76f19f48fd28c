"""Parse a web page into blocks of visible text, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by how they affect text. All other elements are treated as inline.
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object audio video "
    "select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
}
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches modifiers such as has-sidebar, which describe an element's context rather than its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

# A block with more than this fraction of its text in links gets an "a" appended to its path.
_LINK_DENSITY_THRESHOLD = 0.7


@dataclass(eq=False)
class TagPath:
    """A path shared by all elements with the same chain of tags and class/id/role ``names``."""

    tag: str
    names: frozenset[str]
    parent: "TagPath | None" = field(repr=False)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_length: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths, parents first, and its non-empty blocks in document order."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return [parser.root, *parser.paths.values()], parser.blocks


class _OpenElement(NamedTuple):
    """An element on the parser stack. Tags inside an ``embedded`` element do not start blocks."""

    tag: str
    path: TagPath
    embedded: bool = False
    hidden: bool = False
    in_link: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = TagPath("body", frozenset(), None)
        self.paths: dict[tuple, TagPath] = {}
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._path_of_parts = self.root
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if starts_block := tag in _BLOCK_TAGS and not self._open[-1].embedded:
            self.end_block()
            while (open_tag := self._open[-1].path.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        _, path, embedded, hidden, in_link = self._open[-1]
        embedded = embedded or tag in _INVISIBLE_TAGS
        hidden = hidden or embedded or _is_hidden(attributes)
        if starts_block:
            path = self._child(path, tag, _tokenize_attributes(attributes))
        self._open.append(
            _OpenElement(tag, path, embedded, hidden, in_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS and not closed.embedded:
                self.end_block()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (innermost := self._open[-1]).hidden:
            self._parts.append(data)
            self._path_of_parts = innermost.path
            self._link_length += len(data.strip()) if innermost.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._path_of_parts
            link_length = min(self._link_length, len(text))
            if link_length > _LINK_DENSITY_THRESHOLD * len(text):
                path = self._child(path, "a", frozenset())
            self.blocks.append(Block(path, text, link_length))
        self._parts, self._link_length = [], 0

    def _child(self, parent: TagPath, tag: str, names: frozenset[str]) -> TagPath:
        key = (tag, names, parent)
        return self.paths.get(key) or self.paths.setdefault(key, TagPath(*key))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _tokenize_attributes(attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize class, id and role values. Digits are dropped so numbered siblings share a path."""
    attr_text = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return frozenset(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", attr_text))
    )
