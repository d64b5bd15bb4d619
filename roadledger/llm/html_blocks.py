"""Parse a web page into leaf blocks: the runs of text between block-level tags, with their tag paths."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

# Elements that end a text block. All others, including unknown elements, are treated as inline.
BLOCK_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol option p pre section select summary "
    "table td th tr ul"
).split()
BREAK_TAGS = {"body", "br", "head", "hr", "html"}
# Elements with optional end tags, and the start tags that close them. Any block-level start tag closes a paragraph.
IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "p": set(BLOCK_TAGS) - {"button", "label", "select"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Page regions, and the tag, class, id and role names that commonly mark them. Earlier regions take precedence.
REGIONS = {
    "hidden": "hidden",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar topbar",
    "sidebar": "aside complementary popular rail recommended related share side sidebar social tags trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "button form login newsletter search select signup subscribe",
    "header": "banner header logo masthead",
    "content": "article content entry main post story",
}
OTHER_NAME_SLOTS = 16
# Path bitmask layout: enclosing regions, the innermost region, tags, and hash buckets for all other names.
TAG_BITS = {tag: 2 * len(REGIONS) + i for i, tag in enumerate(BLOCK_TAGS)}
PATH_BITS = 2 * len(REGIONS) + len(BLOCK_TAGS) + OTHER_NAME_SLOTS
REGION_BITS = {region: 1 << i for i, region in enumerate(REGIONS)}

_REGION_BIT_BY_NAME = {
    name: REGION_BITS[region]
    for region, names in REGIONS.items()
    for name in names.split()
}
_INNERMOST_REGION_MASK = sum(REGION_BITS.values()) << len(REGIONS)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1\b[^>]*>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_ATTRIBUTE = re.compile(r"display\s*:\s*none|\shidden(?:[\s=]|$)", re.IGNORECASE)
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block-level element. `chars` is the text length of its own blocks and those of its children."""

    tag: str
    path: int
    chars: int = 0


class Block(NamedTuple):
    """A leaf text block.

    `closed` and `opened` count the tags since the previous block. `parent` is the parent of the block's element.
    """

    text: str
    path: int
    linked_share: float
    closed: int
    opened: int
    parent: Element


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating decimal ones to eight digits.

    Eight digits already exceed the Unicode range, and thousands of digits would fail to parse.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))


def _own_bits(tag: str, attributes: str) -> int:
    attribute_values = _MODIFIER.sub("", " ".join(_NAME_ATTRIBUTE.findall(attributes)))
    names = [part.lower() for part in _NAME_PART.findall(attribute_values)] + [
        "hidden"
    ] * bool(_HIDDEN_ATTRIBUTE.search(attributes))
    region_bit = min(
        (
            _REGION_BIT_BY_NAME[name]
            for name in (tag, *names)
            if name in _REGION_BIT_BY_NAME
        ),
        default=0,
    )
    hashed_bits = {
        PATH_BITS - 1 - crc32(name.encode()) % OTHER_NAME_SLOTS
        for name in names
        if name not in _REGION_BIT_BY_NAME
    }
    return (
        region_bit
        | region_bit << len(REGIONS)
        | sum(1 << bit for bit in (TAG_BITS[tag], *hashed_bits))
    )


class BlockParser:
    """HTML block parser that runs in linear time, even on malformed or deeply nested markup."""

    def __init__(self) -> None:
        self._own_bits = lru_cache(maxsize=4096)(_own_bits)

    def read(self, html: str) -> list[Block]:
        """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
        self._blocks, self._stack, self._open = [], [Element("", 0)] * 2, Counter()
        self._parts, self._linked, self._in_link, self._closed, self._opened = (
            [],
            0,
            False,
            0,
            0,
        )
        tokens = [*_MARKUP.split(html.removeprefix("\ufeff")), None, "/", "html", ""]
        for text, _, slash, tag, attributes in zip(*[iter(tokens)] * 5, strict=True):
            if text:
                self._parts.append(_decode_char_refs(text) if "&" in text else text)
                self._linked += self._in_link * len(self._parts[-1].strip())
            tag = tag and tag.lower()
            if tag == "a":
                self._in_link = not slash
            elif tag in BREAK_TAGS:
                self._end_block()
            elif tag in TAG_BITS:
                self._end_block()
                if slash:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        return self._blocks

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent, element = self._stack[-2:]
            parent.chars += len(text)
            element.chars += len(text)
            link_density = min(self._linked / len(text), 1)
            self._blocks.append(
                Block(
                    text, element.path, link_density, self._closed, self._opened, parent
                )
            )
            self._closed = self._opened = 0
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].tag, ()):
            self._close(self._stack[-1].tag)
        own_bits = self._own_bits(tag, attributes)
        parent_path = self._stack[-1].path
        self._stack.append(
            Element(
                tag,
                own_bits
                | (
                    parent_path & ~_INNERMOST_REGION_MASK
                    if own_bits & _INNERMOST_REGION_MASK
                    else parent_path
                ),
            )
        )
        self._open[tag] += 1
        self._opened += 1

    def _close(self, tag: str) -> None:
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._open[self._stack.pop().tag] -= 1
            self._closed += 1
            self._in_link = False
