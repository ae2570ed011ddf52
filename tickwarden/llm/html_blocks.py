"""Parse a web page into leaf text blocks and extract a feature vector for each block."""

import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwarden.llm.arrays import Ragged, word_hashes


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories. Any other element starts and ends a block.
INLINE_TAGS = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr"
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
UNRENDERED_TAGS = _name_set("object svg template")
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
# Maps a start tag to the elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
    "body": ("head",),
}

# Tags and class, id or role keywords that identify the zones of a page.
BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form header label menu nav select textarea"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply search share sidebar signup social sponsor sponsored subscribe toolbar widget"
)
ARTICLE_WORDS = _name_set("article entry post story")
MAIN_AREA_WORDS = _name_set("content main")
# A class such as "has-sidebar" describes a neighbouring element, not the element itself.
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

UNMARKED, MAIN_AREA, ARTICLE, ARTICLE_HEADER, FURNITURE, HIDDEN = range(6)

_ZONE_SLOTS = 8
_LEAF_SLOTS = 24
_PATH_SLOTS = 96
_WORD_SLOTS = 64
_N_MEASURES = 6
_MARKUP_SLOTS = _ZONE_SLOTS + _LEAF_SLOTS + _PATH_SLOTS
N_FEATURES = _MARKUP_SLOTS + _WORD_SLOTS + _N_MEASURES

# Matches markup between text runs. As in a browser, unclosed markup extends to the end of the page.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*>?
           | (script|style|title|noscript|iframe|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_MARKER = "!"
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element(NamedTuple):
    """An open element. ``path`` is a bit set of the hashed tags and names from the root to it."""

    tag: str
    leaf: str
    path: int
    zone: int
    number: int
    parent: int


@dataclass(slots=True)
class Block:
    text: str
    linked_characters: int
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """Return visible text between block-level tags, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    first_text, *parts = _MARKUP.split(html)
    parser.text(first_text)
    for slash, tag, attributes, text in zip(
        *(parts[group::5] for group in range(1, 5))
    ):
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


def extract_block_features(pages: list[list[Block]]) -> Ragged:
    """Return one row of block vectors per page, with markup, hashed word and numeric features."""
    blocks = [block for page in pages for block in page]
    markup = b"".join(_markup_bits(block.element) for block in blocks)
    markup = np.unpackbits(np.frombuffer(markup, np.uint8), bitorder="little")

    texts = pc.ascii_lower(
        pa.array([block.text for block in blocks], pa.large_string())
    )
    words = word_hashes(Ragged.of_bytes(texts))
    slots = words.owners * _WORD_SLOTS + (words.values % np.uint64(_WORD_SLOTS)).astype(
        np.int64
    )
    counts = np.bincount(slots, minlength=len(blocks) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )

    vectors = np.empty((len(blocks), N_FEATURES), np.float32)
    vectors[:, :_MARKUP_SLOTS] = markup.reshape(-1, _MARKUP_SLOTS)
    vectors[:, _MARKUP_SLOTS:-_N_MEASURES] = counts / (words.sizes[:, None] + 4)
    numeric_features = [row for page in pages for row in _numeric_features(page)]
    vectors[:, -_N_MEASURES:] = np.reshape(numeric_features, (-1, _N_MEASURES))
    return Ragged.of_sizes(vectors, [len(page) for page in pages])


def _markup_bits(element: Element) -> bytes:
    leaf = "h1" if element.leaf in HEADING_TAGS else element.leaf
    bits = (
        element.path << _LEAF_SLOTS | _hash_to_bit(leaf, _LEAF_SLOTS)
    ) << _ZONE_SLOTS
    bits |= 1 << element.zone | (leaf == "h1") << _ZONE_SLOTS - 1
    return bits.to_bytes(_MARKUP_SLOTS // 8, "little")


def _numeric_features(page: list[Block]) -> list[tuple[float, ...]]:
    """Compute each block's length, link density, headline flag and parent-level text features."""
    prose_chars = Counter()
    for block in page:
        if block.element.zone != FURNITURE:
            prose_chars[block.element.parent] += (
                len(block.text) - block.linked_characters
            )
    max_chars = max([1, *prose_chars.values()])
    features = []
    prev_parent = None
    for block in page:
        size = len(block.text)
        parent = block.element.parent
        link_density = min(1.0, block.linked_characters / size)
        block_features = (size / (size + 80), link_density, block.element.leaf == "h1")
        parent_features = (
            prose_chars[parent] / max_chars,
            prose_chars[parent] == max_chars,
            parent == prev_parent,
        )
        features.append(block_features + parent_features)
        prev_parent = parent
    return features


def _hash_to_bit(name: str, n_slots: int) -> int:
    return 1 << zlib.crc32(name.encode()) % n_slots


def _classify_zone(parent_zone: int, tag: str, words: set[str]) -> int:
    """Classify an element's zone from its markup. Only ``<main>`` overrides a boilerplate parent."""
    if parent_zone == HIDDEN or tag in UNRENDERED_TAGS or _HIDDEN_MARKER in words:
        return HIDDEN
    if tag == "main":
        return ARTICLE if parent_zone == ARTICLE else MAIN_AREA
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        is_header = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS) == {
            "header"
        }
        return (
            ARTICLE_HEADER
            if is_header and UNMARKED < parent_zone < FURNITURE
            else FURNITURE
        )
    if tag == "article" or words & ARTICLE_WORDS:
        return max(parent_zone, ARTICLE)
    return max(parent_zone, MAIN_AREA) if words & MAIN_AREA_WORDS else parent_zone


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role, plus ``_HIDDEN_MARKER`` if hidden."""
    words = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            filtered = " ".join(
                part for part in value.split() if not part.startswith(_STATE_PREFIXES)
            )
            words.update(word.lower() for word in _NAME_WORD.findall(filtered))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            words.add(_HIDDEN_MARKER)
    return words


class _BlockParser:
    """Tracks the stack of open elements and groups text runs into blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [Element("", "", 0, UNMARKED, 0, 0)]
        self.n_open, self.n_elements = defaultdict(int), 0
        self.runs = []
        self.n_linked = 0
        self.holder = None

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.runs.append(" ")
            return
        if tag not in INLINE_TAGS and tag not in UNRENDERED_TAGS:
            if self.open[-1].leaf == "p" and tag not in VOID_TAGS:
                self._close("p")
            if self.open[-1].zone != HIDDEN:
                self.end_block()
        for tag_to_close in IMPLIED_END_TAGS.get(tag, ()):
            if tag_to_close in (self.open[-1].tag, self.open[-1].leaf):
                self._close(tag_to_close)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.open.append(self._element(tag, attributes))
            self.n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in VOID_TAGS
            and self.open[-1].zone != HIDDEN
        ):
            self.end_block()
        self._close(tag)

    def text(self, text: str) -> None:
        element = self.open[-1]
        if element.zone == HIDDEN:
            return
        self.runs.append(
            unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
        )
        if text and not text.isspace():
            self.n_linked += len(text) if self.n_open["a"] else 0
            if self.holder is None or element.zone < self.holder.zone:
                self.holder = element

    def end_block(self) -> None:
        if not self.runs:
            return
        text = "".join(self.runs).strip()
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            self.blocks.append(Block(text, self.n_linked, self.holder))
        self.runs, self.n_linked, self.holder = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self.n_open[tag]:
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1

    def _element(self, tag: str, attributes: str) -> Element:
        should_parse = tag not in ("html", "body") and _RELEVANT_ATTRIBUTE.search(
            attributes
        )
        parent = self.open[-1]
        words = _extract_attribute_words(attributes) if should_parse else set()
        zone = _classify_zone(parent.zone, tag, words)
        if tag in INLINE_TAGS:
            return Element(
                tag, parent.leaf, parent.path, zone, parent.number, parent.parent
            )
        path = parent.path | _hash_to_bit(tag, _PATH_SLOTS)
        for word in words:
            path |= _hash_to_bit(word, _PATH_SLOTS)
        self.n_elements += 1
        return Element(tag, tag, path, zone, self.n_elements, parent.number)
