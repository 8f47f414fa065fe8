"""Parse a web page into blocks of visible text, each linked to its block-level ancestor elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot th thead tr "
    "ul".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside center dialog div fieldset footer form header legend main menu nav section".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS | {"hr"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in class, id and role attributes that indicate adverts.
ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds one set of words per class or role. The root element has no parent."""

    tag: str
    names: frozenset[frozenset[str]]
    id_words: frozenset[str]
    parent: "Element | None"


class Block(NamedTuple):
    element: Element
    text: str
    linked_chars: int


def name_words(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, NAME_TOKEN_PATTERN.findall(name)))


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return block-level elements and text blocks in document order. Parsing of malformed HTML is best-effort."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise on unknown ones.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    hidden: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", frozenset(), frozenset(), None)]
        self.blocks = []
        self._stack = [_OpenElement("", self.elements[0], False)]
        self._open_tags = Counter()
        self._text, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        while (
            tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].element.tag, ())
            and self._stack[-1].tag not in NON_TEXT_TAGS
        ):
            self.handle_endtag(self._stack[-1].element.tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        if tag in VOID or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        classes = f"{attributes.get('class', '')} {attributes.get('role', '')}".split()
        names = frozenset(filter(None, map(name_words, classes)))
        id_words = name_words(attributes.get("id", ""))
        _, element, hidden = self._stack[-1]
        hidden = (
            hidden
            or tag in NON_TEXT_TAGS
            or (tag not in BLOCK_TAGS and bool(id_words.union(*names) & ADVERT_WORDS))
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            element = Element(tag, names, id_words, element)
            self.elements.append(element)
        self._stack.append(_OpenElement(tag, element, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1

    def handle_data(self, data):
        if not self._stack[-1].hidden:
            self._text.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def end_block(self):
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(
                Block(self._stack[-1].element, text, min(self._linked, len(text)))
            )
        self._text, self._linked = [], 0
