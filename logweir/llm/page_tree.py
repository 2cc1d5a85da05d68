"""Parses possibly malformed HTML into a tree of block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from logweir.llm.page_names import ADVERT_WORDS, BOILERPLATE_WORDS, name_words

# HTML tag categories: void tags, tags that never contain prose, single-paragraph tags and block
# containers. All other tags are treated as inline markup.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup main menu nav ol section table tbody td tfoot th thead tr ul".split()
)

# Maps a tag to the open siblings it implicitly closes, and the enclosing tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A reference this long is not a valid code point, and may exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass
class Element:
    """A block element. `names` concatenates its class, id, role and itemprop attributes."""

    tag: str
    parent: int
    names: str = ""
    css_class: str = ""


@dataclass
class Block:
    """A run of text between two block boundaries, with whitespace collapsed."""

    element: int
    text: str
    link_characters: int


@dataclass
class Page:
    """Elements and blocks in document order. Elements are referenced by index; 0 is the body."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", 0)])
    blocks: list[Block] = field(default_factory=list)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_inline_boilerplate(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether markup is hidden, an advert or a custom element such as `cookie-banner`."""
    if "-" in tag and name_words(tag) & BOILERPLATE_WORDS:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    return _is_hidden(attributes) or bool(
        name_words(attributes.get("class") or "") & ADVERT_WORDS
    )


class _PageParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__()
        self.page = Page()
        self._open, self._open_tags = [0], Counter()
        self._text: list[str] = []
        self._in_link, self._link_characters = False, 0
        # Stack of open tags within a hidden or skipped element.
        self._unseen: list[str] = []

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            link_characters = min(self._link_characters, len(text))
            self.page.blocks.append(Block(self._open[-1], text, link_characters))
        self._text, self._link_characters = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            closed_tag = self.page.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _close_implied(self, tag: str) -> None:
        current_tag = self.page.elements[self._open[-1]].tag
        if current_tag == "p" or (
            current_tag in HEADING_TAGS and tag in PARAGRAPH_TAGS
        ):
            self._close(current_tag)
            self._in_link = False
        siblings, enclosing = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[sibling] for sibling in siblings):
            tags = (self.page.elements[index].tag for index in reversed(self._open))
            nearest = next(tag for tag in tags if tag in siblings or tag in enclosing)
            if nearest in siblings:
                self._close(nearest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self._end_block()
        elif self._unseen or tag in _SKIPPED_TAGS:
            self._unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            names = [
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            ]
            names += ["hidden"] * _is_hidden(attributes)
            self.page.elements.append(
                Element(tag, self._open[-1], " ".join(names), names[0])
            )
            self._open.append(len(self.page.elements) - 1)
            self._open_tags[tag] += 1
        elif _is_inline_boilerplate(tag, attributes):
            self._unseen.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
        elif self._open_tags[tag]:
            self._end_block()
            self._close(tag)
            self._in_link, self._unseen = False, []
        elif tag == "p" and not self._unseen:
            self._end_block()
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            self._link_characters += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def read(self, html: str) -> Page:
        # The appended tag flushes trailing text, but not an unclosed comment or script.
        self.feed(
            _OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff")) + "<br>"
        )
        self._end_block()
        return self.page


def parse_page(html: str) -> Page:
    return _PageParser().read(html)
