"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestor
containers with decreasing weight. A container's score is discounted by its link density. The
highest-scoring container is kept, along with any siblings that continue the article.

Reader comments and teasers are also prose, and often outscore the article. When tag and attribute
names do not identify them, they are detected structurally as a list of similar entries, and the
whole list is weighted as a single entry.
"""

import re
import sys
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.frames import quoted_col, with_struct_fields
from logweir.llm.page_names import (
    ARTICLE_TAGS,
    ARTICLE_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    LAYOUT_WORDS,
    name_words,
)
from logweir.llm.page_tree import HEADING_TAGS, PARAGRAPH_TAGS, Block, Page, parse_page

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|\d+ (repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
_LINK_SEPARATOR = re.compile(r" [|·•›»] ")

# These elements belong to a container's text flow, so they are never containers themselves.
_FLOW_TAGS = PARAGRAPH_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "header",
    "hgroup",
    "ol",
    "ul",
}

_COMMAS = ",，、،"
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Minimum length of a full paragraph, and maximum total length of the captions in a link list.
_FULL_PARAGRAPH_CHARS = 25
_MAX_CAPTION_CHARS = 150
_ARTICLE_BONUS = 25
_TITLE_FACTOR = 1.5
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MIN_ENTRIES = 3
# A child with a title and at least this fraction of a wrapper's text is selected as the article.
# The other children are then evaluated as its siblings.
_CORE_CONTENT_RATIO = 2 / 3


@dataclass
class _ElementStats:
    """Text statistics and scores for an element and its descendants.

    `entries` is the size of the list of similar entries that the element belongs to.
    """

    characters: int = 0
    link_characters: int = 0
    first_block: int = sys.maxsize
    entries: int = 1
    has_title: bool = False
    has_main: bool = False
    points: float = 0
    direct_points: float = 0

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def is_link_list(self) -> bool:
        return self.characters - self.link_characters < min(
            self.link_characters, _MAX_CAPTION_CHARS
        )


def _compute_element_stats(page: Page) -> list[_ElementStats]:
    all_stats = [
        _ElementStats(has_main=element.tag == "main") for element in page.elements
    ]
    for idx, block in enumerate(page.blocks):
        stats = all_stats[block.element]
        stats.has_title = page.elements[block.element].tag == "h1"
        stats.characters += len(block.text)
        # Ignore links in titles, since a title often links to its own page.
        stats.link_characters += 0 if stats.has_title else block.link_characters
        stats.first_block = min(stats.first_block, idx)
    for element, stats in zip(page.elements[:0:-1], all_stats[:0:-1], strict=True):
        parent_stats = all_stats[element.parent]
        parent_stats.characters += stats.characters
        parent_stats.link_characters += stats.link_characters
        parent_stats.first_block = min(parent_stats.first_block, stats.first_block)
        parent_stats.has_title |= stats.has_title
        parent_stats.has_main |= stats.has_main
    return all_stats


def _is_link(block: Block) -> bool:
    return 2 * block.link_characters > len(block.text)


def _find_lead_article_path(page: Page) -> set[int]:
    """Return the `article` enclosing the first non-link title, if any, and its ancestors."""
    titles = (
        block for block in page.blocks if page.elements[block.element].tag == "h1"
    )
    idx = next((title.element for title in titles if not _is_link(title)), 0)
    path = set()
    while idx:
        if path or page.elements[idx].tag == "article":
            path.add(idx)
        idx = page.elements[idx].parent
    return path


def _find_comment_sections(page: Page, all_stats: list[_ElementStats]) -> set[int]:
    """Return the elements that have no title and start with a heading such as "3 comments"."""
    sections = set()
    for idx, block in enumerate(page.blocks):
        heading = page.elements[block.element]
        if heading.tag in HEADING_TAGS and _COMMENTS_HEADING.fullmatch(block.text):
            section_stats = all_stats[heading.parent]
            if section_stats.first_block == idx and not section_stats.has_title:
                sections.add(heading.parent)
    return sections


def _remove_boilerplate(page: Page, words: list[frozenset[str]]) -> Page:
    """Drop the text of menus, notices and other boilerplate elements that do not wrap the article."""
    all_stats = _compute_element_stats(page)
    lead_path = _find_lead_article_path(page)
    comments = _find_comment_sections(page, all_stats)

    def wraps_article(idx: int, markers: frozenset[str]) -> bool:
        stats = all_stats[idx]
        is_layout = markers <= LAYOUT_WORDS and bool(words[idx] & CONTENT_WORDS)
        has_most_text = (
            2 * stats.characters > all_stats[0].characters and "header" not in markers
        )
        return (
            stats.has_main
            or idx in lead_path
            or (has_most_text and (stats.has_title or is_layout))
        )

    dropped = [False]
    in_article = [False]
    in_article_header = [False]
    for idx, element in enumerate(page.elements[1:], 1):
        markers = (words[idx] & BOILERPLATE_WORDS) | ({element.tag} & BOILERPLATE_TAGS)
        is_article = element.tag in ARTICLE_TAGS or bool(words[idx] & ARTICLE_WORDS)
        in_article.append(in_article[element.parent] or is_article)
        is_article_header = markers == {"header"} and in_article[idx]
        is_boilerplate = (
            bool(markers) and not is_article_header and not wraps_article(idx, markers)
        )
        dropped.append(dropped[element.parent] or is_boilerplate or idx in comments)
        in_article_header.append(in_article_header[element.parent] or is_article_header)

    def should_keep(block: Block) -> bool:
        is_heading = page.elements[block.element].tag in HEADING_TAGS
        is_byline = in_article_header[block.element] and not is_heading
        is_link_row = (
            not is_heading and _is_link(block) and _LINK_SEPARATOR.search(block.text)
        )
        return not (dropped[block.element] or is_byline or is_link_row)

    return Page(page.elements, list(filter(should_keep, page.blocks)))


def _count_entries(page: Page, all_stats: list[_ElementStats]) -> None:
    """Set `entries` for groups of similar siblings that each have an author or link, then text."""

    def is_entry(stats: _ElementStats) -> bool:
        first_block = page.blocks[stats.first_block]
        is_label = (
            len(first_block.text) < 2 * _FULL_PARAGRAPH_CHARS
            and first_block.text[-1] not in ".!?"
        )
        is_author = (
            is_label and page.elements[first_block.element].tag not in HEADING_TAGS
        )
        return stats.characters > len(first_block.text) and (
            is_author or _is_link(first_block)
        )

    sibling_groups = defaultdict(list)
    for element, stats in zip(page.elements, all_stats, strict=True):
        if element.tag in ("article", "div", "li") and stats.characters:
            sibling_groups[element.parent, element.tag, element.css_class].append(stats)
    for group in sibling_groups.values():
        if len(group) >= _MIN_ENTRIES and all(map(is_entry, group)):
            for stats in group:
                stats.entries = len(group)
    for element, stats in zip(page.elements, all_stats, strict=True):
        stats.entries = max(stats.entries, all_stats[element.parent].entries)


def _flag_paragraphs(page: Page) -> list[bool]:
    """Flag paragraph elements: those with a flow tag, and any `div` with just one text block."""
    child_weights = [0] * len(page.elements)
    for block in page.blocks:
        child_weights[block.element] += 1
    for element in page.elements[1:]:
        child_weights[element.parent] += 2
    return [
        element.tag in _FLOW_TAGS or (element.tag == "div" and weight == 1)
        for element, weight in zip(page.elements, child_weights, strict=True)
    ]


def _propagate_scores(
    page: Page, all_stats: list[_ElementStats], is_paragraph: list[bool]
) -> None:
    containers = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        containers.append(containers[element.parent] if is_paragraph[idx] else idx)
    for block in page.blocks:
        length = len(block.text)
        commas = sum(map(block.text.count, _COMMAS))
        score = (1 + commas + min(length // 100, 3)) * min(
            length / _FULL_PARAGRAPH_CHARS, 1
        )
        idx = containers[block.element]
        entries = all_stats[block.element].entries
        score *= (1 - block.link_characters / length) / entries
        all_stats[idx].direct_points += score if entries == 1 else 0
        for weight in _ANCESTOR_WEIGHTS:
            all_stats[idx].points += weight * score
            parent_idx = containers[page.elements[idx].parent]
            if idx == 0 or (entries > 1 and all_stats[parent_idx].has_title):
                break
            idx = parent_idx


def _find_best_container(
    page: Page, all_stats: list[_ElementStats], words: list[frozenset[str]]
) -> int:
    def score_container(idx: int) -> float:
        tag = page.elements[idx].tag
        stats = all_stats[idx]
        score = stats.points * (_TITLE_FACTOR if stats.has_title else 1)
        has_content_marker = tag in ARTICLE_TAGS or words[idx] & CONTENT_WORDS
        if has_content_marker and stats.entries == 1 and "header" not in words[idx]:
            score += _ARTICLE_BONUS * (2 if tag == "article" and stats.has_title else 1)
        return score * (1 - stats.link_density)

    containers = [idx for idx, stats in enumerate(all_stats) if stats.points]
    best = max(containers, key=score_container, default=0)
    # If a single entry scores highest, treat the enclosing list as the article.
    while all_stats[best].entries > 1:
        best = page.elements[best].parent
    for idx in containers:
        is_wrapper = (
            page.elements[best].tag != "article" and not words[best] & ARTICLE_WORDS
        )
        is_core = (
            all_stats[idx].characters
            >= _CORE_CONTENT_RATIO * all_stats[best].characters
        )
        is_titled_child = page.elements[idx].parent == best and all_stats[idx].has_title
        if is_wrapper and is_titled_child and is_core:
            best = idx
    return best


def _find_article_roots(
    page: Page, all_stats: list[_ElementStats], is_paragraph: list[bool], best: int
) -> set[int]:
    """Return the best container, or its enclosing `article`, and the siblings that continue it."""
    idx = best
    while idx and page.elements[idx].tag != "article":
        idx = page.elements[idx].parent
    if idx:
        best = idx
    min_score = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * all_stats[best].points)
    is_full_article = bool(idx) or page.elements[best].tag == "main"
    while (
        best
        and all_stats[page.elements[best].parent].characters
        == all_stats[best].characters
    ):
        best = page.elements[best].parent
    selected = page.elements[best]
    first_block = page.blocks[all_stats[best].first_block]
    starts_with_heading = page.elements[first_block.element].tag in HEADING_TAGS

    def continues_article(idx: int) -> bool:
        element = page.elements[idx]
        stats = all_stats[idx]
        is_similar = (element.tag, element.css_class) == (
            selected.tag,
            selected.css_class,
        )
        if not stats.characters or stats.link_density >= 0.25:
            return False
        if is_similar and (element.css_class or element.tag == "section"):
            return True
        if element.tag in HEADING_TAGS or stats.has_title:
            is_logo = not selected.parent and element.tag not in HEADING_TAGS
            if starts_with_heading and (
                is_logo or _is_link(page.blocks[stats.first_block])
            ):
                return False
            return not all_stats[best].has_title and (idx < best or not is_full_article)
        if is_full_article:
            return False
        if is_paragraph[idx]:
            return element.tag != "div"
        return stats.direct_points * (1 - stats.link_density) >= min_score

    siblings = (
        idx
        for idx, x in enumerate(page.elements)
        if idx and x.parent == selected.parent
    )
    return {best, *filter(continues_article, siblings)}


def extract_article_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    words = [name_words(element.names) for element in page.elements]
    page = _remove_boilerplate(page, words)
    if not page.blocks:
        return ""
    all_stats = _compute_element_stats(page)
    is_paragraph = _flag_paragraphs(page)
    _count_entries(page, all_stats)
    _propagate_scores(page, all_stats, is_paragraph)
    roots = _find_article_roots(
        page, all_stats, is_paragraph, _find_best_container(page, all_stats, words)
    )

    is_content = [0 in roots]
    for idx, element in enumerate(page.elements[1:], 1):
        is_link_list = element.tag not in PARAGRAPH_TAGS and all_stats[idx].is_link_list
        is_content.append(
            idx in roots or (is_content[element.parent] and not is_link_list)
        )
    return "\n".join(block.text for block in page.blocks if is_content[block.element])


def main_text(html: Column) -> Column:
    """Return a page's article text, one block per line in page order, with whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader
    comments are removed, and character references are decoded. There is no limit on page length or
    nesting depth. Null, empty and boilerplate-only pages yield an empty string. Ties between
    containers are broken by page order.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py() or "") for page in pages), pa.string()
        )

    return extract(F.make_valid_utf8(html.cast("string")))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or overwrite the `text` column with each page's `main_text`, keeping duplicate rows."""
    return with_struct_fields(
        pages, F.struct(main_text(quoted_col(html_column)).alias("text"))
    )
