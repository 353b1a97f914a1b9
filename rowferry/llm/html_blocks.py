"""Parse HTML into a flat list of text blocks, with shallow features that separate main content from boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "group_words",
    "group_link_density",
    "is_heading",
    "in_furniture",
    "in_article",
    "beside_article",
    "in_densest_element",
    "in_titled_text",
)

# HTML tags grouped by their role in a page.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_PROSE_TAGS = _HEADING_TAGS | set("blockquote dd dl dt li ol p pre ul".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Keywords in class, id and role attributes that commonly mark boilerplate and article content, respectively.
_BOILERPLATE_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog"
    r"|discussion|foot(?:er)?|gdpr|header|masthead|menu|modal|nav(?:bar|igation)?|newsletter|notice|pager|pagination"
    r"|popup|promo\w*|recommended|related|repl(?:y|ies)|search|shar(?:e|ing)|side(?:bar)?|signup|social|sponsor\w*"
    r"|subscribe|toolbar|widget)\b"
)
_ARTICLE_NAMES = re.compile(r"\b(?:article|content|entry|main|post|story)\b")
_NAME_SEPARATORS = re.compile(r"[\W\d_]+|(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>|.*)", re.DOTALL)
# Eight digits already exceed the largest code point, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class _Element:
    """A block-level element spanning the blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: _Element | None
    first: int
    end: int = 0
    is_furniture: bool = False
    is_article: bool = False
    flows_in: _Element | None = None

    @property
    def group(self) -> _Element:
        """The nearest non-prose container, which may be this element. Used as the grouping key for blocks."""
        return self.flows_in or self


@dataclass(frozen=True, slots=True)
class Block:
    text: str
    words: int
    link_density: float
    element: _Element


class PageParser(HTMLParser):
    """Split the visible text of a page into ``blocks`` at block-level element boundaries.

    Malformed markup is handled roughly as in browsers: unclosed elements end with their parent, unmatched end tags are
    ignored, and unterminated tags or comments produce no text.
    """

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [_Element("", None, 0)]
        self._current = self._elements[0]
        self._open = Counter()
        self._text = []
        self._linked_characters = 0
        self._in_link = False
        self._unseen_tag = None
        self._open_unseen = Counter()
        # The space flushes trailing text. close() would also emit unterminated tags as text, in quadratic time.
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html) + " ")
        while self._current:
            self._end_element()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per block and columns in ``FEATURES`` order."""
        stats = np.array(
            [(block.words, block.link_density) for block in self.blocks], float
        ).reshape(-1, 2)
        padded = np.concatenate([[[0, 0]], stats, [[0, 0]]])
        tags = [block.element.tag for block in self.blocks]
        groups = [block.element.group for block in self.blocks]
        in_boilerplate = self._within(self._furniture(stats[:, 0], tags))
        content_words = stats[:, 0] * (1 - stats[:, 1]) * ~in_boilerplate
        in_article = self._within(self._article(content_words))
        in_densest = self._within(self._densest(content_words))
        outside_article = ~in_article & in_article.any()
        in_titled = self._titled_text(content_words, tags, groups)
        flags = [
            [tag in _HEADING_TAGS for tag in tags],
            in_boilerplate,
            in_article,
            outside_article,
            in_densest,
            in_titled,
        ]
        return np.column_stack(
            [stats, padded[:-2], padded[2:], *_group_totals(*stats.T, groups), *flags]
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._open_unseen[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._start_element(tag, dict(attrs))
        elif tag in _IGNORED_TAGS or (
            tag not in _VOID_TAGS and _is_hidden(dict(attrs))
        ):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
        elif tag == "br":
            self._text.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = None
        elif tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._unseen_tag = None
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._text.append(data)
            if self._in_link:
                self._linked_characters += sum(map(len, data.split()))

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Skip a comment, also accepting ``<!-->`` and ``--!>`` as terminators, as browsers do."""
        return _COMMENT.match(self.rawdata, i).end()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _start_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_element()
        self._end_block()
        if tag in _VOID_TAGS:
            return
        names = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        names = (
            _NAME_SEPARATORS.sub(" ", names).lower()
            if tag not in ("html", "body")
            else ""
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            _BOILERPLATE_NAMES.search(names)
        )
        is_article_header = (tag == "header" or "header" in names) and self._open[
            "article"
        ]
        self._current = _Element(tag, self._current, len(self.blocks))
        self._current.flows_in = (
            self._current.parent.group if tag in _PROSE_TAGS else None
        )
        self._current.is_furniture = _is_hidden(attributes) or (
            is_boilerplate and not is_article_header
        )
        self._current.is_article = tag in ("article", "main") or bool(
            _ARTICLE_NAMES.search(names)
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _end_element(self) -> str:
        self._end_block()
        closed, self._current, self._in_link = (
            self._current,
            self._current.parent,
            False,
        )
        closed.end = len(self.blocks)
        self._open[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            text = " ".join(words)
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, len(words), link_density, self._current))
        self._text, self._linked_characters = [], 0

    def _within(self, elements: list[_Element]) -> np.ndarray:
        depth_change = np.zeros(len(self.blocks) + 1, int)
        for element in elements:
            depth_change[element.first] += 1
            depth_change[element.end] -= 1
        return depth_change.cumsum()[:-1] > 0

    def _furniture(self, word_counts: np.ndarray, tags: list[str]) -> list[_Element]:
        """Return the boilerplate elements, excluding page wrappers.

        A page wrapper contains an ``h1``, and is either an ``article`` or ``main`` tag or holds over 80% of the words.
        """
        cumulative_words = list(accumulate(word_counts.tolist(), initial=0))
        cumulative_titles = list(accumulate((tag == "h1" for tag in tags), initial=0))

        def is_page_wrapper(element: _Element) -> bool:
            has_most_words = (
                cumulative_words[element.end] - cumulative_words[element.first]
                > 0.8 * cumulative_words[-1]
            )
            has_title = (
                cumulative_titles[element.end] > cumulative_titles[element.first]
            )
            return has_title and (has_most_words or element.tag in ("article", "main"))

        return [
            element
            for element in self._elements
            if element.is_furniture and not is_page_wrapper(element)
        ]

    def _article(self, content_words: np.ndarray) -> list[_Element]:
        """Return the ``article`` element with the most content words (words outside links and boilerplate).

        Falls back to all article-like elements that have any content words.
        """
        prefix_sums = list(accumulate(content_words.tolist(), initial=0))
        word_counts = {
            el: prefix_sums[el.end] - prefix_sums[el.first]
            for el in self._elements
            if el.is_article
        }
        candidates = [element for element in word_counts if word_counts[element]]
        articles = [element for element in candidates if element.tag == "article"]
        return [max(articles, key=word_counts.get)] if articles else candidates

    def _densest(self, content_words: np.ndarray) -> list[_Element]:
        """Return the element with the most content words in its own blocks and child paragraphs, if there are any."""
        totals = Counter()
        for block, word_count in zip(self.blocks, content_words.tolist(), strict=True):
            totals[
                block.element.parent if block.element.tag == "p" else block.element
            ] += word_count
        return [element for element, word_count in totals.most_common(1) if word_count]

    def _titled_text(
        self, content_words: np.ndarray, tags: list[str], groups: list[_Element]
    ) -> np.ndarray:
        """Return a mask of the blocks from the main title to the end of its container.

        The main title is the ``h1`` whose section has the most content words, and its container is the nearest ancestor
        holding at least half of them. If the container spans the whole page, blocks in nested groups are excluded.
        """
        mask = np.zeros(len(tags), bool)
        title_indices = [i for i, tag in enumerate(tags) if tag == "h1"]
        if title_indices:
            section_words = np.add.reduceat(content_words, title_indices)
            start = title_indices[section_words.argmax()]
            midpoint, container = (
                start
                + content_words[start:].cumsum().searchsorted(section_words.max() / 2),
                groups[start],
            )
            while container.end <= midpoint:
                container = container.parent
            spans_page = container.first == 0 and container.end == len(tags)
            mask[start : container.end] = [
                group is container or not spans_page
                for group in groups[start : container.end]
            ]
        return mask


def _group_totals(
    word_counts: np.ndarray, link_density: np.ndarray, groups: list[_Element]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total word count and overall link density of each block's group."""
    id_by_group: dict[_Element, int] = {}
    group_ids = np.array(
        [id_by_group.setdefault(group, len(id_by_group)) for group in groups], int
    )
    totals = np.bincount(group_ids, word_counts)[group_ids]
    return (
        totals,
        np.bincount(group_ids, word_counts * link_density)[group_ids] / totals,
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
