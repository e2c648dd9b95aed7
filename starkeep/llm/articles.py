"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The top-scoring container
is selected, along with siblings that continue its content. Boilerplate identified by tag, class,
id or role is removed before scoring, as are comment threads identified by bylines or reply markers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from starkeep.llm.arrays import apply_in_text_batches

# HTML tags grouped by role.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset main section tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS | {"p"}, _HEADING_TAGS
)

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo rail related replies reply
    responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Names with these prefixes describe the page's layout or topic, e.g. `has-sidebar`, and are ignored.
_MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
_ATTR_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches the first or last line of a user comment in English, German, Spanish or French.
_COMMENT_MARKER_PATTERN = re.compile(
    r"\b(?:says|wrote|sagt|schrieb|dice|escribió|dit|a écrit) ?:$"
    r"|^(?:reply|antworten|responder|répondre)\b[^.!?]*$"
    r"|\b\d+ \w+ ago\b[^.!?]*$|\b(?:vor|hace|il y a) \d+ \w+$",
    re.IGNORECASE,
)
_MAX_COMMENT_MARKER_CHARS = 80
_COMMENT_CONTAINER_TAGS = frozenset("article div li section".split())

_COMMAS = ",，、،"
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_CONTENT_BONUS = 10
_MENU_LINK_DENSITY = 0.7
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 5
_AFTER_ARTICLE_WEIGHT = 0.1


def extract_main_text(html: Column) -> Column:
    """Extract article text as one line, with entities decoded, whitespace collapsed and blocks in document order.

    Malformed HTML is repaired on a best-effort basis at any nesting depth. Null, empty and boilerplate-only
    pages return an empty string. Long text is never truncated.
    """
    return apply_in_text_batches(_extract_article_batch, "string", html.cast("string"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` per row, with no deduplication or shuffle. See `extract_main_text`."""
    articles_df = pages.select(
        pages["page_id"], pages["url"], extract_main_text(pages["html"]).alias("text")
    )
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))


class _Element:
    """A block-level element with text statistics aggregated over its subtree."""

    def __init__(
        self,
        tag: str,
        parent: _Element | None,
        classes: str = "",
        hints: frozenset[str] = frozenset(),
    ):
        self.tag = tag
        self.parent = parent
        self.classes = classes
        self.article = self if tag == "article" else parent and parent.article
        self.is_content = tag in ("article", "main") or bool(hints & _CONTENT_WORDS)
        self.dropped = tag in _BOILERPLATE_TAGS or bool(hints & _BOILERPLATE_WORDS)
        self.has_main = tag == "main"
        self.has_title = tag == "h1"
        self.kept = False
        self.body_chars = self.chars = self.link_chars = 0
        self.points = 0.0

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def merit(self) -> float:
        return self.points * (1 - self.link_density())

    def score(self) -> float:
        return (
            2 * self.merit() + _CONTENT_BONUS
            if self.is_content and self.points
            else self.merit()
        )


class _Paragraph(NamedTuple):
    element: _Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: _Element
    unread: bool


class _PageParser(HTMLParser):
    """HTML parser that collects block elements (parents first) and paragraphs in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("body", None)]
        self.paragraphs: list[_Paragraph] = []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        # Some Python versions raise on unknown marked sections, which browsers treat as comments.
        self.feed(html.removeprefix("\ufeff").replace("<![", "<!_["))
        self.close()
        self._end_paragraph()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        while tag in _BLOCK_TAGS and (
            (current_tag := self._open[-1].element.tag) == "p"
            or current_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            if self._open[-1].unread:
                break
            self.handle_endtag(current_tag)
        if tag == "a":
            self.handle_endtag("a")

        attributes, (_, element, parent_ignored) = dict(attrs), self._open[-1]
        skip_hints = (
            tag in _HEADING_TAGS or self._open_tags["pre"] or self._open_tags["code"]
        )
        hints = (
            _extract_attr_hints(attributes)
            if attributes and not skip_hints
            else frozenset()
        )
        is_ignored = (
            tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (tag not in _BLOCK_TAGS and bool(hints & _BOILERPLATE_WORDS))
        )
        if tag in _BLOCK_TAGS and not parent_ignored:
            self._end_paragraph()
            element = _Element(tag, element, attributes.get("class") or "", hints)
            self.elements.append(element)
        # Plain inline tags are not tracked, so unclosed or misnested ones are harmless.
        if (
            tag in _BLOCK_TAGS
            or tag in ("a", "code")
            or is_ignored
            or self._open_tags[tag]
        ):
            self._open.append(_OpenTag(tag, element, parent_ignored or is_ignored))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self.handle_data(" " if tag in ("br", "p") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].element is not self._open[-2].element:
                self._end_paragraph()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if data and not self._open[-1].unread:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def _end_paragraph(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.paragraphs.append(
                _Paragraph(self._open[-1].element, text, self._link_chars)
            )
        self._parts, self._link_chars = [], 0


def _extract_attr_hints(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(attribute) or ""
        for attribute in ("class", "id", "role", "itemprop")
    ).split()
    tokenized_names = (
        [word.lower() for word in _ATTR_WORD_PATTERN.findall(name)] for name in names
    )
    return frozenset(
        word
        for words in tokenized_names
        if words and words[0] not in _MODIFIER_PREFIXES
        for word in words
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _extract_article_batch(pages: Sequence[str]) -> pa.Array:
    return pa.array([_extract_article_text(html) for html in pages], pa.string())


def _extract_article_text(html: str) -> str:
    page = _PageParser(html)
    _mark_comment_threads(page.paragraphs)
    _drop_boilerplate(page)
    paragraphs = [
        paragraph for paragraph in page.paragraphs if not paragraph.element.dropped
    ]
    article_end = _find_article_end(paragraphs)
    for index, (element, text, _) in enumerate(paragraphs):
        points = (
            min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + len(text) / _CHARS_PER_POINT
        )
        points += sum(map(text.count, _COMMAS))
        points *= 1 if index < article_end else _AFTER_ARTICLE_WEIGHT
        ancestor = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            if ancestor:
                ancestor.points += points * weight
                ancestor = ancestor.parent
    _select_main_content(page.elements)
    return " ".join(text for element, text, _ in paragraphs if element.kept)


def _find_article_end(paragraphs: Sequence[_Paragraph]) -> int:
    """Return the paragraph index just past the <article> that contains the page title and some body text.

    Later text is rarely main content, regardless of length. If there is no such article, return the paragraph count.
    """
    titled_articles = {
        element.article for element, _, _ in paragraphs if element.tag == "h1"
    }
    article = titled_articles.pop() if len(titled_articles) == 1 else None
    if not article or article.body_chars < _FULL_PARAGRAPH_CHARS:
        return len(paragraphs)
    return max(
        position
        for position, (element, _, _) in enumerate(paragraphs, 1)
        if element.article is article
    )


def _mark_comment_threads(paragraphs: Sequence[_Paragraph]) -> None:
    """Flag two or more same-tag siblings that start or end with a comment marker, and their heading, as boilerplate."""
    indexed_paragraphs = list(enumerate(paragraphs))
    marker_indices = {
        index
        for index, (_, text, _) in indexed_paragraphs
        if len(text) <= _MAX_COMMENT_MARKER_CHARS
        and _COMMENT_MARKER_PATTERN.search(text)
    }
    if len(marker_indices) < 2:
        return
    first_indices = _first_paragraph_by_element(indexed_paragraphs)
    last_indices = _first_paragraph_by_element(indexed_paragraphs[::-1])
    titled_elements = _first_paragraph_by_element(
        [entry for entry in indexed_paragraphs if entry[1].element.tag == "h1"]
    )
    threads = defaultdict(list)
    for element, start in first_indices.items():
        boundary_indices = {start, last_indices[element]}
        if (
            element.tag in _COMMENT_CONTAINER_TAGS
            and element not in titled_elements
            and len(boundary_indices) > 1
            and boundary_indices & marker_indices
        ):
            threads[element.parent, element.tag].append(element)
    for comments in threads.values():
        if len(comments) > 1 and first_indices[comments[0]]:
            previous_element = paragraphs[first_indices[comments[0]] - 1].element
            previous_element.dropped |= (
                previous_element.tag in _HEADING_TAGS and previous_element.tag != "h1"
            )
            for comment in comments:
                comment.dropped = True


def _first_paragraph_by_element(
    indexed_paragraphs: Sequence[tuple[int, _Paragraph]],
) -> dict[_Element, int]:
    """Map each enclosing element to the index of the first paragraph it contains, in input order."""
    first_indices: dict[_Element, int] = {}
    for index, (element, _, _) in indexed_paragraphs:
        while element and element not in first_indices:
            first_indices[element], element = index, element.parent
    return first_indices


def _drop_boilerplate(page: _PageParser) -> None:
    """Mark boilerplate and link lists as dropped, and aggregate the remaining character counts for each element.

    An element is not boilerplate if it contains <main>, or both the page title and most of the body text.
    """
    for element, text, link_chars in page.paragraphs:
        element.chars += len(text)
        element.link_chars += link_chars
        element.body_chars += (
            0 if element.tag in _HEADING_TAGS else len(text) - link_chars
        )
    half_body_chars = sum(element.body_chars for element in page.elements) / 2
    descendants = page.elements[1:]
    has_article = any(element.article is element for element in descendants)
    for element in reversed(descendants):
        parent = element.parent
        contains_body = (
            element.has_title
            and element.body_chars > half_body_chars
            and not (element.tag == "header" and has_article)
        )
        is_menu = (
            element.tag not in _PARAGRAPH_TAGS
            and element.link_density() > _MENU_LINK_DENSITY
        )
        is_menu = (
            is_menu and not element.has_title and element.tag not in ("td", "th", "tr")
        )
        element.dropped = is_menu or (
            element.dropped and not element.has_main and not contains_body
        )
        parent.has_main |= element.has_main
        if not element.dropped:
            parent.has_title |= element.has_title
            parent.body_chars += element.body_chars
            parent.chars += element.chars
            parent.link_chars += element.link_chars
        else:
            half_body_chars -= element.body_chars / 2
    for element in descendants:
        element.dropped |= element.parent.dropped


def _select_main_content(elements: Sequence[_Element]) -> None:
    """Keep the top-scoring container and related siblings, after expanding to its <article> and wrappers with no extra text."""
    best = max(elements, key=_Element.score)
    sibling_threshold = max(_SIBLING_SCORE_RATIO * best.merit(), _MIN_SIBLING_SCORE)
    has_semantic_container = bool(best.article) or best.tag == "main"
    best = best.article or best
    while best.parent and (best.parent.chars == best.chars or best.tag in _PROSE_TAGS):
        best = best.parent
    best.kept = True
    for element in elements[1:]:
        if element.parent is best.parent and element is not best:
            same_tag_and_classes = (element.tag, element.classes) == (
                best.tag,
                best.classes,
            )
            if has_semantic_container:
                element.kept = (
                    same_tag_and_classes and element.merit() >= sibling_threshold
                ) or (element.tag == "h1" and not best.has_title)
            else:
                is_prose = element.tag in _PROSE_TAGS and element.link_density() < 0.5
                is_continuation = same_tag_and_classes and (
                    bool(best.classes) or best.tag == "section"
                )
                is_title = element.has_title and not best.has_title
                element.kept = (
                    is_prose
                    or is_continuation
                    or is_title
                    or element.merit() >= sibling_threshold
                )
        element.kept |= element.parent.kept
