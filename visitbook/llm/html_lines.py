"""Extract the visible lines of an HTML page and classify each from its markup."""

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# Line kinds inferred from the markup: site boilerplate, unclassified text, non-prose content inside an article,
# and an article's own headings and paragraphs.
FURNITURE, UNMARKED, IN_ARTICLE, ARTICLE_PROSE = range(4)

# HTML tags grouped by layout and content type.
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = set(
    "address article body center details div dl fieldset figure hgroup hr html main ol section summary table tbody "
    "tfoot thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAGS_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# ARIA roles and class/id keywords that indicate boilerplate, layout words that may follow those keywords,
# and words indicating that a class or id describes a state rather than the element itself.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_LAYOUT_WORDS = set(
    "area articles bar block body bottom box button buttons container content form icons item items link links list "
    "posts section slot stories tools top unit wrap wrapper".split()
)
_STATE_WORDS = set(
    "category closed disabled enabled has is no open tag with without".split()
)
_COMMENT_WORDS = {"comment", "comments", "replies"}
# Articles without the page title are teasers if the unmarked text is more than this many times as long as theirs.
_TEASER_RATIO = 3
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """Return the text and line kind of each block, in document order.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are tolerated.
    """
    parser = _HtmlLineParser(html or "")
    content_lines = [line for line in parser.lines if line.kind != FURNITURE]
    for article_id, size in parser.buried.most_common(1):
        if all(line.kind == UNMARKED for line in content_lines) and size > sum(
            len(line.text) for line in content_lines
        ):
            # Class or id matches would discard the main content, so treat them as layout names and reparse.
            parser = _HtmlLineParser(html, unnamed=parser.lineage(article_id))
    return [line.text for line in parser.lines], _mark_teasers_as_boilerplate(
        parser.lines
    )


class _Element(NamedTuple):
    """An open element and the state inherited from its ancestors.

    Elements are numbered from 1 in document order. ``furniture`` is the reason the element is boilerplate, if any.
    ``named_inline`` is true within an inline element marked as boilerplate by its class, id or role. ``article`` is
    the number of the enclosing article.
    """

    number: int = 0
    tag: str = ""
    block: str = ""
    furniture: str = ""
    unseen: bool = False
    named_inline: bool = False
    article: int = 0
    in_main: bool = False
    in_link: bool = False


class _Line(NamedTuple):
    text: str
    kind: int
    in_main: bool
    is_title: bool


def _mark_teasers_as_boilerplate(lines: list[_Line]) -> list[int]:
    """Return the line kinds, reclassifying teasers and content outside ``<main>`` as boilerplate."""
    main_chars = sum(
        len(line.text) for line in lines if line.in_main and line.kind != FURNITURE
    )
    outside_chars = sum(
        len(line.text) for line in lines if not line.in_main and line.kind >= IN_ARTICLE
    )
    kinds = [
        FURNITURE if main_chars > outside_chars and not line.in_main else line.kind
        for line in lines
    ]

    chars_by_kind = Counter()
    for line, kind in zip(lines, kinds):
        chars_by_kind[min(kind, IN_ARTICLE)] += len(line.text)
    title_kind = max(
        (kind for line, kind in zip(lines, kinds) if line.is_title), default=FURNITURE
    )
    has_body = title_kind == UNMARKED or (
        title_kind == FURNITURE and main_chars > outside_chars
    )
    are_teasers = (
        has_body and chars_by_kind[UNMARKED] > _TEASER_RATIO * chars_by_kind[IN_ARTICLE]
    )
    return [FURNITURE if are_teasers and kind >= IN_ARTICLE else kind for kind in kinds]


def _get_boilerplate_name_reason(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> str:
    """Return the reason a class or id marks the element as boilerplate, or an empty string if none does.

    The last word of a name identifies the element, as in ``cookie-notice``. The first may only be a topic, as in
    ``related-work``, so inside content it matches only if the name ends in a layout word, as in ``related-links``.
    """
    # Skip the ids of headings and paragraphs, which are often anchors generated from their text.
    for (
        name
    ) in f"{attributes.get('class') or ''} {'' if tag in _PROSE_TAGS else attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and _STATE_WORDS.isdisjoint(words):
            prefix_matches = words[0] in _BOILERPLATE_WORDS and (
                words[-1] in _LAYOUT_WORDS or not in_content
            )
            if prefix_matches or words[-1] in _BOILERPLATE_WORDS:
                return "name" if _COMMENT_WORDS.isdisjoint(words) else "comments"
            if words[-1] == "header":
                return "header"
    return ""


def _create_element(
    parent: _Element,
    number: int,
    tag: str,
    attributes: dict[str, str | None],
    check_names: bool,
) -> _Element:
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_main = tag == "main" or attributes.get("role") == "main"
    own_reason = (
        tag
        if tag in _BOILERPLATE_TAGS
        else "role" if attributes.get("role") in _BOILERPLATE_ROLES else ""
    )
    if not own_reason and attributes and check_names and tag not in ("html", "body"):
        own_reason = _get_boilerplate_name_reason(
            tag, attributes, is_article or bool(parent.article) or parent.in_main
        )
    # Some sites wrap the whole page in a form, and article titles are often nested in their own header.
    is_title = parent.article and tag in ("h1", "h2", "h3")
    overrides_parent = (is_article and parent.furniture == "form") or (
        is_title and parent.furniture == "header"
    )
    inherited_reason = (
        ""
        if overrides_parent
        else parent.furniture or ("name" if parent.named_inline else "")
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    return _Element(
        number=number,
        tag=tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        furniture=(
            ""
            if is_main
            else (
                inherited_reason or own_reason
                if tag in _BLOCK_TAGS
                else parent.furniture
            )
        ),
        unseen=parent.unseen or is_hidden or tag in _IGNORED_TAGS,
        named_inline=tag not in _BLOCK_TAGS
        and (parent.named_inline or bool(own_reason)),
        article=parent.article or (number if is_article else 0),
        in_main=parent.in_main or is_main,
        in_link=tag == "a" or (parent.in_link and tag not in _BLOCK_TAGS),
    )


def _build_line_text(segments: list[tuple[bool, str]]) -> str:
    """Join text segments into a line, dropping inline boilerplate unless it is part of a sentence."""
    runs = [
        (is_boilerplate, "".join(text for _, text in run))
        for is_boilerplate, run in groupby(segments, lambda x: x[0])
    ]
    padded_texts = ["", *(text.strip() for _, text in runs), ""]
    parts = []
    for (is_boilerplate, text), prev_text, next_text in zip(
        runs, padded_texts, padded_texts[2:]
    ):
        is_standalone = prev_text[-1:] in ".!?" and (
            not next_text or next_text[0].isupper()
        )
        parts.append(" " if is_boilerplate and is_standalone else text)
    return " ".join("".join(parts).split())


class _HtmlLineParser(HTMLParser):
    """Parses a page into ``lines``, ignoring the class and id of elements whose numbers are in ``unnamed``.

    ``buried`` counts, per article, the characters classified as boilerplate based only on a class or id.
    """

    def __init__(self, html: str, unnamed: Collection[int] = ()):
        super().__init__()
        self.lines: list[_Line] = []
        self.buried: Counter[int] = Counter()
        self._unnamed, self._parents = unnamed, [0]
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[bool, str]] = []
        self._only_links = True
        self.feed(html)
        self.close()
        self._end_line()

    def lineage(self, number: int) -> set[int]:
        """Return the numbers of an element and all its ancestors."""
        numbers = set()
        while number:
            numbers.add(number)
            number = self._parents[number]
        return numbers

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
        if tag in _BLOCK_TAGS and self._open[-1].block == "p":
            self.handle_endtag("p")
        if self._open[-1].block in _TAGS_CLOSED_BY_SIBLING.get(tag, ()):
            self.handle_endtag(self._open[-1].block)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            number = len(self._parents)
            self._parents.append(parent.number)
            self._open.append(
                _create_element(
                    parent, number, tag, dict(attrs), number not in self._unnamed
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append((element.named_inline, data))
            self._only_links = self._only_links and (
                element.in_link or not data.strip(" \t\r\n|·•")
            )

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def _end_line(self) -> None:
        if self._pieces and (text := _build_line_text(self._pieces)):
            element = self._open[-1]
            self.lines.append(
                _Line(text, self._kind(element), element.in_main, element.block == "h1")
            )
            if element.article and element.furniture == "name":
                self.buried[element.article] += len(text)
        self._pieces, self._only_links = [], True

    def _kind(self, element: _Element) -> int:
        if element.furniture:
            return FURNITURE
        is_menu_entry = self._only_links and element.block not in _PROSE_TAGS - {"li"}
        if element.article:
            return (
                ARTICLE_PROSE
                if element.block in _PROSE_TAGS and not is_menu_entry
                else IN_ARTICLE
            )
        return FURNITURE if is_menu_entry else UNMARKED
