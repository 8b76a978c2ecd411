"""Split a web page into lines, one per block, using a streaming HTML parser.

Each line records its prose character count and tag count. Links and text marked up as boilerplate
(menus, adverts, comments and so on) do not count as prose.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple, Self

# HTML tags grouped by their role in the page layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body div main td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
        "footer form header hgroup hr html li menu nav ol p pre section summary table th tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
WRAPPER_TAGS = frozenset("article div form section".split())
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Keywords in a class, id or role that mark an article, to tell its header from the site header.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*((reader )?comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.I,
)
_WORD_IN_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as "has-sidebar" that describe a state or topic rather than the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_UNFINISHED_MARKUP = re.compile("<[!/?a-zA-Z]")
# Numeric character references too long for `int` to parse. They are not valid code points anyway.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,}")

# Link density at which a line is treated as a link rather than prose.
LINK_SHARE = 0.8
# A form or "sidebar" around the headline is a page wrapper if it exceeds this fraction of the prose.
FRAME_SHARE = 0.75


class Line(NamedTuple):
    """The text of a `block`, with its prose character count and tag count."""

    text: str
    prose: int
    tags: int
    block: str


@dataclass
class Element:
    """An HTML element with its line range and the state inherited by its children."""

    tag: str
    css_class: str = ""
    start: int = 0
    end: int = 0
    is_content: bool = True
    in_article: bool = False
    in_link: bool = False
    block: str = ""
    number: int = 0
    paragraphs: int = 0
    prose_before: int = 0


class LineParser(HTMLParser):
    """Collects a page's lines and container elements from parser events without building a DOM.

    Elements are numbered in document order. `wrappers` identifies those enclosing the first h1, and
    `trusted` elements count as content regardless of their tag or attributes. `headline` is the
    line index of the first h1 in content. `prose` is the prose character count, and `has_article`
    is true if an article or main element contains prose.
    """

    def __init__(self, trusted: Collection[int] = ()):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.regions: list[Element] = []
        self.headline: int | None = None
        self.wrappers: set[int] | None = None
        self.prose, self.has_article = 0, False
        self._in_headlined_article = False
        self._last_prose_block = ""
        self._trusted, self._numbers = trusted, count(1)
        self._open = [Element("page")]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def read(self, html: str) -> Self:
        self.feed(_OVERLONG_CHAR_REF.sub("&#0", html))
        self.close()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            block = self._open[-1].block
            if (block == "p" and tag != "br") or (
                block == tag and tag in SIBLING_CLOSED_TAGS
            ):
                self._close(block)
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        element = self._new_element(tag, {name: value or "" for name, value in attrs})
        if tag == "h1" and self.wrappers is None:
            self.wrappers = {
                ancestor.number
                for ancestor in self._open
                if ancestor.tag in WRAPPER_TAGS
            }
        if tag == "h1" and self.headline is None and element.is_content:
            self.headline = element.start
            self._in_headlined_article = self._open_tags["article"] > 0
        self._open[-1].paragraphs += tag == "p"
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_content:
            self._parts.append(data)
            if element.in_link and element.block not in HEADING_TAGS:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises an error on an unknown keyword."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if _UNFINISHED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self.regions.append(Element("page", end=len(self.lines)))

    def _new_element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        keywords = _extract_keywords(tag, attributes)
        is_article = tag in ("article", "main") or not keywords.isdisjoint(
            ARTICLE_KEYWORDS
        )
        element = Element(
            tag,
            attributes.get("class", ""),
            start=len(self.lines),
            in_article=parent.in_article or is_article,
            in_link="href" in attributes if tag == "a" else parent.in_link,
            block=tag if tag in BLOCK_TAGS else parent.block,
            number=next(self._numbers),
            prose_before=self.prose,
        )
        if tag != "main" and element.number not in self._trusted:
            is_visible = parent.is_content and not _is_hidden(attributes)
            element.is_content = is_visible and self._may_be_content(element, keywords)
        return element

    def _may_be_content(self, element: Element, keywords: set[str]) -> bool:
        if element.tag in BOILERPLATE_TAGS or not keywords.isdisjoint(
            BOILERPLATE_KEYWORDS
        ):
            return False
        if element.tag == "article" and self._in_headlined_article:
            # By HTML convention, a nested article after the outer article's paragraphs is a comment.
            return self._last_prose_block in HEADING_TAGS
        return element.in_article or not (
            element.tag == "header" or "header" in keywords
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed descendants."""
        while True:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._in_headlined_article &= self._open_tags["article"] > 0
            if element.tag in CONTAINER_TAGS:
                element.end = len(self.lines)
                self.regions.append(element)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        words = "".join(self._parts).split()
        if words or self._tags:
            total_chars = sum(map(len, words))
            prose_chars = (
                total_chars - self._link_chars
                if self._link_chars < LINK_SHARE * total_chars
                else 0
            )
            self._add(
                Line(" ".join(words), prose_chars, self._tags, self._open[-1].block)
            )
        self._parts, self._link_chars, self._tags = [], 0, 0

    def _add(self, line: Line) -> None:
        if self._opens_comments(line):
            self._open[-2].is_content, line = False, line._replace(text="", prose=0)
        self.lines.append(line)
        if line.prose:
            self.prose, self._last_prose_block = self.prose + line.prose, line.block
            self.has_article |= self._open_tags["article"] + self._open_tags["main"] > 0

    def _opens_comments(self, line: Line) -> bool:
        """Check for a heading such as "3 comments" that starts an element after earlier prose."""
        return (
            self._open[-1].tag in HEADING_TAGS
            and len(self.lines) != self.headline
            and 0 < self.prose == self._open[-2].prose_before
            and _COMMENTS_HEADING.fullmatch(line.text) is not None
        )


def parse_page(html: str) -> LineParser:
    """Parse a page, reparsing if its content is wrapped in a form or a sidebar-named element."""
    page = LineParser().read(html)
    if page.headline is not None or page.has_article or not page.wrappers:
        return page
    reparsed = LineParser(trusted=page.wrappers).read(html)
    return (
        reparsed if reparsed.prose - page.prose > FRAME_SHARE * reparsed.prose else page
    )


def _extract_keywords(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the lowercase keywords in an element's class, id and role that identify its purpose."""
    if not attributes or tag in ("html", "body"):
        return set()
    # Ignore heading ids, which are slugs of the heading text and can contain any word.
    attribute_names = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    attribute_text = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(attributes.get(name, "") for name in attribute_names)
    )
    return set(map(str.lower, _WORD_IN_NAME.findall(attribute_text)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
