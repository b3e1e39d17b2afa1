"""Parse HTML into visible text lines, one per block, and select the article content."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: inline elements, prose blocks, void elements,
# and elements that contain no article text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Tags, and keywords in roles, class names and IDs, that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
ADVERT_PATTERN = re.compile(r"ads?|ad(box|slot|unit)|\w*(advert|promo|sponsor)\w*")
BOILERPLATE_PATTERN = re.compile(
    rf"{ADVERT_PATTERN.pattern}|alert|aside|complementary|contentinfo|copyright|gdpr|modal|\w*nav"
    r"|nav(bar|igation)|replies|reply|share|sharing|social|toolbar|topbar|\w*(banner|breadcrumb"
    r"|comment(?!ar)|consent|cookie|dialog(?!ue)|footer|masthead|menu|newsletter|notice|pagination"
    r"|popup|related|sidebar|subscribe)\w*"
)

# Keywords that identify article content, and qualifiers that indicate a state or topic name.
ARTICLE_WORDS = frozenset("article entry post story".split())
ARTICLE_NAME_PATTERN = re.compile(
    r"article|(article|entry|post|story)[-_]*(body|content|text)"
)
QUALIFIERS = frozenset("category has no tag with without".split())

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# Content markup levels, from weakest to strongest. Marked content with less than
# MIN_MARKED_SHARE of the text is treated as a teaser.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
MIN_MARKED_SHARE = 0.2


@dataclass(eq=False)
class LayoutBox:
    """A layout element and its line range. Siblings with the same tag and class share ``kind``."""

    kind: tuple = ()
    start: int = 0
    end: float = math.inf


class Line(NamedTuple):
    """A text block and its position in the page."""

    text: str
    place: int
    box: LayoutBox
    mark: int
    is_headline: bool


class _ElementContext(NamedTuple):
    """State of an open element. ``furniture`` is its boilerplate depth, including itself."""

    box: LayoutBox
    tag: str = ""
    unseen: bool = False
    in_link: bool = False
    furniture: int = 0
    mark: int = UNMARKED


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in NAME_WORD_PATTERN.findall(name)}


def _is_boilerplate_name(name: str, content_level: int) -> bool:
    words = _split_name(name)
    is_page_header = (
        "header" in words and content_level == UNMARKED and not words & ARTICLE_WORDS
    )
    return not words & QUALIFIERS and (
        is_page_header or any(map(BOILERPLATE_PATTERN.fullmatch, words))
    )


def _enter_element(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None], position: int
) -> _ElementContext:
    box, _, is_hidden, in_link, boilerplate_depth, content_level = parent
    names, is_hidden = [], is_hidden or tag in NON_TEXT_TAGS
    if attributes and tag not in ("html", "body"):
        is_hidden |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        for attribute in ("class", "id", "role", "itemprop"):
            names += (attributes.get(attribute) or "").split()
    if tag in INLINE_TAGS:
        is_hidden |= any(
            ADVERT_PATTERN.fullmatch(word)
            for name in names
            for word in _split_name(name)
        )
        return _ElementContext(
            box,
            tag,
            is_hidden,
            in_link or "href" in attributes,
            boilerplate_depth,
            content_level,
        )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS or tag == "header" and content_level == UNMARKED
    )
    boilerplate_depth += is_boilerplate or any(
        _is_boilerplate_name(name, content_level) for name in names
    )
    if tag == "article" or any(
        ARTICLE_NAME_PATTERN.fullmatch(name.lower()) for name in names
    ):
        content_level = IN_ARTICLE
    elif tag == "main" or "main" in names:
        content_level = max(content_level, IN_MAIN)
    if tag not in PROSE_TAGS:
        box = LayoutBox((box, tag, attributes.get("class")), position)
    return _ElementContext(
        box, tag, is_hidden, in_link, boilerplate_depth, content_level
    )


class _LineReader(HTMLParser):
    """Groups text lines by boilerplate depth. An end tag also closes any unclosed descendants."""

    def __init__(self):
        super().__init__()
        self.lines: dict[int, list[Line]] = {}
        self._open = [_ElementContext(LayoutBox())]
        self._open_tags = Counter()
        self._pieces, self._place = [], 0
        self._has_link = self._has_own_words = False

    def end_line(self) -> None:
        if not self._pieces:
            return
        context = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        is_headline = self._open_tags["h1"] > 0
        allow_link_only = (
            is_headline or context.mark == IN_ARTICLE and not self._open_tags["li"]
        )
        if text and (self._has_own_words or not self._has_link or allow_link_only):
            line = Line(text, self._place, context.box, context.mark, is_headline)
            self.lines.setdefault(context.furniture, []).append(line)
        self._pieces, self._place = [], self._place + 1
        self._has_link = self._has_own_words = False

    def _pass(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in NON_TEXT_TAGS
            and not self._open[-1].unseen
        ):
            self.end_line()

    def handle_starttag(self, tag, attrs):
        self._pass(tag)
        if tag in ("p", "li") and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._open.append(
                _enter_element(self._open[-1], tag, dict(attrs), self._place)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._pass(tag)
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._pass(self._open[-1].tag)
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.box is not self._open[-1].box:
                closed.box.end = self._place

    def parse_marked_section(self, start, report=True):
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data):
        context = self._open[-1]
        if not context.unseen:
            self._pieces.append(data)
            self._has_link |= context.in_link
            self._has_own_words |= not context.in_link and any(map(str.isalnum, data))


def read_lines(html: bytes) -> list[Line]:
    """Parse HTML into lines, decoding character references and collapsing whitespace.

    Drops scripts, styles, hidden elements, boilerplate, and link-only lines in lists or outside a
    marked article. Marked content is kept if its enclosing boilerplate element, such as a form,
    wraps a marked headline or the whole page.
    """
    reader = _LineReader()
    decoded = html.decode("utf-8-sig", errors="replace")
    # The trailing space flushes buffered text. close() would also emit a truncated tag as text.
    reader.feed(OVERLONG_CHARREF_PATTERN.sub("\ufffd", decoded) + " ")
    reader.end_line()
    depths = sorted(reader.lines)
    headline_depths = (
        d
        for d in depths
        if any(line.mark and line.is_headline for line in reader.lines[d])
    )
    depth = next(headline_depths, min(depths, default=0))
    return [line for line in reader.lines.get(depth, ()) if line.mark or not depth]


def _count_chars(lines: Sequence[Line]) -> int:
    return sum(len(line.text) for line in lines)


def _select_body_lines(lines: Sequence[Line]) -> list[Line]:
    for content_level in (IN_ARTICLE, IN_MAIN):
        marked = [line for line in lines if line.mark >= content_level]
        has_headline = any(line.is_headline for line in marked)
        if has_headline or _count_chars(marked) >= MIN_MARKED_SHARE * _count_chars(
            lines
        ):
            return marked
    scores = Counter()
    headline_boxes = {line.box for line in lines if line.is_headline}
    for line in lines:
        follows_headline = line.box in headline_boxes and not line.is_headline
        scores[line.box] += len(line.text) / (
            MIN_MARKED_SHARE if follows_headline else 1
        )
    best_kind = max(scores, key=scores.get).kind
    siblings = [box for box in scores if box.kind == best_kind]
    return [
        line for line in lines if siblings[0].start <= line.place < siblings[-1].end
    ]


def select_article_lines(lines: Sequence[Line]) -> list[Line]:
    """Return the article's headline and body lines.

    The body is the marked content, falling back to the highest-scoring layout box and its matching
    siblings. This removes unlabelled boilerplate that varies between pages, such as user comments.
    """
    if not lines:
        return []
    body = _select_body_lines(lines)
    if any(line.is_headline for line in body):
        return body
    return [line for line in lines if line.is_headline and line.place < body[0].place][
        -1:
    ] + body
