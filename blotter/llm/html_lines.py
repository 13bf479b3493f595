"""Extract visible text lines from HTML and classify each line's role from its markup."""

import html
import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class LineRole(IntEnum):
    """FURNITURE is boilerplate or text outside the article; PROSE is marked up as article text."""

    FURNITURE = 0
    UNDECLARED = 1
    PROSE = 2


class Line(NamedTuple):
    text: str
    role: LineRole


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags by category.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "p li dt dd blockquote pre td th caption figcaption"
)
_BOILERPLATE_TAGS = _name_set("nav aside footer form dialog menu")
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _name_set(
        "html head body main article section header div ul ol dl table thead tbody tfoot tr "
        "figure address details summary fieldset legend center hgroup hr"
    )
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "script style title textarea noscript iframe noembed noframes"
)
_INVISIBLE_TAGS = _name_set(
    "template svg canvas object audio video select button datalist"
)
_SIBLING_TAGS = {
    tag: group
    for group in map(_name_set, ("li", "dt dd", "td th", "tr"))
    for tag in group
}
_CONTAINER_TAGS = _name_set("ul ol menu dl table")

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo "
    "sidebar complementary widget related share sharing social newsletter subscribe "
    "cookie cookies consent notice alert popup modal dialog comment comments"
)

# Names with these prefixes describe the surrounding layout or topic, not the element itself.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?:[^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

_PAGE, _MAIN, _ARTICLE = range(3)

# An <article> or <main> with no <h1> and less than this fraction of the text counts as a teaser.
_MIN_ARTICLE_FRACTION = 0.25


class _ElementContext(NamedTuple):
    """Parser state that text inherits from its enclosing elements."""

    tag: str = ""
    block_depth: int = 0
    scope: int = _PAGE
    prose_tag: str = ""
    invisible: bool = False
    furniture: bool = False
    in_header: bool = False

    def is_content(self) -> bool:
        """Return whether the text is content. Inside a header, only article headings qualify."""
        is_article_heading = self.scope != _PAGE and self.prose_tag in _HEADING_TAGS
        return not self.furniture and (is_article_heading or not self.in_header)


def extract_lines(markup: str | None) -> list[Line]:
    """Return one line per block in page order, with entities decoded and whitespace collapsed."""
    blocks = _HtmlScanner().scan(markup or "")
    content = [(text, context) for text, context in blocks if context.is_content()]
    scope = next(
        scope for scope in (_ARTICLE, _MAIN, _PAGE) if _contains_article(content, scope)
    )
    has_title = any(c.prose_tag == "h1" and c.scope >= scope for _, c in content)

    def classify_line(context: _ElementContext) -> LineRole:
        in_article = (
            context.scope >= scope or context.prose_tag == "h1" and not has_title
        )
        if not (in_article and context.is_content()):
            return LineRole.FURNITURE
        return (
            LineRole.PROSE
            if context.scope != _PAGE and context.prose_tag
            else LineRole.UNDECLARED
        )

    return [Line(text, classify_line(context)) for text, context in blocks]


def _contains_article(content: list[tuple[str, _ElementContext]], scope: int) -> bool:
    scoped_lines = [
        (text, context) for text, context in content if context.scope >= scope
    ]
    if any(context.prose_tag == "h1" for _, context in scoped_lines):
        return True
    scoped_chars, total_chars = (
        sum(len(text) for text, _ in lines) for lines in (scoped_lines, content)
    )
    return scoped_chars >= _MIN_ARTICLE_FRACTION * total_chars


def _parse_attribute_hints(attributes: str) -> tuple[frozenset[str], bool, str]:
    """Return an element's class, id and role keywords, whether it is hidden, and its role."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    filtered_names = " ".join(
        name for name in names if not _MODIFIER_PREFIX_PATTERN.match(name)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        frozenset(re.findall("[a-z]+", filtered_names)),
        is_hidden,
        values.get("role", ""),
    )


# Attributes can contain entire inline images, so only short attribute strings are cached.
_cached_attribute_hints = lru_cache(maxsize=4096)(_parse_attribute_hints)
_MAX_CACHED_ATTRIBUTES_LENGTH = 256


class _HtmlScanner:
    """Scanner that tracks open elements and tolerates missing end tags as a browser does."""

    def __init__(self):
        self._stack = [_ElementContext()]
        self._depths: defaultdict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._only_links = True
        self._blocks: list[tuple[str, _ElementContext]] = []

    def scan(self, markup: str) -> list[tuple[str, _ElementContext]]:
        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
        self._add_text(markup[position:])
        self._end_line()
        return self._blocks

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].invisible:
            self._pieces.append(html.unescape(text))
            self._only_links &= self._depths["a"][-1] > 0 or not text.strip(
                " \t\r\n|·/"
            )

    def _end_line(self) -> None:
        if not self._pieces:
            return
        context = self._stack[-1]
        if (
            self._only_links
            and context.scope == _PAGE
            and context.prose_tag not in _HEADING_TAGS
        ):
            context = context._replace(furniture=True)
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append((text, context))
        self._pieces, self._only_links = [], True

    def _open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block or tag == "br":
            self._end_line()
        if is_block:
            self._close_implied(tag)
        is_self_closing = not is_block and f" {attributes}".endswith(('"/', "'/", " /"))
        if tag in _VOID_TAGS or is_self_closing:
            return
        parent, depth = self._stack[-1], len(self._stack)
        parse_hints = (
            _cached_attribute_hints
            if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
            else _parse_attribute_hints
        )
        keywords, is_hidden, role = parse_hints(
            "" if tag in ("html", "body", "main") else attributes
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        )
        is_main = "main" in (tag, role)
        self._depths[tag].append(depth)
        self._stack.append(
            _ElementContext(
                tag,
                depth if is_block else parent.block_depth,
                (
                    _ARTICLE
                    if "article" in (tag, role)
                    else max(parent.scope, _MAIN * is_main)
                ),
                tag if tag in _PROSE_TAGS else parent.prose_tag,
                parent.invisible
                or is_hidden
                or tag in _INVISIBLE_TAGS
                or is_boilerplate
                and not is_block,
                is_boilerplate and is_block or parent.furniture and not is_main,
                parent.in_header
                or is_block
                and (tag == "header" or "header" in keywords),
            )
        )

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: a block closes <p>; an item or cell closes its open sibling."""
        self._pop_to(self._depths["p"][-1])
        if tag in _SIBLING_TAGS:
            sibling_depth = max(self._depths[name][-1] for name in _SIBLING_TAGS[tag])
            if sibling_depth and sibling_depth > max(
                self._depths[name][-1] for name in _CONTAINER_TAGS
            ):
                self._pop_to(sibling_depth)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._pop_to(depth)
        elif depth > self._stack[-1].block_depth or self._stack[depth].invisible:
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        """Close the element at `depth` and its descendants. Depth 0 is a no-op."""
        while depth and len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
