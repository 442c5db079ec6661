"""Extract the visible text lines of an HTML page, each annotated with its structural context."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_ROOT_TAGS = frozenset("body html main".split())
_CONTAINER_TAGS = frozenset(
    "address article center details div dl fieldset figure ol section summary table tr ul".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS | _BOILERPLATE_TAGS | _ROOT_TAGS | _CONTAINER_TAGS | {"br", "hr"}
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, and keywords that mark a name as a layout modifier instead.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo related
    replies share sidebar social sponsor sponsored subscribe
    """.split())
_LAYOUT_KEYWORDS = frozenset("has no with without".split())

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_NAME_TOKEN_PATTERN = re.compile(r"[a-z]+")


class Line(NamedTuple):
    text: str
    # The enclosing block's tag, its parent's ID (shared by siblings), and a hash of its tag path.
    tag: str
    parent: int
    path: int
    is_furniture: bool
    # 2 inside an article element, 1 elsewhere inside a main element, otherwise 0.
    landmark: int
    is_links: bool

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS


class _OpenElement(NamedTuple):
    name: str = ""
    serial: int = 0
    block: str = ""
    parent: int = 0
    path: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_unseen: bool = False
    is_link: bool = False
    landmark: int = 0


def extract_text_lines(html: str) -> list[Line]:
    """Return one line per run of text between block tags, with entities decoded and whitespace collapsed.

    The title is emitted as a boilerplate line. Unclosed and unmatched tags are tolerated, and parsing takes linear time.
    """
    parser, pos = _ParserState(), 0
    while tag_match := _TAG_PATTERN.search(html, pos):
        parser.add_text(html[pos : tag_match.start()])
        pos = tag_match.end()
        is_end_tag, name, attributes = tag_match.groups("")
        name = name.lower()
        if is_end_tag:
            parser.close(name)
        elif name in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
            if name == "title" and end_match:
                parser.add_title(html[pos : end_match.start()])
            pos = end_match.end() if end_match else len(html)
        elif name:
            parser.open(name, attributes, serial=pos)
    parser.add_text(html[pos:])
    parser.end_line()
    return parser.lines


class _ParserState:
    """Tracks the completed lines, the text buffer for the current line, and the stack of open elements."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._parts: list[str] = []
        self._has_plain_words = False
        self._stack = [_OpenElement()]
        self._open_names: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_unseen:
            self._parts.append(text := _decode_entities(text))
            self._has_plain_words |= not self._stack[-1].is_link and any(
                map(str.isalnum, text)
            )

    def add_title(self, text: str) -> None:
        if text := " ".join(_decode_entities(text).split()):
            self.lines.append(
                Line(
                    text,
                    "title",
                    parent=0,
                    path=0,
                    is_furniture=True,
                    landmark=0,
                    is_links=False,
                )
            )

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._stack[-1]
            # An article's header also counts as boilerplate, except for its headings.
            is_boilerplate = (
                element.is_furniture
                or element.is_header
                and element.block not in _HEADING_TAGS
            )
            is_link_only = not self._has_plain_words and any(map(str.isalnum, text))
            self.lines.append(
                Line(
                    text,
                    element.block,
                    element.parent,
                    element.path,
                    is_boilerplate,
                    element.landmark,
                    is_link_only,
                )
            )
        self._parts, self._has_plain_words = [], False

    def open(self, name: str, attributes: str, serial: int) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block:
            self.end_line()
            while name != "br" and (
                (block := self._stack[-1].block) == "p"
                or block in _IMPLICITLY_CLOSED_TAGS.get(name, ())
            ):
                self.close(block)
        if name in _VOID_TAGS or name in _NON_TEXT_TAGS and attributes.endswith("/"):
            return

        enclosing = self._stack[-1]
        keywords, is_hidden = (
            _parse_attributes(attributes)
            if attributes and name not in _ROOT_TAGS
            else (frozenset(), False)
        )
        is_header = name == "header" or "header" in keywords
        is_boilerplate = not keywords.isdisjoint(_BOILERPLATE_KEYWORDS) or (
            not enclosing.landmark if is_header else name in _BOILERPLATE_TAGS
        )
        self._stack.append(
            _OpenElement(
                name,
                serial=serial if is_block else enclosing.serial,
                block=name if is_block else enclosing.block,
                parent=enclosing.serial if is_block else enclosing.parent,
                path=(
                    hash((enclosing.path, name, keywords))
                    if is_block
                    else enclosing.path
                ),
                is_furniture=is_boilerplate
                and is_block
                or enclosing.is_furniture
                and name != "main",
                is_header=is_header and is_block or enclosing.is_header,
                is_unseen=is_boilerplate
                and not is_block
                or is_hidden
                or name in _NON_TEXT_TAGS
                or enclosing.is_unseen,
                is_link=name == "a" or enclosing.is_link,
                landmark=max(
                    enclosing.landmark, 2 if name == "article" else int(name == "main")
                ),
            )
        )
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        while self._open_names[name]:
            if self._stack[-1].name in _BLOCK_TAGS:
                self.end_line()
            closed_name = self._stack.pop().name
            self._open_names[closed_name] -= 1
            if closed_name == name:
                break


def _decode_entities(text: str) -> str:
    # Python rejects integer strings with thousands of digits, and such references are not valid code points anyway.
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    keywords, is_hidden = set(), False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name in ("class", "id", "role"):
            for tokens in map(_NAME_TOKEN_PATTERN.findall, value.split()):
                keywords.update(tokens if _LAYOUT_KEYWORDS.isdisjoint(tokens) else ())
        is_hidden |= (
            name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE_PATTERN.search(value))
        )
    return frozenset(keywords), is_hidden
