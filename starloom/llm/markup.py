"""Extract the text lines of an HTML page and classify each one based on the page's markup.

Malformed HTML is accepted: unmatched end tags are ignored, and unclosed elements end with their parent or the page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Line roles: boilerplate, unknown, or article content.
FURNITURE, UNMARKED, ARTICLE = range(3)

# Elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose end tag may be omitted before a sibling with the same tag.
_LIST_ITEM_ELEMENTS = frozenset("dd dt li td th tr".split())
# Elements that never contain article content.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Tokens in a class or id that suggest boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_BOILERPLATE_ROLE_PATTERN = re.compile(
    "alert|banner|complementary|contentinfo|dialog|menu|navigation|search"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class PageLines(NamedTuple):
    """A page's text lines and the role of each line."""

    lines: list[str]
    roles: list[int]


@dataclass
class _Element:
    name: str
    first_line: int
    end_line: int = 0
    furniture: bool = False
    # Set for inline boilerplate, such as a button, whose text is omitted from the line.
    silent: bool = False
    suspect: bool = False
    # The main-content tags (h1, main) found on this element or its descendants.
    landmarks: set[str] = field(default_factory=set)


class _PageParser:
    """Splits a page into ``lines`` and records the line range of each element in ``blocks``."""

    def __init__(self, html: str):
        self.lines = []
        self.is_link = []
        self.is_furniture = []
        self.blocks = []
        self._open = [_Element("", 0)]
        self._depth = Counter()
        self._parts, self._has_plain_text = [], False
        position = 0
        for tag in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : tag.start()])
            position = tag.end()
            if tag["end"]:
                self._close(tag["name"].lower())
            elif tag["name"]:
                self._start(tag["name"].lower(), tag["attributes"].lower())
        self._add_text(html[position:])
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].name)

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].silent:
            self._parts.append(unescape(text))
            self._has_plain_text |= not self._depth["a"] and any(
                map(str.isalnum, self._parts[-1])
            )

    def _end_line(self) -> None:
        if line := " ".join("".join(self._parts).split()):
            self.lines.append(line)
            self.is_furniture.append(self._open[-1].furniture)
            self.is_link.append(
                not self._has_plain_text
                and not self._depth["h1"]
                and any(map(str.isalnum, line))
            )
        self._parts, self._has_plain_text = [], False

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self._end_line()
            self._close("p")
            if name in _LIST_ITEM_ELEMENTS and self._open[-1].name == name:
                self._close(name)
        if (
            name in _VOID_ELEMENTS
            or attributes.endswith("/")
            and name not in _BLOCK_ELEMENTS
            and name != "a"
        ):
            self._add_text(" " if name == "br" else "")
            return
        attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes))
        tokens = (
            set(re.findall("[a-z]+", f"{attrs.get('class', '')} {attrs.get('id', '')}"))
            if attrs
            else set()
        )
        # Inside an article, a header contains the headline and a nested article is a reader comment.
        excluded_tag = "article" if self._depth["article"] else "header"
        is_flagged = (
            name in _BOILERPLATE_ELEMENTS
            or name == excluded_tag
            or bool(attrs)
            and _has_boilerplate_attributes(attrs)
        )
        is_suspect = (
            name == "form"
            or not tokens.isdisjoint(_BOILERPLATE_NAMES)
            or excluded_tag == "header" in tokens
        )
        is_boilerplate = self._open[-1].furniture or is_flagged
        skip_text = self._open[-1].silent or is_flagged and name not in _BLOCK_ELEMENTS
        self._open.append(
            _Element(
                name,
                len(self.lines),
                furniture=is_boilerplate,
                silent=skip_text,
                suspect=is_suspect,
            )
        )
        self._depth[name] += 1

    def _close(self, name: str) -> None:
        while self._depth[name]:
            element = self._open[-1]
            if element.name in _BLOCK_ELEMENTS:
                self._end_line()
                self.blocks.append(element)
            element.end_line = len(self.lines)
            if (
                element.name in ("h1", "main")
                and not element.furniture
                and element.end_line > element.first_line
            ):
                element.landmarks.add(element.name)
            self._depth[self._open.pop().name] -= 1
            self._open[-1].landmarks |= element.landmarks
            if element.name == name:
                return


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    role_match = _BOILERPLATE_ROLE_PATTERN.search(attributes.get("role", ""))
    return "hidden" in attributes or bool(
        role_match or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def parse_page_lines(html: str | None) -> PageLines:
    """Parse a page into one line per block, decoding character references and collapsing whitespace.

    Scripts and styles are skipped. ``FURNITURE`` (boilerplate) covers hidden content and anything whose tag, role,
    class or id marks it as navigation, an ad, a notice, a form or a comment. If the page marks up its article, the
    article and its headline are ``ARTICLE`` and the rest is boilerplate. Otherwise only headlines are ``ARTICLE``;
    link-only lines are boilerplate, as is anything outside a container holding the headline and most of the text.
    """
    page = _PageParser(html or "")
    is_content = [not is_boilerplate for is_boilerplate in page.is_furniture]

    def find_dominant_blocks() -> list[_Element]:
        """Return the blocks that contain more than half of the content text, innermost first."""
        char_offsets = [
            0,
            *accumulate(len(line) * keep for line, keep in zip(page.lines, is_content)),
        ]
        return [
            block
            for block in page.blocks
            if 2 * (char_offsets[block.end_line] - char_offsets[block.first_line])
            > char_offsets[-1]
        ]

    def line_range(block: _Element) -> range:
        return range(block.first_line, block.end_line)

    # A class such as "with-sidebar" on a page-level wrapper doesn't make its text boilerplate.
    wrapper_ids = {id(block) for block in find_dominant_blocks() if block.landmarks}
    for block in page.blocks:
        if block.suspect and id(block) not in wrapper_ids:
            is_content[block.first_line : block.end_line] = [False] * len(
                line_range(block)
            )

    landmark_blocks = [
        block
        for block in page.blocks
        if block.landmarks and any(is_content[i] for i in line_range(block))
    ]
    dominant_blocks = find_dominant_blocks()
    articles = [
        block for block in landmark_blocks + dominant_blocks if block.name == "article"
    ]
    headlines = [block for block in landmark_blocks if block.name == "h1"]
    if articles:
        preceding_headlines = [
            block for block in headlines if block.end_line <= articles[0].first_line
        ]
        article_blocks, unmarked_range = (
            [articles[0]]
            if articles[0].landmarks
            else [*preceding_headlines[-1:], articles[0]]
        ), range(0)
    else:
        container_ranges = [
            line_range(block)
            for block in dominant_blocks
            if block.landmarks and block.name in ("div", "main", "td")
        ]
        unmarked_range = next(
            (lines for lines in container_ranges if len(lines) > 1),
            range(len(is_content)),
        )
        article_blocks = [
            block for block in headlines if block.first_line in unmarked_range
        ]
    roles = {
        i: UNMARKED for i in unmarked_range if is_content[i] and not page.is_link[i]
    }
    roles |= {
        i: ARTICLE
        for block in article_blocks
        for i in line_range(block)
        if is_content[i]
    }
    return PageLines(
        page.lines, [roles.get(i, FURNITURE) for i in range(len(is_content))]
    )
