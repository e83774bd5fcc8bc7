"""Parse a web page into text blocks, each associated with its tag path."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr q"
    " rp rt ruby s samp script select small span strike strong style sub sup svg time tt u"
    " var".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe label noscript object script select style svg template textarea"
    " title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_ARTICLE_TAGS = {"article", "main"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd details dl dt figcaption figure li ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs"
    " byline comment comments complementary consent contentinfo cookie cookies copyright dialog"
    " disclaimer disqus footer gdpr header legal masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo recommended related replies reply share sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)

# Classes such as "has-comments" or "tag-social" describe an element without identifying its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|topic|with|without)[-_]\S*"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """A block-level element, indexed in document order so its subtree is a contiguous range."""

    def __init__(
        self, tag: str, path: int, number: int, parent: Element | None
    ) -> None:
        self.tag = tag
        self.path = path
        self.parent = parent
        self.first = self.last = number
        self.article = self if tag in _ARTICLE_TAGS else parent and parent.article
        self.is_furniture = self.is_named_furniture = self.is_header = False
        self.holds_main = tag == "main"
        self.holds_title = tag == "h1"
        self.characters = 0

    def holds(self, other: Element) -> bool:
        return self.first <= other.first <= self.last

    def hosts(self) -> Iterator[Element]:
        """Yield the ancestors reached by walking up through prose tags such as lists and tables."""
        element = self
        while element.tag in _PROSE_TAGS:
            element = element.parent
            yield element


class Block(NamedTuple):
    """The text between block-level tags, with its count of link characters."""

    text: str
    linked: int
    element: Element


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    is_hidden: bool = False
    is_link: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in document order, excluding boilerplate."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    _mark_boilerplate(parser.elements)
    return [block for block in parser.blocks if not block.element.is_furniture]


def _mark_boilerplate(elements: list[Element]) -> None:
    """Flag elements in menus, ads and similar. Boilerplate names on page wrappers are ignored."""
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        parent.last = max(parent.last, element.last)
        parent.characters += element.characters
        parent.holds_main |= element.holds_main
        parent.holds_title |= element.holds_title
    for element in descendants:
        has_most_content = (
            element.holds_title and 2 * element.characters > root.characters
        )
        is_wrapper = (
            element.tag in ("html", "body") or element.holds_main or has_most_content
        )
        is_boilerplate = element.tag in _BOILERPLATE_TAGS or (
            element.is_named_furniture and not is_wrapper
        )
        is_title = element.tag == "h1" and element.article and element.parent.is_header
        ancestor = element.parent.parent if is_title else element.parent
        element.is_furniture = is_boilerplate or ancestor.is_furniture


def _extract_element_names(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's class, role and id.

    A heading's id usually repeats its text, so it counts only if all its words are boilerplate names.
    """
    id_words = _split_name_words(attributes.get("id", ""))
    names = _split_name_words(
        f"{attributes.get('class', '')} {attributes.get('role', '')}"
    )
    return (
        names
        if tag in _HEADING_TAGS and not id_words <= _BOILERPLATE_NAMES
        else names | id_words
    )


def _split_name_words(attribute_value: str) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            _DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_value)
        )
    }


def _get_style_name(tag: str, attributes: dict[str, str]) -> str:
    """Return the class or id that distinguishes an element in a tag path (empty for paragraphs)."""
    if tag == "div" and "class" not in attributes:
        return attributes.get("id", "").rstrip("0123456789")
    return "" if tag == "p" else attributes.get("class", "")


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, 0, None)]
        self._paths: dict[tuple[int, str, str], int] = {}
        self._stack = [_OpenTag("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._is_after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or (tag == "br" and self._is_after_break):
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._is_after_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        is_code = tag in _INLINE_TAGS and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        names = set() if is_code else _extract_element_names(tag, attributes)
        has_boilerplate_name = tag == "form" or not names.isdisjoint(_BOILERPLATE_NAMES)
        if tag in _INLINE_TAGS:
            element = self._stack[-1].element
        else:
            element = self._start_element(tag, _get_style_name(tag, attributes))
            element.is_named_furniture, element.is_header = (
                has_boilerplate_name,
                "header" in {tag, *names},
            )
        parent = self._stack[-1]
        is_hidden = (
            parent.is_hidden
            or tag in _NON_TEXT_TAGS
            or (has_boilerplate_name and tag in _INLINE_TAGS)
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._stack.append(
            _OpenTag(tag, element, is_hidden, parent.is_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self.end_block()
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            self._is_after_break &= data.isspace()
            self._linked += len(data.strip()) * self._stack[-1].is_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._stack[-1].is_hidden:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].element
            element.characters += len(text)
            self.blocks.append(Block(text, min(self._linked, len(text)), element))
        self._pieces, self._linked = [], 0

    def _start_element(self, tag: str, style: str) -> Element:
        self.end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | (
            set() if self._stack[-1].is_hidden else {"p"}
        )
        while self._stack[-1].element.tag in tags_to_close:
            self._pop()
        parent = self._stack[-1].element
        path = self._paths.setdefault((parent.path, tag, style), len(self._paths) + 1)
        self.elements.append(Element(tag, path, len(self.elements), parent))
        return self.elements[-1]

    def _pop(self) -> str:
        tag = self._stack[-1].tag
        if tag not in _INLINE_TAGS:
            self.end_block()
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag
