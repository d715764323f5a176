"""Lenient HTML parser that tokenizes pages, including malformed ones, for template inference.

A token is an opening tag, a closing tag or a text block, combined with its role (its element path from the root). The
same tag or text at two different paths therefore produces two different tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

RAW_TEXT_END_PATTERNS = {
    tag: re.compile(f"</{tag}(?![^\\s/>])[^>]*>?|\\Z", re.I)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
BREAK_TAGS = {"html", "head", "body", "hr"}
BOILERPLATE_BLOCK_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
WIDGET_TAGS = {
    "button",
    "select",
    "label",
    "svg",
    "template",
    "object",
    "audio",
    "video",
    "canvas",
}
BOILERPLATE_TAGS = BOILERPLATE_BLOCK_TAGS | WIDGET_TAGS
CONTAINER_TAGS = BOILERPLATE_BLOCK_TAGS | {
    "div",
    "main",
    "article",
    "section",
    "center",
    "table",
    "tbody",
    "tr",
    "td",
}
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | {
        *(
            "p",
            "pre",
            "blockquote",
            "address",
            "figure",
            "figcaption",
            "details",
            "summary",
            "fieldset",
            "hgroup",
        ),
        *("ul", "ol", "li", "dl", "dt", "dd", "caption", "thead", "tfoot", "th"),
    }
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = {
    *(
        "nav",
        "navbar",
        "navigation",
        "menu",
        "menubar",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "pager",
        "toolbar",
    ),
    *("header", "masthead", "topbar", "footer", "contentinfo", "copyright"),
    *(
        "sidebar",
        "aside",
        "complementary",
        "widget",
        "related",
        "recommended",
        "share",
        "sharing",
        "social",
    ),
    *(
        "notice",
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "popup",
        "modal",
        "dialog",
        "alert",
    ),
    *(
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "banner",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *("form", "search", "login", "signup", "newsletter", "subscribe"),
    *("comment", "comments", "replies", "discussion"),
}
# Modifier classes such as 'has-sidebar' or 'tag-social' do not identify an element, so keyword matching skips them.
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``role`` doubles as its opening token, and ``furniture`` flags boilerplate markup."""

    tag: str
    name: str
    role: int
    parent: "Element | None"
    furniture: bool = False
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True)
class TextBlock:
    """The text between two block-level tags. ``prose`` is its prose length: the number of non-link characters."""

    element: Element
    text: str
    prose: int
    token: int


class ParsedPage:
    """A page's ``elements``, ``blocks`` and ``tokens`` in document order. Boilerplate text appears only as tokens."""

    def __init__(self, html: str):
        self.root = Element("", "", 0, None)
        self.elements, self.blocks, self.tokens = [self.root], [], [self.root.role]
        self._element = self.root
        self._open = []
        self._open_tags = Counter()
        self._siblings = Counter()
        self._parts = []
        self._link_chars = 0
        self._muted = 0

        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._close(tag)
            elif tag in RAW_TEXT_END_PATTERNS and not match[3].endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, match[3])
        self._add_text(html[position:])
        while self._open:
            self._pop()
        self._end_block()
        self.blocks = self._outside_furniture()

    def prose_under(self, blocks: list[TextBlock]) -> Counter:
        """Sum the prose length of the given blocks over each element's subtree."""
        prose_chars = Counter()
        for block in blocks:
            prose_chars[block.element] += block.prose
        for element in self.elements[:0:-1]:
            prose_chars[element.parent] += prose_chars[element]
        return prose_chars

    def _outside_furniture(self) -> list[TextBlock]:
        """Return the blocks outside boilerplate elements.

        A form or 'sidebar-layout' wrapping the whole article is not boilerplate, nor is a title in the article header.
        """
        prose_chars = self.prose_under(self.blocks)
        main_ancestors = set()
        h1_chars = self.prose_under(
            [block for block in self.blocks if block.element.tag == "h1"]
        )
        for element in self.elements[:0:-1]:
            if element.tag == "main" or element in main_ancestors:
                main_ancestors |= {element, element.parent}
        excluded = {self.root: False}
        in_article = {self.root: False}
        for element in self.elements[1:]:
            ratio = prose_chars[element] / (prose_chars[self.root] or 1)
            parent = element.parent
            is_wrapper = (
                element in main_ancestors
                or element.tag != "header"
                and h1_chars[element] > 0
                and ratio > 0.5
            )
            excluded[element] = excluded[parent] or element.furniture and not is_wrapper
            in_article[element] = (
                in_article[parent] or element.tag == "article" and not excluded[element]
            )
        return [
            b
            for b in self.blocks
            if not excluded[b.element]
            or b.element.tag == "h1"
            and in_article[b.element]
        ]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS or tag == "br" and self._parts[-1:] == ["\n"]:
            self._end_block()
        elif tag == "br":
            self._parts.append("\n")
        elif tag in BLOCK_TAGS:
            while self._element.tag == "p" or self._element.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
            self._end_block()
            self._enter(tag, *_classify_element(tag, attributes))
            self._push(tag, False)
        elif tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._push(
                tag,
                _classify_element(tag, attributes)[1]
                and not (self._open_tags["pre"] or self._open_tags["code"]),
            )

    def _enter(self, tag: str, name: str, is_boilerplate: bool) -> None:
        parent = self._element
        # Same-name sibling containers, such as layout columns, get distinct roles by position. Paragraphs share a role.
        self._siblings[parent, name] += tag in CONTAINER_TAGS
        role = _hash_token(f"{name} {self._siblings[parent, name]}", parent.role)
        self._element = Element(tag, name, role, parent, is_boilerplate)
        parent.children.append(self._element)
        self.elements.append(self._element)
        self.tokens.append(self._element.role)

    def _push(self, tag: str, skip_text: bool) -> None:
        self._open.append((tag, skip_text))
        self._open_tags[tag] += 1
        self._muted += skip_text

    def _close(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._element.tag in HEADING_TAGS:
            tag = self._element.tag
        if tag in BLOCK_TAGS and not self._open_tags[tag]:
            self._end_block()
        # An inline end tag never closes a block-level element.
        while (
            self._open_tags[tag]
            and (tag in BLOCK_TAGS or self._open[-1][0] not in BLOCK_TAGS)
            and self._pop() != tag
        ):
            pass

    def _pop(self) -> str:
        tag, skip_text = self._open.pop()
        self._open_tags[tag] -= 1
        self._muted -= skip_text
        if tag in BLOCK_TAGS:
            self._end_block()
            self.tokens.append(-self._element.role)
            self._element = self._element.parent
        return tag

    def _add_text(self, raw: str) -> None:
        if (
            raw
            and not self._muted
            and not (raw.isspace() and self._parts[-1:] == ["\n"])
        ):
            text = (
                unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(" " if text.isspace() else text)
            self._link_chars += len(self._parts[-1]) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.tokens.append(_hash_token(text, self._element.role + 1))
            self.blocks.append(
                TextBlock(
                    self._element,
                    text,
                    max(len(text) - self._link_chars, 0),
                    self.tokens[-1],
                )
            )
        self._parts, self._link_chars = [], 0


def _hash_token(text: str, role: int) -> int:
    return xxh3_64_intdigest(text.encode(), role) >> 1


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's name and boilerplate flag. Digits are stripped from labels as they vary between pages."""
    if not attributes:
        return tag, tag in BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split()
    label_text = " ".join(
        label for label in labels if not label.startswith(MODIFIER_CLASS_PREFIXES)
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label_text)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = ".".join([tag, *[re.sub(r"\d+", "", label) for label in labels[:1]]])
    return name, tag in BOILERPLATE_TAGS or is_hidden or not words.isdisjoint(
        BOILERPLATE_KEYWORDS
    )
