"""Parse HTML into text blocks, each with its containing element and a content/boilerplate cue from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from html import unescape
from typing import NamedTuple

CONTENT, BOILERPLATE = 1, -1

# HTML tags, grouped by how they affect text flow.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags and class/id/role keywords that commonly identify boilerplate or content.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promotion recommended related replies reply respond responses search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Strips common prefixes and suffixes from compound names such as "sitefooter" or "cookiebar".
_COMPOUND_NAME_RE = re.compile(
    r"(?:bottom|left|main|page|reader|right|site|top|user)?(.+?)(?:area|bar|block|box|container|list|slot|unit|wrap)?"
)
# English, German, French and Spanish headings that introduce comments, ads and related links.
_BOILERPLATE_HEADING_RE = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?"
    r"|advertisement|sponsored|anzeige|werbung|publicité|publicidad|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))*+)
    (?: <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[^>]*+>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A DOM element. ``cue`` is ``CONTENT``, ``BOILERPLATE`` or 0, based only on its own tag and attributes."""

    tag: str
    parent: "Element | None"
    attributes: str = ""
    cue: int = 0
    hidden: bool = False


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def announces_boilerplate(self) -> bool:
        return bool(_BOILERPLATE_HEADING_RE.fullmatch(self.text))


def read_markup(tag: str, attributes: str) -> tuple[int, bool]:
    """Return ``(cue, hidden)`` for an element, based on its tag and attributes."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    # Include the tag name of custom elements. Ignore heading ids, which are usually generated from the heading text.
    names = [
        tag if "-" in tag else "",
        "" if tag in _HEADING_TAGS else attrs.get("id", ""),
    ]
    names += [attrs.get(name, "") for name in ("class", "role", "itemprop")]
    words = {
        word.lower()
        for word in _NAME_WORD_RE.findall(_MODIFIER_CLASS_RE.sub("", " ".join(names)))
    }
    words |= {_COMPOUND_NAME_RE.fullmatch(word)[1] for word in words}
    hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
    )
    if tag in ("html", "body"):
        return 0, False
    if words & _CONTENT_WORDS or tag in _HEADING_TAGS:
        words.discard("header")
    has_boilerplate_name = (
        words & _BOILERPLATE_WORDS
        or _BOILERPLATE_HEADING_RE.fullmatch(attrs.get("aria-label", ""))
    )
    if tag in BOILERPLATE_TAGS or tag == "form" or has_boilerplate_name:
        return BOILERPLATE, hidden
    return (
        CONTENT if tag in ("article", "main") or words & _CONTENT_WORDS else 0
    ), hidden


class BlockParser:
    """Lenient HTML parser that extracts visible text blocks, tolerating unclosed and unmatched tags like a browser."""

    def __init__(self) -> None:
        self._read_markup = cache(read_markup)

    def read(self, html: str) -> tuple[list[Block], list[Element]]:
        """Parse a page and return its blocks and elements, with parents ordered before their children.

        Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a space, while two in
        a row end the block. A boilerplate cue on an inline element applies only if the element spans a whole block.
        """
        self._blocks, self._pieces, self._link_chars = [], [], 0
        self._link_holder, self._marked_inline, self._has_unmarked_text = (
            None,
            None,
            False,
        )
        self._current = Element("", None)
        self._elements, self._open = [self._current], Counter()
        after_break = False
        for text, _, closing, tag, attributes in _TOKEN_RE.findall(html):
            if text and not self._current.hidden:
                self._pieces.append(unescape(text))
                self._link_chars += len(text.strip()) if self._link_holder else 0
                self._has_unmarked_text |= not (self._marked_inline or text.isspace())
                after_break = after_break and text.isspace()
            tag = tag.lower()
            if tag == "a":
                self._link_holder = (
                    self._current
                    if not closing and "href" in attributes.lower()
                    else None
                )
            elif tag == "br":
                self._pieces.append(" ")
                if after_break:
                    self._end_block()
                after_break = True
            elif closing:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()
        return self._blocks, self._elements

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        if tag in _VOID_TAGS or tag not in _BLOCK_TAGS and attributes.endswith("/"):
            return
        cue, hidden = self._read_markup(tag, attributes)
        hidden = hidden or self._current.hidden
        is_component = "-" in tag and cue != 0 and self._current.tag != "p"
        if is_component:
            self._end_block()
        if tag in _BLOCK_TAGS or is_component or hidden:
            self._current = Element(tag, self._current, attributes, cue, hidden)
            self._elements.append(self._current)
            self._open[tag] += 1
        elif cue == BOILERPLATE:
            self._marked_inline = self._marked_inline or tag

    def _close(self, tag: str) -> None:
        if tag == self._marked_inline:
            self._marked_inline = None
        if (
            tag in _BLOCK_TAGS
            or "-" in tag
            and self._open[tag]
            and not self._current.hidden
        ):
            self._end_block()
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._link_holder:
            self._link_holder = None
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                element = self._current
                if not self._has_unmarked_text:
                    element = Element("span", element, cue=BOILERPLATE)
                    self._elements.append(element)
                self._blocks.append(
                    Block(text, min(self._link_chars, len(text)), element)
                )
            self._pieces, self._link_chars = [], 0
        self._marked_inline, self._has_unmarked_text = None, False
