"""Parse an HTML page into a tree of block elements and text nodes.

Inline tags, scripts, styles and comments produce no nodes: they are stripped and the surrounding text is merged.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from functools import lru_cache

TEXT = "#text"

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section select "
    "summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(("br", "hr"))

# Tags, and words in a class, id or role, that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header label menu nav select".split()
)
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments contentinfo disqus footer hidden masthead "
    "modal nav navbar newsletter pagination popup promo sidebar signup sponsored toolbar widget".split()
)

# These can also be topics, so they match only at the end of a name or when followed only by layout words.
WEAK_BOILERPLATE_WORDS = frozenset(
    "alert banner complementary consent cookie cookies copyright gdpr header menu navigation notice related replies "
    "share social sponsor subscribe".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content form icons inner item items left links list "
    "main media message outer panel posts primary right section stories text this tools top wrap wrapper".split()
)

# A name with one of these before its last word describes the element's contents or topic, not its role.
QUALIFIERS = frozenset("category has no tag topic with without".split())

# Inline elements with one of these names are excluded from the extracted text.
EXCLUDED_NAMES = frozenset(
    ("ad", "ads", "advert", "advertisement", "hidden", "promo", "sponsored")
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|noscript|template|textarea|svg|iframe|object)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][\w:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+|[^<>]*+)(?:>|\Z)"""
    r"|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_WORD_PATTERN = re.compile(r"(?<![^\W_])[^\W\d_]*+\d[^\W_]*")
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["'])\s+hidden\b|display\s*:\s*none""", re.IGNORECASE
)


class Node:
    """An element with ``children``, or a text node where ``linked`` counts the characters inside links.

    An element's ``label`` is its tag, classes, id and role, with numbers removed: ``div.post.has-sidebar``.
    ``digest`` is a checksum of its text, excluding links and marked boilerplate, which may differ between duplicates.
    ``leads`` is true if it is or contains a ``main`` or ``h1`` element, and so is content regardless of its label.
    """

    __slots__ = ("label", "tag", "children", "text", "linked", "digest", "leads")

    def __init__(self, label: str, text: str = "", linked: int = 0) -> None:
        self.label = label
        self.tag = label.partition(".")[0]
        self.text = text
        self.linked = linked
        self.children: list[Node] = []
        self.digest = zlib.crc32(text.encode()) if linked < len(text) else 0
        self.leads = self.tag in ("h1", "main")

    def add(self, child: Node) -> None:
        self.children.append(child)
        self.leads |= child.leads
        if child.digest and (
            child.leads
            or not (child.tag in BOILERPLATE_TAGS or names_furniture(child.label))
        ):
            self.digest = hash((self.digest, child.digest)) & 0xFFFFFFFF


def split_label_words(label: str) -> list[str]:
    return label.replace("-", ".").split(".")[1:]


def _is_boilerplate_name(words: list[str]) -> bool:
    head_word = next(
        (word for word in reversed(words) if word not in LAYOUT_WORDS), None
    )
    return QUALIFIERS.isdisjoint(words[:-1]) and (
        head_word in WEAK_BOILERPLATE_WORDS
        or not STRONG_BOILERPLATE_WORDS.isdisjoint(words)
    )


@lru_cache(maxsize=4096)
def names_furniture(label: str) -> bool:
    """Return whether any name in the label indicates boilerplate, e.g. ``comment-list`` but not ``tag-cookies``."""
    return any(_is_boilerplate_name(name.split("-")) for name in label.split(".")[1:])


def _build_label(tag: str, attributes: str) -> str:
    names = (
        "-".join(_NAME_WORD_PATTERN.findall(name))
        for name in _NUMBERED_WORD_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        ).split()
    )
    return ".".join(
        [
            tag,
            *filter(None, names),
            *["hidden"] * bool(_HIDDEN_PATTERN.search(attributes)),
        ]
    ).lower()


def parse_page(page: str) -> Node:
    """Parse any string into a node tree, tolerating malformed HTML.

    Unmatched end tags are ignored, unclosed elements end with their parent, and empty elements are dropped.
    """
    tag_stack, open_counts, node_stack, text_parts, excluded_tags = (
        [""],
        Counter(),
        [Node("page")],
        [],
        [],
    )
    link_chars, in_link = 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_parts).split()):
            node_stack[-1].add(Node(TEXT, text, min(link_chars, len(text))))
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        open_counts[tag_stack[-1]] -= 1
        if (element := node_stack.pop()).children:
            node_stack[-1].add(element)
        return tag_stack.pop()

    tokens = iter([None, None, None, None, *_TOKEN_PATTERN.split(page)])
    for _, is_end_tag, tag, attributes, text in zip(*[tokens] * 5):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS:
            excluded_tags.clear()
            if text_parts:
                flush_text()
            if is_end_tag:
                while open_counts[tag] and close_element() != tag:
                    pass
                in_link = False
            else:
                while tag_stack[-1] == "p" or tag_stack[-1] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                tag_stack.append(tag)
                open_counts[tag] += 1
                node_stack.append(
                    Node(
                        _build_label(tag, attributes)
                        if attributes and tag != "body"
                        else tag
                    )
                )
        elif tag in BREAK_TAGS:
            text_parts.append(" ")
        elif tag in excluded_tags:
            excluded_tags = excluded_tags[1:] if is_end_tag else [*excluded_tags, tag]
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("span", "ins", "small") and EXCLUDED_NAMES.intersection(
            split_label_words(_build_label(tag, attributes))
        ):
            excluded_tags = excluded_tags or [tag]
        if text and not excluded_tags:
            text_parts.append(html.unescape(text))
            link_chars += in_link * len(text_parts[-1])
    flush_text()
    while len(node_stack) > 1:
        close_element()
    return node_stack[0]
