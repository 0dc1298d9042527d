"""Lenient parsing of possibly malformed HTML into a tree of block elements and text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Elements nested deeper than this are flattened so the tree can be traversed recursively.
MAX_NESTING_DEPTH = 64

PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 blockquote pre".split())
CONTAINER_TAGS = frozenset("article center div main section table tbody td tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
WIDGET_TAGS = frozenset(
    "audio button iframe label noscript select svg template video".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | set("address caption dd details dl dt fieldset figcaption figure".split())
    | set("h1 li ol summary th ul".split())
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe""".split()
)
# Prefixes of classes that describe an element's topic or context rather than the element itself.
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Block(NamedTuple):
    """A run of text between block tags. ``place`` is its index in document order."""

    place: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element.

    ``name`` is its first class or its id, without a numeric suffix. ``furniture`` flags boilerplate.
    """

    tag: str
    name: str = ""
    furniture: bool = False
    children: list["Element | Block"] = field(default_factory=list)


def parse_page(html: str) -> Element:
    """Parse HTML into block elements and text, dropping scripts, widgets and inline markup."""
    parser = _PageParser()
    for text, slash, tag, attributes in _tokenize_html(html):
        if text:
            parser.add_text(text)
        if tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    for element in parser.deepest:
        element.children = list(_flatten_element(element))
    return parser.path[0]


def _flatten_element(root: Element) -> Iterator[Element | Block]:
    """Yield the text blocks under ``root``, wrapping each nested one in a copy of its parent.

    Elements inherit the boilerplate flag from their ancestors.
    """
    stack = [(root, child) for child in reversed(root.children)]
    while stack:
        parent, node = stack.pop()
        if isinstance(node, Element):
            node.furniture |= parent.furniture
            stack += [(node, child) for child in reversed(node.children)]
        elif parent is root:
            yield node
        else:
            yield Element(parent.tag, parent.name, parent.furniture, [node])


def _tokenize_html(html: str) -> Iterator[tuple[str, ...]]:
    """Yield ``(preceding_text, slash, tag, attributes)`` for each tag, then the trailing text."""
    position = 0
    for token in TOKEN.finditer(html):
        yield html[position : token.start()], *token.group("slash", "tag", "rest")
        position = token.end()
    yield html[position:], "", "", ""


class _PageParser:
    def __init__(self) -> None:
        self.path = [Element("body")]
        self.deepest: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        # Number of leading elements in the path already known to contain an <h1> or <main>.
        self._headed = 0
        self._texts: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._texts.append(unescape(text))
            self._link_chars += self._in_link and len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if self._muted:
            self._muted += [tag] * (tag in BLOCK_TAGS or tag == self._muted[0])
        elif tag in BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in VOID_TAGS or tag != "a" and attributes.endswith("/"):
            return
        elif tag in WIDGET_TAGS or tag == "span" and _parse_attributes(attributes)[1]:
            self._muted = [tag]
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _open_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self.path[-1].tag == "p" or self.path[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._leave()
        if tag in ("h1", "main"):
            for ancestor in self.path[self._headed :]:
                ancestor.furniture &= (
                    ancestor.tag in BOILERPLATE_TAGS and ancestor.tag != "form"
                )
            self._headed = len(self.path)
        name, is_boilerplate = _parse_attributes(attributes)
        is_article_header = tag == "header" and any(
            self._open_tags[t] for t in ("article", "main")
        )
        element = Element(
            tag,
            name,
            is_boilerplate or tag in BOILERPLATE_TAGS and not is_article_header,
        )
        self.path[-1].children.append(element)
        self.path.append(element)
        self._open_tags[tag] += 1
        if len(self.path) == MAX_NESTING_DEPTH:
            self.deepest.append(element)

    def _leave(self) -> str:
        tag = self.path.pop().tag
        self._open_tags[tag] -= 1
        self._headed = min(self._headed, len(self.path))
        return tag

    def close(self, tag: str) -> None:
        if tag in self._muted:
            while self._muted.pop() != tag:
                continue
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self._open_tags[tag]:
                while self._leave() != tag:
                    continue
                self._muted, self._in_link = [], False

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.path[-1].children.append(
                Block(self._blocks, text, min(self._link_chars, len(text)))
            )
            self._blocks += 1
        self._texts, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name and whether its attributes mark it as hidden or boilerplate."""
    values = {
        key: "".join(value) for key, *value in ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(MODIFIER_CLASS_PREFIXES)
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = not BOILERPLATE_KEYWORDS.isdisjoint(
        re.split("[^a-z0-9]+", semantic_names)
    )
    return (
        re.sub("[-_][0-9]+$", "", names[0][:64]) if names else ""
    ), is_hidden or is_boilerplate
