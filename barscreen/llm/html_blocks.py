"""Parse a web page into leaf blocks: the runs of visible text between block-level tags."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
      |(?P<raw>script|style|title|textarea)(?=[\s>])[^>]*+(?<!/)>
         (?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
      |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,}+;?")

# HTML tags grouped by layout behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_PARAGRAPH_TAGS = frozenset(
    "blockquote dl h1 h2 h3 h4 h5 h6 ol p pre ul dd dt li".split()
)
_BLOCK_TAGS = (
    _ITEM_TAGS
    | _PARAGRAPH_TAGS
    | frozenset(
        "address article aside body br caption center details dialog div fieldset figcaption figure "
        "footer form header hgroup hr html legend main menu nav section summary table tbody tfoot "
        "thead".split()
    )
)

# An element's roles are inferred from its tag and from keywords in its class, id or role.
_TAGS_BY_ROLE = {
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset label",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "li dd dt",
    "table": "table",
    "quote": "blockquote pre figure",
}
_KEYWORDS_BY_ROLE = {
    "article": "article entry post story",
    "main": "main content",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager tags toolbar",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright legal",
    "sidebar": "sidebar side aside rail widget related recommended popular complementary share "
    "sharing social",
    "notice": "notice cookie cookies consent gdpr alert modal popup overlay dialog",
    "form": "form search login signup subscribe newsletter",
    "advert": "ad ads advert adverts advertisement banner promo sponsor sponsored",
    "comment": "comment comments reply replies respond responses discussion",
}
# Roles that identify a page region come first, so they occupy the lowest bits.
REGIONS = tuple(_KEYWORDS_BY_ROLE)
ROLES = tuple({**_KEYWORDS_BY_ROLE, **_TAGS_BY_ROLE})
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLES)}
CONTENT_MASK = ROLE_BITS["article"] | ROLE_BITS["main"]
BOILERPLATE_MASK = (1 << len(REGIONS)) - 1 - CONTENT_MASK
_TAG_ROLES = {
    tag: ROLE_BITS[role] for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_KEYWORD_ROLES = {
    word: ROLE_BITS[role]
    for role, words in _KEYWORDS_BY_ROLE.items()
    for word in words.split()
}


class Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    roles: int = 0
    region: int = 0
    container: int = 0
    is_link: bool = False
    is_unseen: bool = False
    label: bool | None = None


@dataclass(slots=True)
class Block:
    """A leaf block's text, link density and enclosing element."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed page with its ``title``, ``blocks`` and each container's parent in ``parents``.

    The parser tolerates malformed HTML as browsers do and runs in linear time at any nesting depth.
    """

    def __init__(self, markup: str) -> None:
        self.title = ""
        self.blocks = []
        self.parents = [0]
        self._open = [Element()]
        self._open_tags = Counter()
        self._around = [self._open[0]]
        self._pieces, self._linked, self._inner = [], 0, self._open[0]
        position = 0
        for match in _MARKUP.finditer(markup):
            start, stop = match.span()
            if start > position:
                self._add_text(markup[position:start])
            position = stop
            raw_tag, content, closing_slash, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_unescape_html(content).split())
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_unseen or not text or (not self._pieces and text.isspace()):
            return
        # Assign a block to an inline element only if that element contains all of its text.
        if not self._pieces:
            self._inner = element
        elif element.roles != self._inner.roles and not text.isspace():
            self._inner = self._around[-1]
        self._pieces.append(text := _unescape_html(text))
        self._linked += len(text) * element.is_link

    def _end_block(self) -> None:
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            self.blocks.append(Block(text, self._linked / len(raw_text), self._inner))
        self._pieces, self._linked = [], 0

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and self._pieces:
            self._end_block()
        if is_end_tag:
            self._close(tag)
        elif tag not in _VOID_TAGS and (
            is_block or not attributes.endswith(("'/", '"/', " /"))
        ):
            if is_block:
                self._close("p")
            if tag == "a" or (tag in _ITEM_TAGS and self._around[-1].tag == tag):
                self._close(tag)
            if attributes != "/":
                self._begin(tag, is_block, attributes)

    def _begin(self, tag: str, is_block: bool, attributes: str) -> None:
        _, inherited_roles, region, container, is_link, is_hidden, label = self._open[
            -1
        ]
        roles = _TAG_ROLES.get(tag, 0)
        for name, value in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id", "role", "itemprop") and tag not in (
                "html",
                "body",
            ):
                roles |= _infer_roles_from_names(value)
            elif name == "hidden" or (
                name == "style" and "display:none" in value.replace(" ", "")
            ):
                is_hidden = True
            elif name == "data-label":
                label = value == "main"
        if is_block and tag not in _PARAGRAPH_TAGS:
            self.parents.append(container)
            container = len(self.parents) - 1
        region = roles & BOILERPLATE_MASK or roles & CONTENT_MASK or region
        is_link = is_link or tag == "a"
        is_hidden = is_hidden or tag in _IGNORED_TAGS
        element = Element(
            tag, inherited_roles | roles, region, container, is_link, is_hidden, label
        )
        self._open.append(element)
        self._around.append(element if is_block else self._around[-1])
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants, ignoring unmatched end tags."""
        closed_tag = None if self._open_tags.get(tag) else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._around.pop()
            self._open_tags[closed_tag] -= 1


def _infer_roles_from_names(names: str) -> int:
    """Return the role bitmask for the whitespace-separated names in an attribute value.

    Names such as ``has-sidebar`` or ``tag-social`` are skipped because they describe a state or
    topic rather than a role.
    """
    roles = 0
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if {"has", "with", "no", "free", "tag", "category"}.isdisjoint(words):
            for word in words:
                roles |= _KEYWORD_ROLES.get(word, 0)
    return roles


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
