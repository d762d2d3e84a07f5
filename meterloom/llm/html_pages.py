"""Parse a web page into block-level elements and text blocks, and find the element that contains its article."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level HTML tags, grouped into layout, prose and boilerplate (never part of an article).
# Any other tag is treated as inline.
LAYOUT_TAGS = frozenset("div section article main center table tbody tr td".split())
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption caption thead tfoot th "
    "details summary address".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog button select svg video audio".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer contentinfo sidebar "
    "complementary widget related share social notice cookie cookies consent banner popup modal newsletter "
    "subscribe ad ads advert adverts advertisement sponsor sponsored promo comment comments".split()
)

_BLOCK_TAGS = LAYOUT_TAGS | PROSE_TAGS | BOILERPLATE_TAGS
_ARTICLE_TAGS = ("article", "main")
_CELLS, _TERMS = {"td", "th"}, {"dt", "dd"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
          |(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
          |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LETTERS_PATTERN = re.compile("[a-z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")
# With fewer pages than this, a shared sentence or paragraph count may be a coincidence.
_MIN_SIGNIFICANT_PAGES = 5


class TemplateToken(NamedTuple):
    """Statistics for one template token across the pages of a host."""

    pages: int
    mean_chars: float
    fixed_in_number: bool


Template = Mapping[int, TemplateToken]


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element in the page tree.

    ``family`` is a hash of the path from the root; ``token`` also distinguishes siblings of the same family.
    ``frame`` is the element itself or, for a prose element, its nearest non-prose ancestor.
    ``furniture`` flags boilerplate.
    """

    tag: str
    family: int
    token: int
    parent: "Element | None" = None
    furniture: bool = False
    in_article: bool = False
    repeated_prose: bool = False
    frame: "Element" = field(init=False)
    children: list["Element"] = field(default_factory=list)
    chars: int = 0
    holds_headline: bool = False
    holds_article: bool = False
    holds_prose: bool = False

    def __post_init__(self) -> None:
        self.frame = self.parent.frame if self.tag in PROSE_TAGS else self


class Block(NamedTuple):
    element: Element
    token: int
    text: str
    unlinked_chars: int

    @property
    def mostly_links(self) -> bool:
        return 5 * self.unlinked_chars < len(self.text)


class Page:
    """A parsed page. ``tokens`` holds path-dependent hashes of its start tags, text blocks and end tags."""

    def __init__(self, html: str, site_seed: int = 0):
        root = Element("body", _hash("", site_seed), _hash("body", site_seed))
        self.elements = [root]
        self.blocks = []
        self.tokens = [root.token]
        self.family_sizes = Counter([root.family])
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["tag"]:
                self._add_tag(
                    markup["tag"].lower(), bool(markup["end"]), markup["attributes"]
                )
        self._add_text(html[position:])
        self._end_block()
        while self._open:
            self._close()
        self._settle_furniture()

    def weigh(self, constant_tokens: Mapping[int, object]) -> None:
        """Set each element's ``chars`` to its subtree's text length, excluding constant text, links and boilerplate."""
        self._add_up(
            block
            for block in self.blocks
            if not (block.element.furniture or block.token in constant_tokens)
        )

    def main_text(self, template: Template) -> str:
        """Return the text blocks of the article's container in page order, excluding template text and boilerplate."""
        self.weigh(template)
        root = container = self.elements[0]
        if template and not root.chars:
            return self.main_text({})
        blocks = [block for block in self.blocks if not block.element.furniture]
        content_frames = {
            block.element.frame
            for block in blocks
            if not (block.token in template or block.mostly_links)
        }
        while inner := self._inner_container(container, content_frames, template):
            container = inner

        with_content = set(content_frames)
        in_container = {container}
        in_content_region = set()
        for element in reversed(self.elements[1:]):
            if element in with_content:
                with_content.add(element.parent)
        for element in self.elements[1:]:
            if element.parent in in_container:
                in_container.add(element)
            is_content_child = element.parent is container and element in with_content
            if (
                is_content_child
                or element in content_frames
                or element.tag in _ARTICLE_TAGS
                or element.parent in in_content_region
            ):
                in_content_region.add(element)

        def is_boilerplate(block: Block) -> bool:
            element = block.element
            if token_stats := template.get(block.token):
                is_label = (
                    element.tag in LAYOUT_TAGS
                    and element is not container
                    and element not in content_frames
                )
                return token_stats.pages >= _MIN_SIGNIFICANT_PAGES or is_label
            if not block.mostly_links or element.tag not in {"li", *LAYOUT_TAGS}:
                return False
            menu = element.parent if element.tag == "li" else element
            return menu.token in template or element not in in_content_region

        return "\n\n".join(
            block.text
            for block in blocks
            if block.element in in_container and not is_boilerplate(block)
        )

    @staticmethod
    def _inner_container(
        outer: Element, content_frames: set[Element], template: Template
    ) -> Element | None:
        """Return the child that contains the headline and the whole body, or None if they are spread over ``outer``.

        Text is excluded in only two cases: the markup declares the article to be elsewhere, or the text is a
        standalone wrapper of plain text, such as a teaser, following an article written in paragraphs.
        """

        def score(element: Element) -> float:
            typical_chars = (
                template[element.token].mean_chars
                if element.token in template
                else element.chars
            )
            return element.chars**0.25 * typical_chars**0.75

        frames = [
            child
            for child in outer.children
            if child.chars and child.tag not in PROSE_TAGS
        ]
        if outer.tag == "article" or not frames:
            return None
        body = max(frames, key=score)
        article_frames = [frame for frame in frames if frame.holds_article]
        if article_frames:
            if any(frame.tag == "main" for frame in article_frames):
                article_frames = [
                    frame
                    for frame in article_frames
                    if frame.tag == "main" or frame.holds_headline
                ]
            first, *rest = article_frames
            if outer.holds_headline:
                is_complete = first.holds_headline and (
                    first.holds_prose or first is body
                )
            else:
                is_complete = first is body and outer.tag != "main"
            return first if is_complete and not rest else None

        if (
            outer.tag == "main"
            or outer in content_frames
            or outer.holds_headline > body.holds_headline
        ):
            return None
        # Anything before the body may be its lead. Without a headline, only the template shows where the body ends.
        trailing_frames = [
            frame
            for frame in frames[frames.index(body) + 1 :]
            if body.holds_headline or frame.token in template
        ]
        text_wrappers = [
            frame
            for frame in trailing_frames
            if body.holds_prose and _is_text_wrapper(frame)
        ]
        return body if len(frames) - len(text_wrappers) == 1 else None

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(unescape(text))
            self._link_chars += len(self._pieces[-1]) * self._in_link

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end_tag:
                self._start(tag, attributes)
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            self.blocks.append(
                Block(
                    element,
                    _hash(text, ~element.family),
                    text,
                    max(len(text) - self._link_chars, 0),
                )
            )
            self.tokens.append(self.blocks[-1].token)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        while self._open[-1].tag == "p" or self._open[
            -1
        ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close()
        parent = self._open[-1]
        attributes = dict(_ATTRIBUTE_PATTERN.findall(attribute_text.lower()))
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        family = _hash(
            " ".join(
                [tag, *_LETTERS_PATTERN.findall("".join(identifiers.split()[:1]))]
            ),
            parent.token,
        )
        self.family_sizes[family] += 1

        boilerplate_hints = BOILERPLATE_KEYWORDS.intersection(
            _LETTERS_PATTERN.findall(identifiers)
        ) | (BOILERPLATE_TAGS & {tag})
        is_hidden = "hidden" in attributes or _DISPLAY_NONE_PATTERN.search(
            attributes.get("style", "")
        )
        # Inside an article, a header is kept because it contains the headline, and a nested article is a comment.
        is_boilerplate = is_hidden or (
            boilerplate_hints - {"header"} or tag == "article"
            if parent.in_article
            else boilerplate_hints
        )
        token = _hash(str(self.family_sizes[family]), family)
        element = Element(
            tag,
            family,
            token,
            parent,
            bool(is_boilerplate),
            parent.in_article or tag == "article",
        )
        for element_list in (parent.children, self.elements, self._open):
            element_list.append(element)
        # The number of paragraphs after the first depends on the article, not the template.
        element.repeated_prose = tag in PROSE_TAGS and self.family_sizes[family] > 1
        if not element.repeated_prose:
            self.tokens.append(token)
        self._open_tags[tag] += 1
        if tag == "svg" and attribute_text.endswith("/"):
            self._close()

    def _close(self) -> str:
        element = self._open.pop()
        if not element.repeated_prose:
            self.tokens.append(~element.token)
        self._open_tags[element.tag] -= 1
        self._in_link = False
        return element.tag

    def _settle_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting wrappers of the headline and most of the text."""
        self._add_up(self.blocks)
        for element in self.elements[1:]:
            has_most_text = 2 * element.chars > self.elements[0].chars
            wraps_page = (
                has_most_text and element.holds_headline and element.tag != "header"
            )
            element.furniture = (
                element.parent.furniture or element.furniture and not wraps_page
            )

    def _add_up(self, blocks: Iterable[Block]) -> None:
        for element in self.elements:
            (
                element.chars,
                element.holds_headline,
                element.holds_article,
                element.holds_prose,
            ) = (0, False, False, False)
        for block in blocks:
            block.element.chars += block.unlinked_chars
            block.element.holds_headline |= block.element.tag == "h1"
            if block.element.tag in PROSE_TAGS and block.element.tag != "h1":
                block.element.holds_prose |= not block.mostly_links
        for element in reversed(self.elements[1:]):
            element.holds_article |= element.tag in _ARTICLE_TAGS and element.chars > 0
            element.parent.chars += element.chars
            element.parent.holds_headline |= element.holds_headline
            element.parent.holds_article |= element.holds_article
            element.parent.holds_prose |= element.holds_prose


def _is_text_wrapper(frame: Element) -> bool:
    """Return whether the frame only wraps a single ``div`` of plain text."""
    if frame.holds_prose:
        return False
    inner = frame
    while inner.tag == "div" and len(inner.children) == 1:
        inner = inner.children[0]
    return (
        inner is not frame
        and inner.tag == "div"
        and not inner.children
        and inner.chars == frame.chars
    )


def _hash(text: str, seed: int) -> int:
    """Return a non-negative 63-bit hash, so that its bitwise complement can represent the matching end tag."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed % (1 << 64)) >> 1
