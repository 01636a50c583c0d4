"""Parse HTML into leaf blocks: runs of visible text, each with the path of its ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection
from enum import IntEnum
from typing import NamedTuple

# Tags grouped by HTML layout behavior.
_MEDIA_TAGS = frozenset("audio canvas object video".split())
_INLINE_TAGS = _MEDIA_TAGS | frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
_SECTION_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_CONTAINER_TAGS = frozenset(
    "article aside center dialog footer form header main menu nav section".split()
)
# Optional end tags: maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags and class, id and role keywords that identify the article and the surrounding boilerplate.
_ARTICLE_KEYWORDS = frozenset("article entry post prose story".split())
_CONTENT_KEYWORDS = frozenset("content main".split())
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_STRONG_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "contentinfo cookie cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter pager "
    "pagination popup promo replies reply respond sidebar signup sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# These keywords also appear in ordinary headings.
_WEAK_BOILERPLATE_KEYWORDS = frozenset(
    "alert complementary consent disclaimer discussion foot notice recommended related search share sharing side "
    "social".split()
)
_BOILERPLATE_KEYWORDS = _STRONG_BOILERPLATE_KEYWORDS | _WEAK_BOILERPLATE_KEYWORDS
_BOILERPLATE_NAMES = _BOILERPLATE_TAGS | _BOILERPLATE_KEYWORDS
# Layout prefixes and suffixes attached to keywords without a separator, as in "topnav" and "commentlist".
_AFFIX = re.compile(
    r"^(?:global|left|main|page|right|site|sub|top)(?=.)|(?<=.)(?:area|bar|box|list|slot|unit|wrap)$"
)

PARAGRAPH_CHARS = 200

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style", re.IGNORECASE)
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HEADING = re.compile(
    r"\s*(?:<(?:h[1-6]|a|header|span)\b[^<>]*>\s*|</(?:a|span)>\s*){0,8}([^<]*)",
    re.IGNORECASE,
)
_NEXT_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}


class Zone(IntEnum):
    """A block's page region, inferred from markup. ``CONTENT`` is the main area, which may hold more than the article."""

    UNMARKED = 0
    CONTENT = 1
    ARTICLE = 2
    CLUTTER = 3


class Path(NamedTuple):
    """An open element and the context inherited from its ancestors. In ``tags``, semantic containers count as ``div``.

    Elements are identified by their offset in the page: the innermost ``container``, the outermost ``article``, and the
    innermost boilerplate element (``clutter``). ``inset`` flags inline boilerplate within running text.
    """

    tag: str = ""
    block_tag: str = ""
    tags: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    zone: Zone = Zone.UNMARKED
    hidden: bool = False
    depth: int = 0
    container: int = 0
    container_depth: int = 0
    article: int = 0
    clutter: int = 0
    inset: bool = False


class Block(NamedTuple):
    """Decoded, whitespace-normalized text with its link density and the outermost path among its text fragments.

    ``joint`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_share: float
    path: Path
    joint: int

    @property
    def unlinked_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return a page's blocks in document order. Accepts any string, tolerating unclosed, unmatched and unknown tags."""
    parser = _read(page, ())
    return (_read(page, wrappers) if (wrappers := _wrappers(parser)) else parser).blocks


def _wrappers(parser: _BlockParser) -> set[int]:
    """Find elements marked as boilerplate that contain an ``h1`` and more text than all non-boilerplate blocks.

    Examples include a column named after the adjacent sidebar, a page builder's widget, and an unclosed menu.
    """
    with_title = {
        block.path.clutter for block in parser.blocks if block.path.block_tag == "h1"
    }
    if not any(with_title):
        return set()
    char_counts = Counter()
    content_chars = sum(
        block.unlinked_chars
        for block in parser.blocks
        if block.path.zone != Zone.CLUTTER
    )
    for block in parser.blocks:
        char_counts[block.path.clutter] += block.unlinked_chars
    for inner, outer in reversed(parser.clutter_around.items()):
        char_counts[outer] += char_counts[inner]
        if inner in with_title:
            with_title.add(outer)
    return {
        element
        for element in with_title
        if element and char_counts[element] > max(content_chars, PARAGRAPH_CHARS)
    }


def _read(page: str, wrappers: Collection[int]) -> _BlockParser:
    parser, position = _BlockParser(page, wrappers), 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _SKIPPED_TAGS:
            parser.open(tag, attributes, position)
        # HTML ignores a trailing slash on these tags. Treat the element as self-closing only if it has no end tag.
        elif (
            not attributes.endswith("/")
            or _NEXT_TAG_PATTERNS[tag].search(page, position)[1]
        ):
            position = _END_TAG_PATTERNS[tag].search(page, position).end()
    parser.add_text(page[position:])
    parser.end_block()
    return parser


class _BlockParser:
    def __init__(self, page: str, wrappers: Collection[int]) -> None:
        self.blocks: list[Block] = []
        self.clutter_around: dict[int, int] = {}
        self._page = page
        self._wrappers = wrappers
        self._joint = 0
        self._open, self._open_tags = [Path()], Counter()
        self._pieces: list[tuple[str, int, Path]] = []

    def add_text(self, raw: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append((_unescape(raw), len(self._open), self._open[-1]))

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        self._add_block([fragment for fragment in fragments if not fragment[2].inset])
        self._add_block([fragment for fragment in fragments if fragment[2].inset])

    def _add_block(self, fragments: list[tuple[str, int, Path]]) -> None:
        if text := " ".join(
            "".join([fragment for fragment, _, _ in fragments]).split()
        ):
            non_blank = [fragment for fragment in fragments if fragment[0].strip()]
            link_chars = sum(
                [len(fragment) for fragment, _, path in non_blank if "a" in path.tags]
            )
            _, _, path = min(non_blank, key=lambda fragment: fragment[1])
            self.blocks.append(
                Block(text, min(1.0, link_chars / len(text)), path, self._joint)
            )
            self._joint = self._open[-1].depth

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag not in _VOID_TAGS and tag != "button":
                self._pop("p")
            while self._open[-1].block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop(self._open[-1].block_tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            self._open.append(
                _build_child_path(
                    parent,
                    tag,
                    attributes,
                    self._page,
                    position,
                    position in self._wrappers,
                )
            )
            if self._open[-1].clutter == position:
                self.clutter_around[position] = parent.clutter
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and (self._open_tags[tag] or tag in ("p", "br")):
            self.end_block()
        self._pop(tag)

    def _pop(self, tag: str) -> None:
        """Close the innermost open element with this tag and all of its open descendants."""
        if count := self._open_tags.get(tag):
            while self._open_tags[tag] == count:
                self._open_tags[self._open.pop().tag] -= 1
            self._joint = min(self._joint, self._open[-1].depth)


def _build_child_path(
    parent: Path, tag: str, attributes: str, page: str, position: int, is_wrapper: bool
) -> Path:
    # The content of a media element is a fallback, shown only if the element can't be rendered.
    names = frozenset()
    hidden = parent.hidden or tag in _MEDIA_TAGS
    if tag not in ("html", "body") and _RELEVANT_ATTRIBUTE.search(attributes):
        values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
        names = _extract_names(f"{values.get('class', '')} {values.get('role', '')}")
        id_names = _extract_names(values.get("id", ""))
        if not (
            id_names & _BOILERPLATE_KEYWORDS
            and _is_heading_anchor(parent, tag, id_names, page, position)
        ):
            names |= id_names
        hidden = (
            hidden
            or "hidden" in values
            or bool(_INVISIBLE_STYLE.search(values.get("style", "")))
        )
    is_boilerplate = not is_wrapper and _is_boilerplate(parent, tag, names)
    zone = Zone.CLUTTER if is_boilerplate else _classify_zone(parent, tag, names)
    normalized_tag = tag
    is_inline = tag in _INLINE_TAGS
    if tag in _CONTAINER_TAGS:
        names, normalized_tag = names | {tag}, "div"
    is_container = normalized_tag in ("div", "li", "td")
    return Path(
        tag=tag,
        block_tag=parent.block_tag if is_inline else normalized_tag,
        tags=(
            parent.tags
            if normalized_tag in parent.tags
            else parent.tags | {normalized_tag}
        ),
        names=parent.names if names <= parent.names else parent.names | names,
        zone=zone,
        hidden=hidden,
        depth=parent.depth + (not is_inline),
        container=position if is_container else parent.container,
        container_depth=parent.depth + 1 if is_container else parent.container_depth,
        article=position if zone == Zone.ARTICLE != parent.zone else parent.article,
        clutter=position if is_boilerplate else parent.clutter,
        inset=parent.inset
        or is_boilerplate
        and is_inline
        and bool(names & _STRONG_BOILERPLATE_KEYWORDS),
    )


def _extract_names(labels: str) -> frozenset[str]:
    names = frozenset(
        word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", labels))
    )
    return names | {_AFFIX.sub("", name) for name in names}


def _is_heading_anchor(
    parent: Path, tag: str, names: frozenset[str], page: str, position: int
) -> bool:
    """Return whether an id was generated from a heading, and so describes the topic rather than the element's role."""
    if (
        tag in _SECTION_TAGS
        and parent.zone in (Zone.CONTENT, Zone.ARTICLE)
        and not names & _STRONG_BOILERPLATE_KEYWORDS
    ):
        return True
    return bool(names - _STRONG_BOILERPLATE_KEYWORDS) and names == _extract_names(
        _HEADING.match(page, position)[1]
    )


def _is_boilerplate(parent: Path, tag: str, names: frozenset[str]) -> bool:
    # In code blocks, class names such as "comment" are used for syntax highlighting.
    if (
        tag == "main"
        or tag in _INLINE_TAGS
        and ("pre" in parent.tags or "code" in parent.tags)
    ):
        return False
    if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_KEYWORDS:
        return True
    return (
        (tag == "header" or "header" in names)
        and parent.zone == Zone.UNMARKED
        and not names & _ARTICLE_KEYWORDS
    )


def _classify_zone(parent: Path, tag: str, names: frozenset[str]) -> Zone:
    """Return an element's zone.

    Boilerplate is inherited, since comments and teasers are also marked up as articles. The exceptions are ``main``
    and an ``article`` whose only boilerplate ancestor is a form, because some sites wrap the whole page in one.
    """
    inherited_zone = parent.zone
    if inherited_zone == Zone.CLUTTER and (
        tag == "main"
        or tag == "article"
        and parent.names & _BOILERPLATE_NAMES == {"form"}
    ):
        inherited_zone = Zone.UNMARKED
    if tag == "article" or names & _ARTICLE_KEYWORDS:
        return max(inherited_zone, Zone.ARTICLE)
    return (
        max(inherited_zone, Zone.CONTENT)
        if tag == "main" or names & _CONTENT_KEYWORDS
        else inherited_zone
    )


def _unescape(raw: str) -> str:
    try:
        return html.unescape(raw)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", raw))
