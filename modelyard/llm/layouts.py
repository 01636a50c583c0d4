"""Synthetic training pages: random layouts filled with words sampled from a real page.

A crawl of a few sites has little layout diversity. Augmenting each sampled page with a random layout helps the labeller
generalize across menus, notices, forms and comments. The article blocks of a generated page are known by construction,
so its markup does not need to identify them.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Sequence

from modelyard.llm.markup import Block, parse_leaf_blocks

# Template placeholders: {label} is one to three words, {title} a few words, {line} a short sentence, {prose} a
# paragraph and {links} a list of links. @ marks where nested content is inserted.
_TITLE_TEMPLATES = (*["<h1>{title}</h1>"] * 4, "<h2>{title}</h2>", "")
_PARAGRAPH_TEMPLATE = "<p>{prose}</p>"
_ARTICLE_PART_TEMPLATES = (
    *[_PARAGRAPH_TEMPLATE] * 16,
    "<p>{line}</p>",
    "<p>{label}</p>",
    "<p>{prose} <a>{label}</a> <em>{line}</em></p>",
    "<p><b>{prose}</b></p>",
    "<div>{prose}</div>",
    "{prose}<br>{prose}<br>",
    "<h2>{label}</h2><p>{prose}</p>",
    "<h2>{title}</h2><p>{prose}</p>",
    "<h3>{title}</h3><p>{prose}</p>",
    "<section><h3>{label}</h3><p>{prose}</p></section>",
    '<section id="related-work"><h2>{label}</h2><p>{prose}</p><p>{prose}</p></section>',
    "<ul><li>{line}<li>{line}<li>{label}</ul>",
    "<ol><li>{line}<li>{prose}</ol>",
    "<blockquote><p>{prose}</p></blockquote>",
    "<blockquote>{line}</blockquote>",
    "<pre>{line}</pre>",
    "<table><tr><th>{label}<td>{line}<tr><th>{label}<td>{label}</table>",
)
_LEADING_BOILERPLATE_TEMPLATES = (
    '<div class="cookie-notice"><p>{line} {line} <a>{label}</a></p><button>{label}</button></div>',
    '<div class="alert">{prose}</div>',
    "<header><h1><a>{label}</a></h1><p>{line}</p></header>",
    "<header><h1><a>{label}</a></h1><h2>{line}</h2></header>",
    '<div class="masthead"><h1>{label}</h1></div>',
    '<div class="banner"><b>{label}</b></div>',
    "<nav><ul>{links}</ul></nav>",
    '<div id="menu"><a>{label}</a> | <a>{label}</a> | <a>{label}</a></div>',
    '<div class="breadcrumb"><a>{label}</a> &gt; <a>{label}</a> &gt; {label}</div>',
)
_GENERAL_BOILERPLATE_TEMPLATES = (
    '<div class="ad">{line}</div>',
    '<div class="promo"><a>{line}</a></div>',
    '<div class="sponsored"><p>{line}</p></div>',
    "<aside><h3>{label}</h3><ul>{links}</ul></aside>",
    "<aside><h3>{label}</h3><p>{prose}</p></aside>",
    '<div class="widget"><h4>{label}</h4><p>{prose}</p></div>',
    '<div class="sidebar"><h2>{label}</h2><p>{prose}</p><ul>{links}</ul></div>',
    '<section id="related-posts"><h3>{label}</h3><ul>{links}</ul></section>',
    "<form><p>{line}</p><label>{label}</label><input><button>{label}</button></form>",
)
# Pairs of (list container, repeated item template).
_LIST_TEMPLATES = (
    (
        '<section id="comments"><h3>{label}</h3>@</section>',
        "<div><div><a>{label}</a></div><p>{prose}</p></div>",
    ),
    (
        '<section id="comments"><h2>{label}</h2>@</section>',
        "<article><b>{label}</b><p>{prose}</p></article>",
    ),
    (
        '<div id="replies"><h3>{label}</h3><ol>@</ol></div>',
        "<li><cite>{label}</cite><p>{prose}</p></li>",
    ),
    ('<div class="comments">@</div>', "<div><span>{label}</span><p>{line}</p></div>"),
    ('<div class="comments">@</div>', _PARAGRAPH_TEMPLATE),
    ('<div class="related"><h3>{label}</h3>@</div>', "<p><a>{line}</a></p>"),
    (
        "<div><h2>{label}</h2>@</div>",
        "<article><h3><a>{title}</a></h3><p>{line}</p></article>",
    ),
)
_TRAILING_BOILERPLATE_TEMPLATES = (
    "<div>{line}</div>",
    "<address>{line}</address>",
    "<footer><ul>{links}</ul><p>&copy; {line}</p></footer>",
    '<div class="footer">&copy; {line}</div>',
)
_HEADER_TEMPLATES = (*["@"] * 4, '<header class="entry-header">@</header>')
_BODY_TEMPLATES = (*["@"] * 4, "<div>@</div>", '<div class="entry-content">@</div>')
_ARTICLE_TEMPLATES = (
    "<article>@</article>",
    '<div class="post">@</div>',
    '<div id="content">@</div>',
    "<div>@</div>",
    "@",
)
_COLUMN_TEMPLATES = ("@", "@", "<div>@</div>", "<main>@</main>")
# Pairs of (page template, wrapper for each top-level section).
_PAGE_TEMPLATES = (
    ("@", "@"),
    ("<html><body>@</body></html>", "@"),
    ("<html><body><div>@</div></body></html>", "@"),
    ("<html><body><table>@</table></body></html>", "<tr><td>@</td></tr>"),
)

_CLASS_OR_ID_ATTRIBUTE = re.compile(r' (?:class|id)="[^"]*"')
_SEMANTIC_TAG = re.compile(
    r"(?<=[</])(?:article|aside|footer|header|main|nav|section)\b"
)
# A Unicode noncharacter that marks article text until the page has been parsed into blocks.
_ARTICLE_SENTINEL = "\ufdd0"


def generate_random_layout(
    words: Sequence[str], seed: int
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``words``, which must be non-empty; return its blocks and their article labels."""
    blocks = parse_leaf_blocks(_PageGenerator(words, seed).page())
    clean_blocks = [
        block._replace(text=block.text.replace(_ARTICLE_SENTINEL, ""))
        for block in blocks
    ]
    return clean_blocks, [_ARTICLE_SENTINEL in block.text for block in blocks]


class _PageGenerator:
    """Builds one page from templates, generating new text for every placeholder.

    All, some or none of its boilerplate and wrappers keep their semantic tags and class/id attributes.
    """

    _WORD_COUNTS = {
        "label": (1, 3),
        "title": (2, 12),
        "line": (4, 14),
        "prose": (10, 90),
    }

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words
        self._chance = random.Random(seed)
        self._nameless_share = self._chance.choice([0, 0.3, 1])

    def __getitem__(self, kind: str) -> str:
        if kind == "links":
            return "".join(
                f"<li><a>{self['label']}</a>" for _ in range(self._chance.randint(2, 6))
            )
        text = " ".join(
            self._chance.choices(
                self._words, k=self._chance.randint(*self._WORD_COUNTS[kind])
            )
        )
        return html.escape(
            text + "."
            if kind in ("line", "prose") and self._chance.random() < 0.8
            else text
        )

    def page(self) -> str:
        lists = [
            container.replace("@", item * self._chance.randint(1, 4))
            for container, item in _LIST_TEMPLATES
        ]
        main_column = self._wrap(
            _COLUMN_TEMPLATES,
            *self._some(_GENERAL_BOILERPLATE_TEMPLATES, 0.04),
            self._article(),
            *self._some(lists, 0.1),
        )
        leading = self._some(_LEADING_BOILERPLATE_TEMPLATES, 0.25) + self._some(
            _GENERAL_BOILERPLATE_TEMPLATES, 0.08
        )
        trailing = self._some(_GENERAL_BOILERPLATE_TEMPLATES, 0.1) + self._some(
            _TRAILING_BOILERPLATE_TEMPLATES, 0.3
        )
        page_template, section_wrapper = self._chance.choice(_PAGE_TEMPLATES)
        sections = (
            section_wrapper.replace("@", part)
            for part in [*leading, main_column, *trailing]
        )
        return page_template.replace("@", "".join(sections)).format_map(self)

    def _article(self) -> str:
        rng = self._chance
        parts = [
            rng.choice(_TITLE_TEMPLATES),
            _PARAGRAPH_TEMPLATE,
            *rng.choices(_ARTICLE_PART_TEMPLATES, k=rng.randint(0, 9)),
        ]
        title, *body = (part.replace("{", _ARTICLE_SENTINEL + "{") for part in parts)
        body += [part for part in _GENERAL_BOILERPLATE_TEMPLATES if rng.random() < 0.05]
        rng.shuffle(body)
        return self._wrap(
            _ARTICLE_TEMPLATES,
            self._wrap(_HEADER_TEMPLATES, title),
            self._wrap(_BODY_TEMPLATES, *body),
        )

    def _some(self, parts: Sequence[str], probability: float) -> list[str]:
        return [
            self._maybe_nameless(part)
            for part in parts
            if self._chance.random() < probability
        ]

    def _wrap(self, wrappers: Sequence[str], *parts: str) -> str:
        return self._maybe_nameless(self._chance.choice(wrappers)).replace(
            "@", "".join(parts)
        )

    def _maybe_nameless(self, part: str) -> str:
        if self._chance.random() >= self._nameless_share:
            return part
        return _SEMANTIC_TAG.sub("div", _CLASS_OR_ID_ATTRIBUTE.sub("", part))
