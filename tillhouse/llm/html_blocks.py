"""Split an HTML page into text blocks annotated with features of the enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary tr".split()
)

_LIST_TAGS = frozenset("dl figure hr ol table ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "address article body center details div fieldset header html main section td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LIST_TAGS | _CONTAINER_TAGS
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li td th tr".split())

# Tokens in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
# Tokens indicating that a name describes a layout or topic, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """Text between two block-level tags. `container` and `article` are IDs of enclosing elements.

    Outside an article, `article` is negative within the page's main element and 0 otherwise.
    `furniture` is true if the markup identifies the block as boilerplate, such as a menu or advert.
    """

    text: str
    link_density: float
    tag: str
    container: int
    article: int
    furniture: bool


def split_blocks(html: str) -> list[Block]:
    """Return the visible, non-blank text blocks of a page in document order."""
    parser = _BlockParser()
    # HTMLParser can fail on overlong character references and on "<![", which browsers tolerate.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#65533", html).replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Scope(NamedTuple):
    """An open element and the parser state inherited by all text inside it."""

    element: str = ""
    tag: str = "body"
    container: int = 0
    article: int = 0
    main: int = 0
    furniture: bool = False
    form: bool = False
    link: bool = False
    unseen: bool = False

    def enter(
        self, tag: str, attributes: dict[str, str | None], element_id: int
    ) -> _Scope:
        tokens = (
            _extract_attribute_tokens(attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        has_boilerplate_name = not tokens.isdisjoint(_BOILERPLATE_NAMES)
        is_ignored = self.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            in_link = self.link or (tag == "a" and "href" in attributes)
            return self._replace(
                element=tag, link=in_link, unseen=is_ignored or has_boilerplate_name
            )
        if tag == "main" or attributes.get("role") == "main":
            return _Scope(
                tag, tag, element_id, self.article, element_id, unseen=is_ignored
            )

        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_page_header = (tag == "header" or "header" in tokens) and not (
            self.article or self.main
        )
        is_boilerplate_tag = tag in _BOILERPLATE_TAGS and tag != "form"
        return self._replace(
            element=tag,
            tag=tag,
            container=element_id if tag in _CONTAINER_TAGS else self.container,
            article=self.article or (element_id if is_article else 0),
            furniture=self.furniture
            or is_boilerplate_tag
            or is_page_header
            or has_boilerplate_name,
            # Reset the flag inside an article, because some sites wrap the whole page in a form.
            form=tag == "form" or (self.form and not is_article),
            unseen=is_ignored,
        )


def _extract_attribute_tokens(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    token_sets = (
        {token.lower() for token in _NAME_PART_PATTERN.findall(name)} for name in names
    )
    return frozenset().union(
        *(tokens for tokens in token_sets if tokens.isdisjoint(_QUALIFIERS))
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._open = Counter()
        self._elements = 0
        self._texts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
            return
        if tag in _CLOSED_BY_SIBLING and self._scopes[-1].element == tag:
            self.handle_endtag(tag)
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._scopes.append(
                self._scopes[-1].enter(tag, dict(attrs), self._elements)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._scopes[-1].element in _BLOCK_TAGS:
                self.end_block()
            self._open[self._scopes.pop().element] -= 1

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._texts.append(data)
            self._after_break &= data.isspace()
            if scope.link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            scope = self._scopes[-1]
            context = (scope.tag, scope.container, scope.article or -scope.main)
            is_boilerplate = scope.furniture or scope.form
            self.blocks.append(
                Block(text, self._link_chars / len(text), *context, is_boilerplate)
            )
        self._texts, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace, and end the block on two consecutive ones."""
        if self._after_break:
            self.end_block()
        self._texts.append(" ")
        self._after_break = True
