"""Parse HTML into lines of visible text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

# Line roles inferred from the markup: unclassified, article prose or boilerplate (content that is
# not part of the article).
UNMARKED, PROSE, FURNITURE = range(3)

# Page zones that text can belong to.
_BODY, _ARTICLE, _ARTICLE_HEADER, _FORM, _ASIDE, _HIDDEN = range(6)

# HTML elements, ARIA roles and common class names, grouped by how their text is handled.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol option section summary table tbody tfoot thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th".split())
_HIDDEN_TAGS = frozenset("audio canvas object svg template video".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAMES = frozenset(
    """article article-body article-content articlebody content entry-content main main-content
    post post-body post-content story""".split()
)
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# No branch can fail once it starts matching, which avoids backtracking and keeps matching linear.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1[^>]*>?|\Z)"
    rf"|(/?[a-z][^\s/>]*)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass
class Page:
    """A parsed page: its title, link targets, lines of text and the role of each line."""

    title: str = ""
    links: list[str] = field(default_factory=list)
    lines: list[str] = field(default_factory=list)
    roles: list[int] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Split a page into lines at block elements and line breaks, skipping hidden content.

    Character references are decoded and whitespace is collapsed to single spaces.
    """
    parser = _PageParser()
    parts = iter(_MARKUP_PATTERN.split(html))
    parser.add_text(next(parts).removeprefix("\N{BYTE ORDER MARK}"))
    for raw_tag, raw_text, tag, attributes, text in zip(*[parts] * 5):
        if tag and tag[0] == "/":
            parser.close(tag[1:].lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            parser.page.title = parser.page.title or _normalize_whitespace(
                unescape(raw_text)
            )
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    """Tracks the stack of open elements, implicitly closing those with omitted end tags."""

    def __init__(self) -> None:
        self.page = Page()
        # One (tag, zone, innermost block tag) entry per open element.
        self._stack = [("", _BODY, "")]
        self._depth: dict[str, int] = defaultdict(int)
        self._runs: list[tuple[str, int, bool]] = []
        self._outside_article: list[int] = []
        self._has_article = False

    def open(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if self._runs and (is_block or tag == "br"):
            self._end_line()
        if is_block and self._depth["p"]:
            self.close("p")
        parent_tag, _, block_tag = self._stack[-1]
        if (tag in _OPTIONAL_END_TAGS and block_tag == tag) or tag == parent_tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attribute_text.endswith("/")):
            return
        _, zone, block_tag = self._stack[-1]
        link, element_zone = _classify_element(tag, attribute_text)
        if link:
            self.page.links.append(link)
        if element_zone != _BODY:
            zone = _resolve_zone(zone, element_zone, tag)
        self._stack.append((tag, zone, tag if is_block else block_tag))
        self._depth[tag] += 1

    def close(self, tag: str) -> None:
        if self._runs and tag in _BLOCK_TAGS:
            self._end_line()
        while self._depth[tag]:
            current_tag = self._stack[-1][0]
            if (
                current_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag != "select"
            ):
                return
            self._stack.pop()
            self._depth[current_tag] -= 1
            if current_tag == tag:
                return

    def add_text(self, text: str) -> None:
        zone = self._stack[-1][1]
        if zone != _HIDDEN and (self._runs or text.strip()):
            self._runs.append((unescape(text), zone, self._depth["a"] > 0))

    def finish(self) -> Page:
        self._end_line()
        if self._has_article:
            for line_index in self._outside_article:
                self.page.roles[line_index] = FURNITURE
        return self.page

    def _end_line(self) -> None:
        runs, self._runs = self._runs, []
        if len(runs) > 1:
            # Exclude inline buttons and adverts from a block that also contains other text.
            visible_runs = [run for run in runs if run[0].strip()] or runs
            zone = min(zone for _, zone, _ in visible_runs)
            only_links = all(
                is_link
                for text, _, is_link in visible_runs
                if any(map(str.isalnum, text))
            )
            text = "".join(
                text for text, run_zone, _ in runs if run_zone < _FORM or zone >= _FORM
            )
        else:
            text, zone, only_links = runs[0] if runs else ("", _BODY, False)
        if line := _normalize_whitespace(text):
            self.page.roles.append(self._role(zone, only_links))
            self.page.lines.append(line)

    def _role(self, zone: int, only_links: bool) -> int:
        block_tag = self._stack[-1][2]
        if zone == _ARTICLE:
            self._has_article = True
            is_link_list_item = only_links and block_tag == "li"
            return (
                PROSE
                if block_tag in _PROSE_TAGS and not is_link_list_item
                else UNMARKED
            )
        if zone == _BODY and (block_tag in _HEADINGS or not only_links):
            self._outside_article.append(len(self.page.lines))
            return UNMARKED
        return (
            PROSE if zone == _ARTICLE_HEADER and block_tag in _HEADINGS else FURNITURE
        )


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attribute_text: str) -> tuple[str | None, int]:
    """Return an element's link target and the zone it starts (``_BODY`` if it starts none)."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    link = unescape(attributes["href"]) if tag == "a" and "href" in attributes else None
    labels = " ".join(
        attributes[key]
        for key in attributes.keys() & {"class", "id", "role", "itemprop"}
    )
    names = {
        name
        for name in labels.lower().split()
        if not name.startswith(_DESCRIPTIVE_PREFIXES)
    }
    tokens = {token for name in names for token in re.split("[^a-z]+", name)}
    if tag in ("html", "body"):
        zone = _BODY
    elif (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _is_display_none(attributes.get("style"))
    ):
        zone = _HIDDEN
    elif tag == "header" or "header" in tokens:
        zone = _ARTICLE_HEADER
    elif tag != "main" and (tag in _BOILERPLATE_TAGS or tokens & _BOILERPLATE_NAMES):
        zone = _ASIDE
    elif tag in ("article", "main") or names & _ARTICLE_NAMES:
        zone = _ARTICLE
    else:
        zone = _FORM if tag == "form" else _BODY
    return link, zone


def _is_display_none(style: str | None) -> bool:
    return bool(style) and "display:none" in style.replace(" ", "").lower()


def _resolve_zone(parent_zone: int, element_zone: int, tag: str) -> int:
    if _HIDDEN in (parent_zone, element_zone):
        return _HIDDEN
    if element_zone == _ARTICLE:
        # Some sites wrap a whole page in a form, but an article inside a sidebar is a teaser.
        return _ARTICLE if parent_zone != _ASIDE or tag == "main" else _ASIDE
    if element_zone == _ARTICLE_HEADER and parent_zone not in (
        _ARTICLE,
        _ARTICLE_HEADER,
    ):
        return _ASIDE
    return max(parent_zone, element_zone)


def _normalize_whitespace(text: str) -> str:
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
