"""Parse HTML pages, including malformed ones, into text blocks."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, and elements whose content is not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps each element to the start tags that implicitly close it, e.g. <li> closes an open <li>.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "a": {"a"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and class, id or role keywords that identify boilerplate and article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Class names that describe an element's surrounding layout or topic, not the element itself.
_CONTEXT_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """Context that a text node inherits from its ancestor elements.

    Integer fields hold element ids, with 0 meaning none. `furniture` flags boilerplate identified
    by tag, and `likely_furniture` is the innermost form or element with a boilerplate keyword.
    `article` is the outermost element marked as content by tag or keyword, and `story` is the
    outermost `<article>`.
    """

    unseen: bool = False
    furniture: bool = False
    likely_furniture: int = 0
    article: int = 0
    story: int = 0
    heading: str = ""
    link: bool = False


class Block(NamedTuple):
    """A block's whitespace-normalized text, link density and starting element context."""

    text: str
    link_density: float
    place: ElementContext

    @property
    def is_headline(self) -> bool:
        return bool(self.place.article) and self.place.heading == "h1"


def parse_text_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, with character references decoded."""
    parser = _BlockParser()
    # Match browsers: treat marked sections as comments and drop a truncated trailing tag.
    html = html.replace("<![", "<! [")
    last_tag_end = html.rfind(">") + 1
    truncated_tag = re.compile("<[a-zA-Z/!?]").search(html, last_tag_end)
    # Very long numeric references can exceed Python's int conversion limit and are invalid anyway.
    parser.feed(
        re.sub(r"&#\d{100,};?", "�", html[: truncated_tag and truncated_tag.start()])
    )
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, ElementContext]] = [("", ElementContext())]
        self._open_counts: Counter[str] = Counter()
        self._elements = 0
        self._start_block()

    def _start_block(self) -> None:
        self._parts: list[str] = []
        self._place: ElementContext | None = None
        self._linked_characters = 0
        self._after_break = False

    def _end_block(self) -> None:
        if self._place is not None:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, self._linked_characters / len(text), self._place)
            )
        self._start_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._close("p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._close(self._open[-1][0])
        if tag not in _VOID_TAGS:
            self._open.append((tag, self._place_within(tag, dict(attrs))))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._open[-1][1]
        if context.unseen:
            return
        self._parts.append(data)
        if data.strip():
            self._place = self._place or context
            self._after_break = False
            if context.link:
                self._linked_characters += len(" ".join(data.split()))

    def close(self) -> None:
        # Flush the remaining input as text unless it is an unterminated comment.
        if not self.rawdata.startswith("<!--"):
            super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_count >= 0:
            self._open_counts[self._open.pop()[0]] -= 1

    def _place_within(
        self, tag: str, attributes: dict[str, str | None]
    ) -> ElementContext:
        parent = self._open[-1][1]
        if tag in ("html", "body"):
            return parent
        tokens, hidden = set(), False
        if attributes:
            names = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            tokens = set(
                map(
                    str.lower,
                    _NAME_TOKEN_PATTERN.findall(_CONTEXT_CLASS_PATTERN.sub("", names)),
                )
            )
            hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            )
        element_id = self._elements = self._elements + 1
        is_boilerplate_tag = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not parent.article
        )
        has_boilerplate_keyword = not tokens.isdisjoint(_BOILERPLATE_KEYWORDS) or (
            "header" in tokens and not parent.article
        )
        is_content = tag in _ARTICLE_TAGS or not tokens.isdisjoint(_ARTICLE_KEYWORDS)
        is_inline_boilerplate = has_boilerplate_keyword and tag not in _BLOCK_TAGS
        if tag == "main":
            # Ancestors of <main> are layout wrappers, even if marked as boilerplate.
            parent = parent._replace(furniture=False, likely_furniture=0)
        return ElementContext(
            unseen=bool(
                parent.unseen
                or hidden
                or is_inline_boilerplate
                or tag in _NON_CONTENT_TAGS
            ),
            furniture=is_boilerplate_tag or parent.furniture,
            likely_furniture=(
                element_id
                if has_boilerplate_keyword or tag == "form"
                else parent.likely_furniture
            ),
            article=parent.article or (element_id if is_content else 0),
            story=parent.story or (element_id if tag == "article" else 0),
            heading=tag if tag in _HEADING_TAGS else parent.heading,
            link=parent.link or (tag == "a" and "href" in attributes),
        )
