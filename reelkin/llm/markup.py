"""Tokenize HTML into a flat list of tags and text runs, each labelled with a zone inferred from the enclosing markup.

The tokenizer runs in linear time and tolerates unclosed, doubly closed and truncated tags, and any nesting depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate, groupby

WORD, LINK_WORD = "#word", "#link"

# HTML element categories: raw text (content is skipped), void (no content) and inline (no line break).
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A passage is a contiguous run of these tokens. A block with at least _PARAGRAPH_WORDS words counts as a paragraph.
_PASSAGE_TOKEN_NAMES = (
    _INLINE_TAGS
    | _HEADING_TAGS
    | {WORD, LINK_WORD, *"blockquote br figcaption figure li ol p pre ul".split()}
)
_PARAGRAPH_WORDS = 10
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|commentlist"
    r"|complementary|consent|contentinfo|cookies?|dialog|disqus|foot|footer|gdpr|header|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share|sharing|side|sidebar"
    r"|signup|social|sponsor[a-z]*|subscribe|toolbar|topbar|widget)(?![a-z])"
)
_ARTICLE_NAMES = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
_BODY_NAMES = re.compile(
    r"(?<![a-z])(?:article|entry|post|story)[_-]+(?:body|content|text)(?![a-z])"
)

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=/]|$)|display:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Token:
    """A tag such as ``p`` or ``/p``, or a run of ``text`` named :data:`WORD` or :data:`LINK_WORD`.

    ``size`` is the word count, or 1 for a tag. On pages with an article element, ``zone`` is ``furniture``
    (boilerplate), ``article`` or ``beside`` (outside the article); on other pages it is ``furniture`` or ``plain``.
    Body text that may be a continuation of the article is also ``plain``.
    """

    name: str
    block: int
    size: int = 1
    text: str = ""
    zone: str = "plain"


@dataclass(slots=True)
class _Element:
    name: str
    attributes: str
    first: int
    end: int = 0


def tokenize(html: str) -> list[Token]:
    """Split a page into tag and visible-text tokens, decoding character references."""
    tokens, elements, stack, depth, block, position = [], [], [], Counter(), 0, 0

    def add_text(raw: str) -> None:
        text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        if text:
            tokens.append(
                Token(LINK_WORD if depth["a"] else WORD, block, len(text.split()), text)
            )

    def close_elements(name: str | None) -> None:
        while stack:
            element = stack.pop()
            depth[element.name] -= 1
            element.end = len(tokens) - (name is not None and element.name != name)
            if element.name == name:
                break

    for match in _MARKUP.finditer(html):
        add_text(html[position : match.start()])
        position, (_, closing, name, attributes) = match.end(), match.groups()
        if name:
            name = name.lower()
            block += name not in _INLINE_TAGS
            tokens.append(Token(closing + name, block))
            if closing and depth[name]:
                close_elements(name)
            elif (
                not closing and name not in _VOID_TAGS and not attributes.endswith("/")
            ):
                stack.append(_Element(name, attributes, len(tokens) - 1))
                elements.append(stack[-1])
                depth[name] += 1
    add_text(html[position:])
    close_elements(None)
    _mark_zones(tokens, elements)
    return tokens


def block_texts(tokens: list[Token]) -> dict[int, str]:
    """Return the whitespace-normalized text of each non-empty block, in document order."""
    parts_by_block: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            parts_by_block.setdefault(token.block, []).append(token.text)
    return {
        block: text
        for block, parts in parts_by_block.items()
        if (text := " ".join("".join(parts).split()))
    }


def _mark_zones(tokens: list[Token], elements: list[_Element]) -> None:
    h1_cumsum = list(accumulate((token.name == "h1" for token in tokens), initial=0))
    main_cumsum = list(
        accumulate((token.name == "main" for token in tokens), initial=0)
    )
    roles = [(element, _classify_element(element)) for element in elements]

    def has_headline(element: _Element) -> bool:
        return h1_cumsum[element.end] > h1_cumsum[element.first]

    def compute_word_cumsum() -> list[int]:
        word_counts = (
            token.size * (token.name == WORD and token.zone != "furniture")
            for token in tokens
        )
        return list(accumulate(word_counts, initial=0))

    word_cumsum, skip_until, article_end = compute_word_cumsum(), 0, 0
    for element, role in roles:
        if element.first >= skip_until and role == "article":
            article_end = max(article_end, element.end)
        elif element.first >= skip_until and role == "furniture":
            # Regardless of its name, an element containing <main> or the article or page headline is not boilerplate.
            wraps_page = (
                2 * (word_cumsum[element.end] - word_cumsum[element.first])
                > word_cumsum[-1]
            )
            has_content_headline = has_headline(element) and (
                wraps_page or element.first < article_end
            )
            if (
                not has_content_headline
                and main_cumsum[element.end] == main_cumsum[element.first]
            ):
                skip_until = element.end
                for token in tokens[element.first : element.end]:
                    token.zone = "furniture"
    word_cumsum = compute_word_cumsum()
    article_candidates = [
        (
            has_headline(element),
            element.name == "article",
            num_words,
            -element.first,
            element.end,
        )
        for element, role in roles
        if role == "article"
        and (num_words := word_cumsum[element.end] - word_cumsum[element.first])
        if 2 * num_words > word_cumsum[-1]
        or (has_headline(element) and element.name in ("article", "main"))
    ]
    if article_candidates:
        *_, neg_start, end = max(article_candidates)
        for i, token in enumerate(tokens):
            if token.zone != "furniture":
                token.zone = "article" if -neg_start <= i < end else "beside"
        if word_cumsum[-1] > (num_words := word_cumsum[end] - word_cumsum[-neg_start]):
            outside_elements = [
                element
                for element in elements
                if element.end <= -neg_start or element.first >= end
            ]
            _mark_article_continuations(tokens, outside_elements, num_words)


def _mark_article_continuations(
    tokens: list[Token], outside_elements: list[_Element], article_word_count: int
) -> None:
    """Relabel article content outside the article element, which may hold only a part such as the headline and lead.

    Elements named as an article body become ``article``. A passage becomes ``plain``, deferring to the downstream scan,
    if it has more words than the article element, or if it has multiple paragraphs and is the next body text after a
    part of the article. An ``<article>`` with its own heading is treated as a separate article.
    """
    heading_cumsum = list(
        accumulate((token.name in _HEADING_TAGS for token in tokens), initial=0)
    )
    other_article_indices, skip_until = set(), 0
    for element in outside_elements:
        if element.first < skip_until:
            continue
        if _BODY_NAMES.search(_extract_element_names(element)):
            skip_until = element.end
            for token in tokens[element.first : element.end]:
                if token.zone == "beside":
                    token.zone = "article"
        elif (
            element.name == "article"
            and heading_cumsum[element.end] > heading_cumsum[element.first]
        ):
            skip_until = element.end
            other_article_indices.update(range(element.first, element.end - 1))

    def get_passage_zone(token: Token) -> str | None:
        return (
            token.zone if token.name.removeprefix("/") in _PASSAGE_TOKEN_NAMES else None
        )

    content = [
        token
        for i, token in enumerate(tokens)
        if token.zone != "furniture" and i not in other_article_indices
    ]
    follows_article = False
    for zone, group in groupby(content, get_passage_zone):
        if zone == "article":
            follows_article = True
        elif zone == "beside":
            passage, words_per_block = list(group), Counter()
            for token in passage:
                words_per_block[token.block] += token.size * (token.name == WORD)
            num_paragraphs = sum(
                num_words >= _PARAGRAPH_WORDS for num_words in words_per_block.values()
            )
            if words_per_block.total() > article_word_count or (
                follows_article and num_paragraphs > 1
            ):
                follows_article = True
                for token in passage:
                    token.zone = "plain"
            elif num_paragraphs:
                follows_article = False


def _classify_element(element: _Element) -> str | None:
    """Classify an element by its tag and attributes as ``article``, ``furniture`` (boilerplate) or ``None``."""
    if element.name in _BOILERPLATE_TAGS:
        return "furniture"
    if element.attributes and element.name not in ("html", "body", "main"):
        names = _extract_element_names(element)
        if _BOILERPLATE_NAMES.search(names) or _HIDDEN.search(element.attributes):
            return "furniture"
        if _ARTICLE_NAMES.search(names):
            return "article"
    return "article" if element.name in ("article", "main") else None


def _extract_element_names(element: _Element) -> str:
    return re.sub(
        "(?<=[a-z])(?=[A-Z])",
        "-",
        " ".join(_NAME_ATTRIBUTES.findall(element.attributes)),
    ).lower()
