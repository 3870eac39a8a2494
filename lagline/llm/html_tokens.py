"""Tokenize HTML, including malformed HTML, into a balanced stream of block-level tags and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT = range(3)
# Label suffixes for elements marked up as an article or the main content, followed by those for page chrome. Forms
# and elements that only have a chrome-like name are marked SUSPECT, because they may wrap the article.
ARTICLE, MAIN, FURNITURE, SUSPECT = MARKS = "*+!~"
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_MAX_DEPTH = 100
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# An invalid numeric character reference that may exceed Python's digit limit for integer parsing.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Block and break tags start a new text block; break tags have no content. All other tags are inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody
    td tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "p": HEADINGS,
}
# Inline elements whose text is only fallback content for embedded media or objects.
_EMBEDDED_TAGS = frozenset("audio canvas object svg video".split())
# Tags and class, id or role keywords that indicate page chrome, followed by keywords that indicate an article.
_NAMING_ATTRIBUTES = "class", "id", "role"
_PAGE_CHROME_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
_PAGE_CHROME_WORDS = _ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies share sharing sidebar signup social subscribe toolbar topbar widget""".split()
)
_STORY_WORDS = frozenset("article entry post story".split())
# Modifiers such as "has-sidebar" or "comments-open" describe the surrounding layout, not the element itself.
_MODIFIER = re.compile(
    r"\b(has|with|no|tag|category)-\S*|\b\w++-(open|closed|enabled|disabled)\b"
)


def tokenize(html: str) -> Iterator[tuple[int, str, int]]:
    """Yield ``(OPEN, label, 0)``, ``(CLOSE, "", 0)`` and ``(TEXT, block, link_chars)`` tokens.

    Scripts, styles, comments and inline markup are dropped. Text blocks are never empty, and have character
    references decoded and whitespace collapsed. Missing end tags are inserted and unmatched ones are ignored.
    Elements beyond the maximum nesting depth still end text blocks, but emit no tokens of their own.
    """
    stack, open_counts, fragments = [], Counter(), []
    link_chars, in_link, skipped_tag = 0, False, None

    def close_element() -> Iterator[tuple[int, str, int]]:
        open_counts[stack.pop()] -= 1
        if len(stack) < _MAX_DEPTH:
            yield CLOSE, "", 0

    parts = iter(
        [*_MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html)), None, "", "br", ""]
    )
    for text, _, is_end_tag, tag, attributes in zip(*[parts] * 5):
        if text and not skipped_tag:
            fragments.append(unescape(text))
            link_chars += len(fragments[-1].strip()) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            in_link = not is_end_tag if tag == "a" else in_link
            if is_end_tag:
                skipped_tag = None if tag == skipped_tag else skipped_tag
            elif (
                not skipped_tag
                and tag not in _VOID_TAGS
                and not attributes.endswith("/")
            ):
                skipped_tag = tag if _is_hidden_or_advert(tag, attributes) else None
            continue

        if fragments and (block := " ".join("".join(fragments).split())):
            yield TEXT, block, min(link_chars, len(block))
        fragments, link_chars, skipped_tag = [], 0, None
        if is_end_tag:
            target_count = max(open_counts[tag] - 1, 0)
            while open_counts[tag] > target_count:
                yield from close_element()
        elif tag in _BLOCK_TAGS:
            while stack and (
                stack[-1] == "p" or stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                yield from close_element()
            if len(stack) < _MAX_DEPTH:
                yield OPEN, _build_label(tag, attributes, open_counts["article"] > 0), 0
            stack.append(tag)
            open_counts[tag] += 1
    while stack:
        yield from close_element()


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }


def _is_hidden(attributes: str) -> bool:
    if not re.search("(?i)hidden|none", attributes):
        return False
    values = _parse_attributes(attributes)
    return "hidden" in values or bool(
        re.search(r"display:\s*none|visibility:\s*hidden", values.get("style", ""))
    )


def _extract_name_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id and role attributes, excluding layout modifiers."""
    values = _parse_attributes(re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes))
    names = " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    return set(re.findall("[a-z]+", _MODIFIER.sub("", names)))


def _is_hidden_or_advert(tag: str, attributes: str) -> bool:
    """Return whether an inline element's text is not displayed or is an advert."""
    is_advert = (
        re.search("(?i)ad|sponsor", attributes)
        and _extract_name_words(attributes) & _ADVERT_WORDS
    )
    return tag in _EMBEDDED_TAGS or bool(is_advert) or _is_hidden(attributes)


def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag, its first class, id or role (letters only), and suffixes for its semantic roles."""
    values, words = (
        (_parse_attributes(attributes), _extract_name_words(attributes))
        if attributes
        else ({}, set())
    )
    names = " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES).split()
    label = f"{tag}.{re.sub('[^a-z]', '', names[0])}" if names else tag
    roles = tag, values.get("role")
    label += ARTICLE if "article" in roles else MAIN if "main" in roles else ""
    # Article and table headers are not page chrome: they contain the title and the column names.
    exempt = (
        {"header"}
        if in_article or words & _STORY_WORDS or tag in ("thead", "tr", "th")
        else set()
    )
    if tag in _PAGE_CHROME_TAGS - exempt or _is_hidden(attributes):
        return label + FURNITURE
    # Skip keyword matching for headings, since their ids are generated from their text.
    is_suspect = (
        tag == "form" or tag not in HEADINGS and (words & _PAGE_CHROME_WORDS) - exempt
    )
    return label + SUSPECT if is_suspect else label
