"""Select the slots that contain the article in a page aligned with its host's wrapper.

Slot sizes are averaged over all pages that have the slot, so a short article is found in the same position as
the host's long articles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise, takewhile

from lagline.llm.html_tokens import ARTICLE, FURNITURE, HEADINGS, MAIN, SUSPECT
from lagline.llm.wrappers import TEXT_SLOT, Term, walk

_TITLE_TAG = "h1"
_SUBHEADINGS = HEADINGS - {_TITLE_TAG}
_TEXT_TAGS = HEADINGS | {
    TEXT_SLOT,
    "p",
    "ul",
    "ol",
    "dl",
    "pre",
    "blockquote",
    "figure",
}
_RECORD_TAGS = {"div", "li", "section", "article"}
_TABLE_TAGS = {
    TEXT_SLOT,
    "table",
    "caption",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "td",
    "th",
}
# Size ratio above which one subtree is considered much larger than another.
_OUTWEIGH_FACTOR = 4
# Without a title, the article is assumed to be in a subtree containing at least this fraction of the text.
_DOMINANT_SHARE = 0.6
# A slot is treated as navigation if its link density across all pages exceeds this threshold.
_MAX_LINK_SHARE = 0.7
# Number of blocks allowed between a title and its article, such as a byline and a date.
_BYLINE_BLOCKS = 2


def find_article_blocks(page: Term, min_pages: int) -> list[int]:
    """Return the indices of the article's text blocks, in document order."""
    root = _strip_boilerplate(page, min_pages)
    if root is None:
        return []
    scope = root
    for marker in (MAIN, ARTICLE):
        scope = max(
            reversed([term for term in walk(scope) if marker in term.label]),
            key=_article_score,
            default=scope,
        )
    if ARTICLE in scope.label:
        article_terms = scope.body
    else:
        story = _find_story(scope)
        article_terms = story if len(story) > 1 else _find_dominant_term(scope).body
    blocks = _collect_block_indices(_strip_comment_thread(article_terms))
    return (
        blocks
        if any(map(_has_title, article_terms))
        else _find_preceding_title(blocks[0], root) + blocks
    )


def _strip_boilerplate(
    term: Term, min_pages: int, in_article: bool = False
) -> Term | None:
    """Remove template text, navigation and page chrome from a term, and convert ``chars`` to a per-page mean."""
    if _is_page_chrome(term):
        return None
    if term.tag in HEADINGS:
        is_site_name = (
            term.tag == _TITLE_TAG and not in_article and _is_template(term, min_pages)
        )
        body = [child for child in term.body if not _is_page_chrome(child)]
        return (
            replace(term, body=body, chars=term.chars // term.pages)
            if body and not is_site_name
            else None
        )
    if term.label == TEXT_SLOT:
        return (
            None
            if _is_boilerplate(term, min_pages)
            else replace(term, chars=term.chars // term.pages)
        )

    body, has_next_sibling = [], False
    for child in reversed(list(_flatten_groups(term))):
        # Drop a subheading along with the content it introduces.
        is_orphan_heading = (
            child.tag in _SUBHEADINGS and not body and "header" not in term.label
        )
        should_drop = is_orphan_heading and (
            has_next_sibling or _is_boilerplate(child, min_pages)
        )
        if not should_drop and (
            cleaned := _strip_boilerplate(
                child, min_pages, in_article or ARTICLE in term.label
            )
        ):
            body.append(cleaned)
        has_next_sibling = True
    # Treat the siblings of a form as lists of user submissions, even if they only have one entry so far.
    if any(child.tag == "form" for child in term.body):
        body = [
            replace(child, repeated=True) if len(child.body) > 1 else child
            for child in body
        ]
    return replace(term, body=body[::-1], chars=_count_chars(body)) if body else None


def _flatten_groups(term: Term) -> Iterator[Term]:
    for child in term.body:
        if child.is_group:
            yield from (
                replace(member, repeated=member.repeated or child.repeated)
                for member in _flatten_groups(child)
            )
        else:
            yield child


def _is_template(term: Term, min_pages: int) -> bool:
    """Return whether enough pages, not all duplicates, share this term's text. The current page counts twice."""
    return term.digest is not None and term.origin is None and term.pages > min_pages


def _is_boilerplate(term: Term, min_pages: int) -> bool:
    return (
        _is_template(term, min_pages) or term.link_chars > _MAX_LINK_SHARE * term.chars
    )


def _is_page_chrome(term: Term) -> bool:
    """Return whether an element is marked as page chrome and does not just wrap the main content or a story."""
    if not term.label.endswith((FURNITURE, SUSPECT)):
        return False
    subtree = list(walk(term))
    if any(MAIN in node.label for node in subtree):
        return False
    tags = {node.tag for node in subtree}
    contains_story = (
        {_TITLE_TAG, "p"} <= tags
        or "article" in tags
        and (term.tag == "form" or _TITLE_TAG in tags)
    )
    return term.label.endswith(FURNITURE) or not contains_story


def _find_story(term: Term) -> list[Term]:
    """Return the longest story, that is, a title and the text that follows it.

    A story extends beyond its element if the following text is much larger than its own. It ends at the next
    container with its own title, so a site name is not mistaken for the article's title. Titles and sections
    that are siblings of the first title belong to the same story.
    """
    stories, in_story = {}, False
    for index, child in enumerate(term.body):
        is_continuation = in_story and child.tag in (_TITLE_TAG, "section")
        if not is_continuation and (
            story := [child] if child.tag == _TITLE_TAG else _find_story(child)
        ):
            stories[index], in_story = story, child.tag == _TITLE_TAG
    for start, stop in pairwise([*stories, len(term.body)]):
        following = _select_body_text(term.body[start + 1 : stop])
        if _count_chars(following) > _OUTWEIGH_FACTOR * _count_chars(
            stories[start][1:]
        ):
            stories[start] += following
    return max(stories.values(), key=_count_chars, default=[])


def _select_body_text(terms: list[Term]) -> list[Term]:
    """Select the terms that make up the body text.

    Returns all terms if they include enough direct text. Otherwise, of the terms before any comment thread,
    returns those preceding the first large container, that container's body text, and the text or similar
    containers directly after it.
    """
    candidates = list(takewhile(lambda term: not _is_comment_thread(term), terms))
    min_chars = max((term.chars for term in candidates), default=0) / _OUTWEIGH_FACTOR
    if _count_chars([term for term in terms if _is_text(term)]) > min_chars:
        return terms
    for i, container in enumerate(candidates):
        if container.chars > min_chars:
            rest = takewhile(
                lambda term: _is_text(term) or _is_similar_container(term, container),
                candidates[i + 1 :],
            )
            return [*candidates[:i], *_select_body_text(container.body), *rest]
    return []


def _is_similar_container(left: Term, right: Term) -> bool:
    """Return whether two containers have the same label and, except for sections, the same first child tag.

    Table cells and unnamed divs must also start with a subheading.
    """
    has_specific_label = left.label != "div" and left.tag != "td"
    starts_match = left.body[0].tag == right.body[0].tag or left.tag == "section"
    return (
        left.label == right.label
        and starts_match
        and (has_specific_label or left.body[0].tag in _SUBHEADINGS)
    )


def _find_dominant_term(term: Term) -> Term:
    """Descend while a single child container dominates the article score, and return the term reached."""
    while True:
        best = max(term.body, key=_article_score)
        if _is_text(best) or _article_score(best) < _DOMINANT_SHARE * sum(
            map(_article_score, term.body)
        ):
            return term
        term = best


def _strip_comment_thread(terms: list[Term]) -> list[Term]:
    """Remove trailing repeated records, such as comments, from an article's terms."""
    end = len(terms)
    while end and (
        _is_comment_thread(terms[end - 1])
        or end < len(terms)
        and terms[end - 1].tag in _SUBHEADINGS
    ):
        end -= 1
    if all(term.tag in HEADINGS for term in terms[:end]):
        return terms
    last = terms[end - 1]
    return [
        *terms[: end - 1],
        (
            last
            if _is_text(last)
            else replace(last, body=_strip_comment_thread(last.body))
        ),
    ]


def _is_comment_thread(term: Term) -> bool:
    """Return whether a term is, or contains only, repeated records of a short line (e.g. an author) and text."""
    if term.label == TEXT_SLOT or term.tag in HEADINGS:
        return False
    if term.repeated and term.tag in _RECORD_TAGS and len(term.body) > 1:
        byline, text = term.body[0], term.body[-1]
        has_byline = (
            byline.label != "p"
            and byline.tag not in HEADINGS
            and byline.chars * _OUTWEIGH_FACTOR < term.chars
        )
        if has_byline and text.tag in ("p", "div") and not _has_title(byline):
            return True
    children = [child for child in term.body if child.tag not in _SUBHEADINGS]
    return bool(children) and all(map(_is_comment_thread, children))


def _find_preceding_title(start: int, root: Term) -> list[int]:
    """Return the block indices of a title shortly before block ``start``, with no boilerplate in between."""
    content_blocks = set(_collect_block_indices([root]))
    for title in (
        _collect_block_indices([term]) for term in walk(root) if term.tag == _TITLE_TAG
    ):
        if 0 < start - title[-1] <= _BYLINE_BLOCKS + 1 and content_blocks.issuperset(
            range(title[0], start)
        ):
            return title
    return []


def _is_text(term: Term) -> bool:
    if term.tag == "table":
        return all(node.tag in _TABLE_TAGS for node in walk(term))
    return term.tag in _TEXT_TAGS or term.repeated and term.shape[1:] == (TEXT_SLOT,)


def _has_title(term: Term) -> bool:
    return any(node.tag == _TITLE_TAG for node in walk(term))


def _article_score(term: Term) -> float:
    """Score a term as an article candidate by text length, boosting titled terms and penalising repeated records."""
    is_record = term.repeated and not _is_text(term) or _is_comment_thread(term)
    return term.chars * _OUTWEIGH_FACTOR ** (_has_title(term) - is_record)


def _count_chars(terms: list[Term]) -> int:
    return sum(term.chars for term in terms)


def _collect_block_indices(terms: list[Term]) -> list[int]:
    return sorted(
        block for term in terms for node in walk(term) for block in node.blocks
    )
