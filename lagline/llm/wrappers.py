"""Wrapper induction with union-free regular expressions over HTML tokens (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a sequence of terms. A term is an element with child terms, a group of terms, or a text slot,
and may be optional or repeated. There is no alternation. Parsing a page gives a wrapper that matches only
pages with the same structure, and aligning two wrappers gives one that matches the pages of both.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from functools import reduce

import xxhash

from lagline.llm.html_tokens import CLOSE, MARKS, OPEN, tokenize

TEXT_SLOT = "#"

_MAX_GROUP_LENGTH = 4


@dataclass(slots=True)
class Term:
    """A node in a wrapper tree, with content statistics aggregated over the pages that contain it.

    Attributes:
        label: The element label, ``TEXT_SLOT`` for text, or the parenthesized member labels for a group.
        body: The child terms of an element or group.
        digest: Hash of all text in the subtree, or ``None`` if it differs between pages.
        origin: Hash of the page's titles and longest text block, or ``None`` if it differs between pages.
            Duplicate pages share this hash.
        blocks: Indices of this term's text blocks, if the term represents a single page.
    """

    label: str
    body: list[Term]
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    origin: int | None = None
    blocks: list[int] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0].rstrip(MARKS)

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def shape(self) -> tuple[str, ...]:
        return self.label, *[term.label for term in self.body]

    def __str__(self) -> str:
        inner = " ".join(map(str, self.body))
        pattern = (
            f"({inner})"
            if self.is_group
            else f"{self.label}[{inner}]" if inner else self.label
        )
        return pattern + ("", "+", "?", "*")[self.repeated + 2 * self.optional]


def parse_page(html: str) -> tuple[Term, list[str]]:
    """Parse a page into its wrapper and its text blocks in document order. Elements without text are dropped."""
    stack = [Term("page", [])]
    texts = []
    link_chars = []
    titles = []
    for kind, value, num_link_chars in tokenize(html):
        if kind == OPEN:
            stack.append(Term(value, []))
        elif kind == CLOSE:
            if (element := stack.pop()).body:
                _append_and_collapse(stack[-1].body, element)
        else:
            _append_and_collapse(
                stack[-1].body, Term(TEXT_SLOT, [], blocks=[len(texts)])
            )
            texts.append(value)
            link_chars.append(num_link_chars)
            if stack[-1].label.startswith("h1"):
                titles.append(value)
    page_hash = xxhash.xxh3_64_intdigest(
        "\n".join([*titles, max(texts, key=len, default="")]).encode()
    )

    def compute_stats(term: Term) -> None:
        parts = []
        for child in term.body:
            compute_stats(child)
            parts.append(str(child.digest))
            term.chars += child.chars
            term.link_chars += child.link_chars
        for block_idx in term.blocks:
            parts.append(texts[block_idx])
            term.chars += len(texts[block_idx])
            term.link_chars += link_chars[block_idx]
        term.pages, term.origin, term.digest = (
            1,
            page_hash,
            xxhash.xxh3_64_intdigest("\n".join(parts).encode()),
        )

    compute_stats(stack[0])
    return stack[0], texts


def generalise(known: Term, new: Term, keep_unmatched: bool = True) -> Term:
    """Align and merge two terms with the same label into one that matches both.

    Differing texts become a variable slot. A run of terms that matches a repeated group on the other side is
    merged into that group, and terms that remain unmatched become optional. If ``keep_unmatched`` is false,
    only the terms of ``new`` are kept, each merged with its statistics from ``known``.
    """
    body = []
    for known_child, new_child in _align_terms(known.body, new.body):
        if known_child and new_child:
            body.append(generalise(known_child, new_child, keep_unmatched))
        elif new_child or keep_unmatched:
            body.append(replace(new_child or known_child, optional=True))
    # Only single-page terms have blocks, and each is merged once, so extending the list in place is safe.
    blocks = known.blocks or []
    blocks += new.blocks
    return Term(
        new.label,
        body,
        known.optional or new.optional,
        known.repeated or new.repeated,
        known.pages + new.pages,
        known.chars + new.chars,
        known.link_chars + new.link_chars,
        known.digest if known.digest == new.digest else None,
        known.origin if known.origin == new.origin else None,
        blocks,
    )


def walk(term: Term) -> Iterator[Term]:
    """Yield a term and all of its descendants, depth-first."""
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += term.body


def prune_wrapper(wrapper: Term, max_terms: int) -> Term:
    """Prune a wrapper to at most ``max_terms`` terms, dropping those that occur in the fewest pages."""
    support = sorted((term.pages for term in walk(wrapper)), reverse=True)
    if len(support) <= max_terms:
        return wrapper

    def prune(term: Term) -> Term:
        return replace(
            term,
            body=[
                prune(child) for child in term.body if child.pages > support[max_terms]
            ],
        )

    return prune(wrapper)


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON."""

    def to_list(term: Term) -> list:
        attrs = (
            term.optional,
            term.repeated,
            term.pages,
            term.chars,
            term.link_chars,
            term.digest,
            term.origin,
        )
        return [term.label, list(map(to_list, term.body)), *attrs]

    return json.dumps(to_list(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialize a wrapper from the JSON produced by :func:`dumps`."""

    def build_term(label: str, body: list, *attrs: object) -> Term:
        return Term(label, [build_term(*child) for child in body], *attrs)

    return build_term(*json.loads(text))


def _append_and_collapse(terms: list[Term], term: Term) -> None:
    """Append a term in place. If the sequence then ends in a tandem repeat, collapse it into one repeated term."""
    terms.append(term)
    for width in range(1, min(_MAX_GROUP_LENGTH, len(terms) - 1) + 1):
        previous = terms[-width - 1]
        if previous.label == term.label:
            start, pattern = -2 * width, terms[-2 * width : -width]
        elif previous.is_group:
            start, pattern = -width - 1, previous.body
        else:
            continue
        if [earlier.shape for earlier in pattern] == [
            later.shape for later in terms[-width:]
        ]:
            merged = reduce(
                generalise, map(_make_group, (terms[start:-width], terms[-width:]))
            )
            merged.repeated = True
            terms[start:] = [merged]
            return


def _make_group(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    return Term(
        f"({' '.join(term.label for term in terms)})",
        terms,
        pages=max(term.pages for term in terms),
    )


def _align_terms(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two sequences into ordered pairs, pairing unmatched terms with ``None``."""
    if [term.label for term in left] == [term.label for term in right]:
        return zip(left, right)
    return _match_terms(
        _apply_groups(left, right), _apply_groups(right, left), ("shape", "label")
    )


def _apply_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group each run of terms that matches one occurrence of a group in ``other_terms``."""
    groups = {other.shape[1:] for other in other_terms if other.is_group}
    result, start = [], 0
    while groups and start < len(terms):
        labels = tuple(term.label for term in terms[start : start + _MAX_GROUP_LENGTH])
        width = next(
            (width for width in range(len(labels), 1, -1) if labels[:width] in groups),
            1,
        )
        result.append(_make_group(terms[start : start + width]))
        start += width
    return result or terms


def _match_terms(
    left: list[Term], right: list[Term], by: tuple[str, ...]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Match terms on the first attribute in ``by``, then match the unmatched spans on the remaining attributes."""
    if not (by and left and right):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    keys = ([getattr(term, by[0]) for term in terms] for terms in (left, right))
    for opcode, left_start, left_stop, right_start, right_stop in SequenceMatcher(
        None, *keys
    ).get_opcodes():
        spans = left[left_start:left_stop], right[right_start:right_stop]
        yield from zip(*spans) if opcode == "equal" else _match_terms(*spans, by[1:])
