"""Wrapper induction: infer union-free regular expressions over the tokens of a site's pages.

See Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as a wrapper that matches
only itself. Two wrappers are aligned and their mismatches resolved: consecutive matching terms
become a repeated group, a term on only one side becomes optional, and differing texts become a slot.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple
from zlib import crc32

from heatledger.llm.markup import PROSE_TAGS, Block, Element

TEXT, GROUP = "#text", "#group"
MAX_GROUP_LENGTH = 4


class Label(NamedTuple):
    """The key on which terms are matched."""

    tag: str
    name: str = ""
    furniture: bool = False


class Evidence(NamedTuple):
    """Statistics about the text observed in a slot across pages.

    ``literals`` holds the hashes of texts that appear in the slot on every page. The last three
    fields are exact counts over all of the host's pages, populated once its wrapper is complete:
    ``contents`` counts distinct values; ``sources`` counts pages, with copies of an article that
    have the same value counted once; and ``originals`` counts values that are the headline or
    longest text of exactly one article.
    """

    chars: int = 0
    link_chars: int = 0
    literals: Iterable[int] = ()
    contents: int = 0
    sources: int = 0
    originals: int = 0

    def merged(self, other: "Evidence") -> "Evidence":
        """Return the combined evidence, summing character counts and intersecting literals."""
        return Evidence(
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            sorted(set(self.literals).intersection(other.literals)),
        )


@dataclass(slots=True)
class Term:
    """A wrapper node (element, group or text slot) with the number of pages it appeared on."""

    label: Label
    body: list["Term"] = field(default_factory=list)
    repeated: bool = False
    optional: bool = False
    pages: int = 0
    evidence: Evidence = Evidence()
    blocks: list[Block] = field(default_factory=list)

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.body)

    def __str__(self) -> str:
        tag = self.label.tag
        inner = "".join(map(str, self.body))
        start_tag = " ".join(filter(None, self.label[:2]))
        pattern = {TEXT: TEXT, GROUP: inner}.get(tag, f"<{start_tag}>{inner}</{tag}>")
        quantifier = ("", "?", "+", "*")[2 * self.repeated + self.optional]
        return f"({pattern}){quantifier}" if quantifier else pattern


def text_hash(text: str) -> int:
    """Return the CRC-32 hash that identifies a text in ``Evidence``."""
    return crc32(text.encode())


def build_page_wrapper(page: Element) -> Term:
    """Build the wrapper for a single page. Its slots hold the page's ``blocks``."""
    wrapper = _node_to_term(page)
    for term in wrapper.walk():
        term.pages = 1
        if block_hashes := [text_hash(block.text) for block in term.blocks]:
            chars = sum(len(block.text) for block in term.blocks)
            link_chars = sum(block.link_chars for block in term.blocks)
            term.evidence = Evidence(chars, link_chars, block_hashes)
    return wrapper


def generalize(wrapper: Term, other: Term) -> Term:
    """Generalize ``wrapper`` in place to also match ``other``, which must not be reused."""
    wrapper.repeated |= other.repeated
    wrapper.optional |= other.optional
    wrapper.pages += other.pages
    if other.evidence.chars:
        wrapper.evidence = wrapper.evidence.merged(other.evidence)
    else:
        wrapper.blocks += other.blocks
    pairs, wrapper.body = align(wrapper.body, other.body), []
    for left, right in pairs:
        term = generalize(left, right) if left and right else left or right
        term.optional |= not (left and right)
        wrapper.body.append(term)
    return wrapper


def term_paths(wrapper: Term, path_hash: int = 0) -> Iterator[int]:
    """Yield a hash of the label path to each descendant term, skipping group nodes."""
    for term in wrapper.body:
        if term.label.tag != GROUP:
            yield _hash_path(term, path_hash)
        yield from term_paths(term, _hash_path(term, path_hash))


def prune_wrapper(wrapper: Term, rare_paths: set[int], path_hash: int = 0) -> Term:
    """Remove terms whose ``term_paths`` hash is in ``rare_paths``, and groups that include them."""

    def is_rare(term: Term) -> bool:
        if term.label.tag == GROUP:
            return any(map(is_rare, term.body))
        return _hash_path(term, path_hash) in rare_paths

    frequent_terms = (term for term in wrapper.body if not is_rare(term))
    wrapper.body = [
        prune_wrapper(term, rare_paths, _hash_path(term, path_hash))
        for term in frequent_terms
    ]
    return wrapper


def align(left: list[Term], right: list[Term]) -> list[tuple[Term | None, Term | None]]:
    """Pair terms along a longest common subsequence of labels; mismatches are paired with None."""
    if _labels(left) == _labels(right):
        return list(zip(left, right))
    left, right = _regroup_terms(left, right), _regroup_terms(right, left)
    label_masks: dict[Label, int] = {}
    for pos, term in enumerate(left):
        label_masks[term.label] = label_masks.get(term.label, 0) | 1 << pos
    # Bit-parallel LCS: bit i of lcs_rows[j] is set if left[i] doesn't extend the LCS with right[:j].
    lcs_rows = [(1 << len(left)) - 1]
    for term in right:
        matches = lcs_rows[-1] & label_masks.get(term.label, 0)
        lcs_rows.append((lcs_rows[-1] + matches | lcs_rows[-1] - matches) & lcs_rows[0])
    pairs = []
    while left or right:
        if left and lcs_rows[len(right)] >> len(left) - 1 & 1:
            pairs.append((left.pop(), None))
        elif left and lcs_rows[len(right) - 1] >> len(left) - 1 & 1:
            pairs.append((left.pop(), right.pop()))
        else:
            pairs.append((None, right.pop()))
    return pairs[::-1]


def to_json(wrapper: Term) -> str:
    """Serialize the wrapper to JSON, omitting page blocks."""
    return json.dumps(
        wrapper,
        default=lambda t: (
            t.label,
            t.body,
            t.repeated,
            t.optional,
            t.pages,
            t.evidence,
        ),
        separators=(",", ":"),
    )


def from_json(text: str) -> Term:
    """Deserialize a wrapper produced by ``to_json``."""

    def build_term(
        label: list,
        body: list,
        repeated: bool,
        optional: bool,
        pages: int,
        evidence: list,
    ) -> Term:
        children = [build_term(*fields) for fields in body]
        return Term(
            Label(*label), children, repeated, optional, pages, Evidence(*evidence)
        )

    return build_term(*json.loads(text))


def _hash_path(term: Term, parent_hash: int) -> int:
    return (
        parent_hash
        if term.label.tag == GROUP
        else crc32(str(term.label[:2]).encode(), parent_hash)
    )


def _node_to_term(node: Element | Block) -> Term:
    if isinstance(node, Block):
        return Term(Label(TEXT), blocks=[node])
    body = _collapse_repeats([_node_to_term(child) for child in node.children])
    if node.tag in PROSE_TAGS:
        return Term(Label("p", node.name, node.furniture), body)
    # Distinguish unnamed layout containers by the tag of their first child.
    is_unnamed_container = node.tag in ("div", "td") and node.children and not node.name
    name = f"^{_normalize_tag(node.children[0])}" if is_unnamed_container else node.name
    return Term(Label(node.tag, name, node.furniture), body)


def _normalize_tag(node: Element | Block) -> str:
    if isinstance(node, Block):
        return "a" if 2 * node.link_chars > len(node.text) else "text"
    return "p" if node.tag in PROSE_TAGS else node.tag


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of matching terms, then of matching groups, into one repeated term."""
    for width in range(1, min(MAX_GROUP_LENGTH, len(terms) // 2) + 1):
        labels, collapsed, start = _labels(terms), [], 0
        while start < len(terms):
            end = start + width
            while labels[end : end + width] == labels[start : start + width]:
                end += width
            if end == start + width:
                collapsed.append(terms[start])
                start += 1
                continue
            first, *others = (
                _make_group(terms[n : n + width]) for n in range(start, end, width)
            )
            for other in others:
                generalize(first, other).repeated = True
            collapsed.append(first)
            start = end
        terms = collapsed
    return terms


def _regroup_terms(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Return a copy of ``terms``, grouping each sequence that matches a group in ``other_terms``."""
    terms = list(terms)
    for group in (other for other in other_terms if other.label.tag == GROUP):
        for start in range(len(terms)):
            candidate = terms[start : start + len(group.body)]
            if len(candidate) > 1 and _labels(candidate) == _labels(group.body):
                terms[start : start + len(candidate)] = [_make_group(candidate)]
    return terms


def _make_group(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    label = Label(GROUP, f"{text_hash(str(_labels(terms))):x}")
    return Term(label, terms, pages=max(term.pages for term in terms))


def _labels(terms: list[Term]) -> list[Label]:
    return [term.label for term in terms]
