"""Selection of a page's main-content slots, using statistics from its site's wrapper."""

from collections.abc import Iterator
from typing import NamedTuple

from xxhash import xxh3_128_digest

from heatledger.llm.markup import CONTAINER_TAGS, Block
from heatledger.llm.wrappers import GROUP, TEXT, Term, align, text_hash

# Minimum number of distinct pages that must all share a text for it to count as template text.
TEMPLATE_PAGES = 3
# A slot with fewer distinct contents per page than this is treated as rotating boilerplate.
BOILERPLATE_RATIO = 0.2
# Down-weight lists of multi-field records, which are usually comments or teasers.
RECORD_WEIGHT = 0.2
# Don't descend into a child container if a node's own paragraphs hold this fraction of its weight.
PROSE_RATIO = 0.1


class Match(NamedTuple):
    """A page term aligned with its site term. ``weight`` is its mean variable text per page."""

    own: Term
    site: Term
    body: list["Match"]
    weight: float


def main_text(page: Term, site: Term) -> str:
    """Return the article's text blocks in document order, one per line."""
    root = _match(page, site)
    if not root.weight and not _match(site, site).weight:
        root = _match(page, page)
    article = _find_article_container(root)
    blocks = sorted(_iter_content_blocks(article, article.weight))
    if blocks and not any(_iter_headlines(article)):
        blocks = (
            sorted(
                headline for headline in _iter_headlines(root) if headline < blocks[0]
            )[-1:]
            + blocks
        )
    return "\n".join(block.text for block in blocks)


def extract_slot_contents(
    page: Term, site: Term
) -> Iterator[tuple[Term, bytes, bytes, bytes, bool]]:
    """Yield ``(slot, content, page, article, is_core)`` for each site slot that the page fills.

    ``content``, ``page`` and ``article`` are digests. A page's core is its headline plus its longest
    other text, excluding template text. Pages that have a headline and share a core are duplicates
    of one article, regardless of their menus and ads.
    """
    slots, digests, headlines, texts = [], [], [], []
    for page_slot, slot, in_headline in _filled_slots(page, site):
        literals = set(slot.evidence.literals) if slot.pages > 1 else set()
        if blocks := [
            block for block in page_slot.blocks if text_hash(block.text) not in literals
        ]:
            chars = sum(len(block.text) - block.link_chars for block in blocks)
            (headlines if in_headline else texts).append((chars, len(slots)))
        slots.append(None if slot is page_slot else slot)
        digests.append(
            xxh3_128_digest(
                "\n".join(block.text for block in page_slot.blocks).encode()
            )
        )
    core_indices = [i for _, i in headlines + sorted(texts)[-1:]]
    page_digest = xxh3_128_digest(b"".join(digests))
    article_digest = (
        xxh3_128_digest(b"".join(digests[i] for i in core_indices))
        if headlines
        else page_digest
    )
    for i, slot in enumerate(slots):
        if slot:
            yield slot, digests[i], page_digest, article_digest, i in core_indices


def _filled_slots(
    page: Term, site: Term, in_headline: bool = False
) -> Iterator[tuple[Term, Term, bool]]:
    """Yield ``(page_slot, site_slot, in_headline)`` for each slot outside boilerplate elements.

    A slot that is missing from the site wrapper is paired with itself.
    """
    if page.label.tag == TEXT:
        yield page, site, in_headline
    elif not page.label.furniture:
        for site_child, page_child in align(site.body, page.body):
            if page_child:
                yield from _filled_slots(
                    page_child,
                    site_child or page_child,
                    in_headline or page.label.tag == "h1",
                )


def _match(page: Term, site: Term) -> Match:
    """Align and weight a page's terms. Those missing from the wrapper use page statistics only."""
    if page.label.furniture:
        return Match(page, site, [], 0)
    if page.label.tag == TEXT:
        stats = site.evidence
        return Match(
            page,
            site,
            [],
            _is_variable_slot(site) * (stats.chars - stats.link_chars) / site.pages,
        )
    pairs = align(site.body, page.body)
    children = [
        _match(page_child, site_child or page_child)
        for site_child, page_child in pairs
        if page_child
    ]
    # An empty container falls back to its average weight across the site.
    weighted_children = children or [
        _match(site_child, site_child) for site_child, _ in pairs
    ]
    weight = sum(child.weight for child in weighted_children)
    return Match(
        page, site, children, weight * (RECORD_WEIGHT if _is_record(site) else 1)
    )


def _is_variable_slot(slot: Term) -> bool:
    """Return whether a slot varies across pages, unlike template text and rotating ads.

    A slot with mostly original contents counts as variable, however often the rest are duplicated.
    """
    stats = slot.evidence
    varies = stats.contents > max(1, BOILERPLATE_RATIO * stats.sources)
    is_original = (
        stats.originals >= TEMPLATE_PAGES and 2 * stats.originals > stats.contents
    )
    return stats.sources < TEMPLATE_PAGES or varies or is_original


def _is_record(term: Term) -> bool:
    is_list_item = term.repeated and term.label.tag in ("div", "li", "article")
    return (
        is_list_item
        and len(term.body) > 1
        and any(child.label.name for child in term.body)
    )


def _find_article_container(node: Match) -> Match:
    """Descend while a child container holds most of the weight or has article markup."""
    while node.body and node.own.label.tag != "article":
        total_weight = sum(child.weight for child in node.body)
        prose_weight = sum(
            child.weight for child in node.body if child.own.label.tag in ("p", TEXT)
        )
        best = max(
            node.body, key=lambda m: (_has_article_markup(m) and m.weight > 0, m.weight)
        )
        is_container = best.own.label.tag in CONTAINER_TAGS
        dominates = (
            is_container
            and 2 * best.weight > total_weight
            and prose_weight < PROSE_RATIO * total_weight
        )
        if not (dominates or _has_article_markup(best)):
            break
        node = best
    return node


def _has_article_markup(match: Match) -> bool:
    """Check the subtree for a non-repeated ``<article>`` or ``<main>`` with positive weight."""
    is_main = match.own.label.tag in ("article", "main") and not match.site.repeated
    return is_main and match.weight > 0 or any(map(_has_article_markup, match.body))


def _iter_content_blocks(
    match: Match, total_weight: float, in_prose: bool = False
) -> Iterator[Block]:
    """Yield text blocks, skipping boilerplate, link lists, template text and low-weight records."""
    if match.own.label.tag == TEXT:
        stats = match.site.evidence
        if match.weight and (in_prose or 2 * stats.link_chars <= stats.chars):
            literals = set(stats.literals) if stats.sources >= TEMPLATE_PAGES else set()
            variable_blocks = [
                block
                for block in match.own.blocks
                if text_hash(block.text) not in literals
            ]
            # If a variable slot is mostly identical across pages, the pages are near-duplicates.
            template_chars = sum(
                len(block.text)
                for block in set(match.own.blocks).difference(variable_blocks)
            )
            yield from (
                match.own.blocks
                if 2 * template_chars > match.weight
                else variable_blocks
            )
    for child in match.body:
        if not (_is_record(child.site) and 2 * child.weight < total_weight):
            is_prose = (
                match.own.label.tag == "p" or in_prose and match.own.label.tag == GROUP
            )
            yield from _iter_content_blocks(child, total_weight, is_prose)


def _iter_headlines(match: Match) -> Iterator[Block]:
    if match.own.label.tag == "h1":
        yield from _iter_content_blocks(match, match.weight)
    for child in match.body:
        yield from _iter_headlines(child)
