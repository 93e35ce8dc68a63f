"""Wrapper induction: learn the tree of slots shared by a site's pages and the constant text in each slot.

Pages are aligned by simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991) and
merged as in Zhai and Liu, "Web Data Extraction Based on Partial Tree Alignment" (WWW 2005). Text that is constant
within a slot is template text, and text that varies is content.

A seed tree built from a few pages disambiguates similar siblings. A node missing from the seed tree still gets a slot,
keyed by its position under its parent's slot. Template text and the main content region are determined from counts
over all pages, both site-wide and per layout.
"""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple, Self

from arenamart.llm.dom import TEXT_TAG, Node

# More than this many siblings with the same label form a series. They share one repeating slot to keep alignment cheap.
_MIN_SERIES_LENGTH = 48

# In a slot whose text varies, a block is template text only if it appears on at least this number and this fraction
# of the pages that have the slot.
_FIRM_PAGES, _FIRM_SHARE = 4, 0.8

# Thresholds as fractions of a slot's varying text. The main region narrows to a child that holds _MAIN_SHARE, or
# _TITLED_SHARE and a headline, unless the slot's direct text accounts for at least _OWN_SHARE.
_MAIN_SHARE = 0.5
_TITLED_SHARE = 0.25
_OWN_SHARE = 0.1

# Scope key for counts aggregated over all layouts of a site.
SITE_SCOPE = 0


@dataclass(eq=False, slots=True)
class Slot:
    """A node of the seed tree. `known` holds the digests of the text blocks seen at this node in the seed pages.

    The root also holds the induction results: `template` as (scope, slot, block) tuples and `main` as (scope, slot).
    """

    label: str
    children: list[Self] = field(default_factory=list)
    known: set[int] = field(default_factory=set)
    template: set[tuple[int, int, int]] = field(default_factory=set)
    main: set[tuple[int, int]] = field(default_factory=set)

    def to_json(self) -> str:
        def encode(slot: Slot) -> list:
            return [
                slot.label,
                slot.children,
                *map(sorted, (slot.known, slot.template, slot.main)),
            ]

        return json.dumps(self, default=encode, separators=(",", ":"))

    @classmethod
    def from_json(cls, source: str) -> Self:
        def decode(
            label: str, children: list, known: list, template: list, main: list
        ) -> Self:
            children = [decode(*child) for child in children]
            return cls(
                label,
                children,
                set(known),
                set(map(tuple, template)),
                set(map(tuple, main)),
            )

        return decode(*json.loads(source))


class SlotContent(NamedTuple):
    """One page's `blocks` in a `slot`, and whether that page votes for the slot as its main content region."""

    slot: int
    blocks: list[int]
    is_main: bool


@dataclass(frozen=True, slots=True)
class _BlockSummary:
    """The digest and length of a text block, which is all that wrapper induction needs."""

    digest: int
    chars: int

    def __len__(self) -> int:
        return self.chars


class AlignedPage:
    """A page aligned to a wrapper, with the slot key and block hashes of each node."""

    def __init__(self, page: Node, wrapper: Slot):
        self.page = page
        self.wrapper = wrapper
        self.layout = layout_of(page)
        self.slots = _compute_slot_keys(page, align_tree(wrapper, page))
        self.blocks = {node: list(map(digest, node.blocks)) for node in self.slots}
        # In a repeating slot, a block is constant only if its occurrence count is too. This prevents frequent values
        # in a long table from being removed as template text.
        occurrences = Counter(
            (slot, block)
            for node, slot in self.slots.items()
            for block in set(self.blocks[node])
        )
        for node, slot in self.slots.items():
            for index, block in enumerate(self.blocks[node]):
                if occurrences[slot, block] > 1:
                    self.blocks[node][index] = _hash_key(
                        block, occurrences[slot, block]
                    )

    def varying(self, node: Node) -> list[str]:
        template = self.wrapper.template
        slot = self.slots[node]
        return [
            text
            for text, block in zip(node.blocks, self.blocks[node], strict=True)
            if (SITE_SCOPE, slot, block) not in template
            and (self.layout, slot, block) not in template
        ]

    def main_region(self) -> Node:
        """Return the node in the layout's main slot, falling back to the site's and then to a per-page heuristic."""
        weights = self._weights()
        page_region = self._own_region(weights)
        for scope in (self.layout, SITE_SCOPE):
            if candidates := [
                node
                for node, slot in self.slots.items()
                if (scope, slot) in self.wrapper.main
            ]:
                return (
                    page_region
                    if page_region in candidates
                    else max(candidates, key=weights.get)
                )
        return page_region

    def fillings(self) -> list[SlotContent]:
        blocks_by_slot = defaultdict(set)
        region = self._own_region(self._weights())
        for node, slot in self.slots.items():
            blocks_by_slot[slot].update(self.blocks[node])
        main_slot = None if region is self.page else self.slots[region]
        return [
            SlotContent(slot, sorted(blocks), slot == main_slot)
            for slot, blocks in blocks_by_slot.items()
        ]

    def _weights(self) -> dict[Node, int]:
        """Return the number of non-template, non-link characters in each node's subtree."""
        weights: dict[Node, int] = {}
        for node in reversed(self.slots):
            direct_chars = max(0, sum(map(len, self.varying(node))) - node.link_chars)
            weights[node] = direct_chars + sum(map(weights.get, node.children))
        return weights

    def _own_region(self, weights: dict[Node, int]) -> Node:
        return self.page.landmark() or _find_most_varying_node(self.page, weights)


def align_tree(slot: Slot, node: Node) -> dict[Node, Slot]:
    """Map each matched node to its slot in the seed tree."""
    return dict(_match_trees(slot, node)[1])


def layout_of(page: Node) -> int:
    """Return a layout key shared by pages with the same container structure."""
    return _hash_key(*sorted(set(_compute_slot_keys(page, {}).values())))


def build_seed_tree(pages: Sequence[Node]) -> Slot:
    """Merge the trees of `pages` into a seed tree, leaving `template` and `main` empty."""
    root = Slot("html")
    for page in pages:
        _merge_into_tree(root, page, align_tree(root, page))
    return root


def induce_wrapper(pages: Sequence[Node], seed_pages: Sequence[Node]) -> Slot:
    """Induce a wrapper from pages with distinct articles. A single page yields no template text."""
    wrapper = build_seed_tree(seed_pages)

    def group_by_slot() -> dict[tuple[int, int], list[SlotContent]]:
        groups = defaultdict(list)
        for page in (AlignedPage(page, wrapper) for page in pages):
            for content in page.fillings():
                groups[SITE_SCOPE, content.slot].append(content)
                groups[page.layout, content.slot].append(content)
        return groups

    for scoped_slot, contents in group_by_slot().items():
        never_varies = all(content.blocks == contents[0].blocks for content in contents)
        for block, count in Counter(
            block for content in contents for block in content.blocks
        ).items():
            if is_constant(count, len(contents), len(pages), never_varies):
                wrapper.template.add((*scoped_slot, block))
    for scoped_slot, contents in group_by_slot().items():
        if is_main(sum(content.is_main for content in contents), len(contents)):
            wrapper.main.add(scoped_slot)
    return wrapper


def is_constant(block_pages, slot_pages, site_pages, never_varies):
    """Check whether nearly all pages with the slot have the block, or the slot never varies. Accepts scalars or Columns."""
    is_frequent = (block_pages >= _FIRM_PAGES) & (
        block_pages >= _FIRM_SHARE * slot_pages
    )
    return is_frequent | never_varies & (slot_pages >= 2) & (
        4 * slot_pages >= site_pages
    )


def is_main(votes, slot_pages):
    """Check whether most pages with the slot vote for it as the main content region. Accepts scalars or Columns."""
    return (votes >= 2) & (2 * votes > slot_pages)


def to_outline(page: Node) -> str:
    """Serialize a page's tree to JSON, keeping only the digest and length of each block."""

    def encode(node: Node) -> list:
        blocks = [(digest(block), len(block)) for block in node.blocks]
        return [
            node.tag,
            node.label,
            list(map(encode, node.children)),
            blocks,
            node.link_chars,
        ]

    return json.dumps(encode(page), separators=(",", ":"))


def from_outline(source: str) -> Node:
    def decode(
        tag: str, label: str, children: list, blocks: list, link_chars: int
    ) -> Node:
        summaries = [_BlockSummary(*block) for block in blocks]
        return Node(
            tag,
            label,
            children=[decode(*child) for child in children],
            blocks=summaries,
            link_chars=link_chars,
        )

    return decode(*json.loads(source))


def digest(block: str | _BlockSummary) -> int:
    if isinstance(block, _BlockSummary):
        return block.digest
    return int.from_bytes(blake2b(block.encode(), digest_size=8).digest(), signed=True)


def _hash_key(*parts: int | str) -> int:
    return digest(repr(parts))


def _compute_slot_keys(page: Node, alignment: dict[Node, Slot]) -> dict[Node, int]:
    """Return the slot key of every node, with parents ordered before their children.

    A matched node is keyed by its position in the seed tree, an unmatched node by its position among unmatched
    siblings with the same label, and a node in a series by its label. Each key also includes the parent's key.
    """
    keys = {page: 0}
    for node in (node for node in page.walk() if node.children):
        seed_indices = (
            {slot: index for index, slot in enumerate(alignment[node].children)}
            if node in alignment
            else {}
        )
        unmatched_counts = defaultdict(int)
        for child in _non_series_children(node):
            unmatched_counts[child.label] += child not in alignment
            position = (
                [seed_indices[alignment[child]]]
                if child in alignment
                else [child.label, unmatched_counts[child.label]]
            )
            keys[child] = _hash_key(keys[node], *position)
        keys |= {
            child: _hash_key(keys[node], child.label)
            for child in node.children
            if child not in keys
        }
    return keys


def _non_series_children(node: Node) -> list[Node]:
    """Return the children that are not part of a series and therefore get their own slot."""
    if len(node.children) <= _MIN_SERIES_LENGTH:
        return node.children
    label_counts = Counter(child.label for child in node.children)
    return [
        child
        for child in node.children
        if label_counts[child.label] <= _MIN_SERIES_LENGTH
    ]


def _match_trees(slot: Slot, node: Node) -> tuple[int, list[tuple[Node, Slot]]]:
    """Find the maximum-weight matching that preserves parents and sibling order (simple tree matching).

    A pair has weight 1, or 2 if the node contains a block in `slot.known`, which disambiguates similar siblings.
    """
    indices_by_label = defaultdict(list)
    for index, candidate in enumerate(slot.children):
        indices_by_label[candidate.label].append(index)
    # The best partial matchings so far, sorted by the last slot index they use. Weights are strictly increasing.
    end_indices, weights, chains = [-1], [0], [None]
    for child in _non_series_children(node):
        for index in reversed(indices_by_label[child.label]):
            weight, pairs = _match_trees(slot.children[index], child)
            insert_at = bisect_left(end_indices, index)
            weight += weights[insert_at - 1]
            if weight > weights[bisect_right(end_indices, index) - 1]:
                dominated = slice(insert_at, bisect_right(weights, weight))
                end_indices[dominated], weights[dominated], chains[dominated] = (
                    [index],
                    [weight],
                    [(pairs, chains[insert_at - 1])],
                )
    matched, chain = [(node, slot)], chains[-1]
    while chain:
        pairs, chain = chain
        matched += pairs
    return (
        weights[-1] + 1 + (not slot.known.isdisjoint(map(digest, node.blocks))),
        matched,
    )


def _merge_into_tree(slot: Slot, node: Node, alignment: dict[Node, Slot]) -> None:
    """Record a page's block digests in each slot, and insert slots for unmatched nodes after their matched siblings."""
    slot.known.update(map(digest, node.blocks))
    index = 0
    for child in _non_series_children(node):
        if child in alignment:
            index = slot.children.index(alignment[child], index)
        else:
            slot.children.insert(index, Slot(child.label))
        _merge_into_tree(slot.children[index], child, alignment)
        index += 1


def _find_most_varying_node(page: Node, weights: dict[Node, int]) -> Node:
    """Descend towards the non-template text, stopping where a node holds it directly or splits it across children."""

    def has_headline(node: Node) -> bool:
        return any(
            weights[child] and (child.label.startswith("h1") or has_headline(child))
            for child in node.children
        )

    def find_dominant_child(node: Node) -> Node | None:
        shares = {
            child: weights[child] / weights[node]
            for child in node.children
            if weights[child]
        }
        if (
            not shares
            or sum(share for child, share in shares.items() if child.label == TEXT_TAG)
            >= _OWN_SHARE
        ):
            return None
        with_headline = [
            child
            for child, share in shares.items()
            if share >= _TITLED_SHARE and has_headline(child)
        ]
        best = max(with_headline or shares, key=shares.get)
        is_repeated = (
            best.label not in ("div", "td")
            and sum(child.label == best.label for child in shares) > 1
        )
        return (
            best
            if not is_repeated and (with_headline or shares[best] >= _MAIN_SHARE)
            else None
        )

    node = page
    while dominant_child := find_dominant_child(node):
        node = dominant_child
    return node
