"""Find maximal repeats in a partition of an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch).

Sorted suffixes with a common prefix form an LCP interval. The intervals nest into a tree, which is
built in a single pass with a stack. An interval's prefix is always right-maximal. It is a maximal
repeat if it is also left-maximal, meaning that its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from typing import NamedTuple

import xxhash

# Sentinel for the preceding byte when it differs between suffixes or a suffix is at the start of a text.
LEFT_DIVERSE = -1


class Suffix(NamedTuple):
    """A suffix array entry representing ``count`` suffixes that match on all bytes read so far.

    ``root`` is the digest of a prefix already known to repeat. ``reach`` is the length of that prefix
    or, if it is periodic, of the whole periodic run. ``tail`` holds the bytes that follow. This avoids
    extra cost for suffixes of long tandem repeats. ``first`` and ``last`` are suffix array ranks.
    """

    root: bytes
    reach: int
    tail: bytes
    left: int
    count: int
    first: int
    last: int


class Group(NamedTuple):
    """A maximal repeat whose ``count`` occurrences are the suffixes ranked ``first`` through ``last``."""

    first: int
    last: int
    length: int
    count: int


class Placement(NamedTuple):
    """The longest maximal repeat starting at an entry, or a reference to the ``border`` entry that resolves it.

    If ``is_open`` is true, the repeat extends to the end of the tails and its full length is not yet known.
    """

    entry: bytes
    first: int
    length: int | None
    is_open: bool | None
    border: int | None


def entry_digest(root: bytes, reach: int, tail: bytes) -> bytes:
    """Return the digest that identifies an entry, used as the join key back to its suffixes."""
    return xxhash.xxh3_128_digest(root + tail, seed=reach)


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of ``a`` and ``b``."""
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )


def _smallest_period(prefix: bytes) -> int:
    """Return the smallest period of ``prefix`` if it is at most half the length, otherwise 0."""
    shift = prefix.find(prefix[: (len(prefix) + 1) // 2], 1)
    return shift if shift > 0 and prefix[shift:] == prefix[:-shift] else 0


def _period_end(text: bytes, pos: int, period: int) -> int:
    step = 64
    while (
        lcp := common_prefix_length(
            text[pos : pos + step], text[pos - period : pos - period + step]
        )
    ) == step:
        pos, step = pos + step, 2 * step
    return pos + lcp


def read_suffixes(
    text: bytes, known_repeats: Iterable[tuple[int, int]], tail_bytes: int
) -> Iterator[tuple]:
    """Yield ``(start, entry, root, reach, tail, left)`` for the suffix at each known repeat.

    ``known_repeats`` must contain ``(start, length)`` pairs in ascending order.
    """
    periods: dict[bytes, int] = {}
    period_ends: dict[bytes, int] = {}
    for start, reach in known_repeats:
        prefix = text[start : start + reach]
        root = xxhash.xxh3_128_digest(prefix)
        if root not in periods:
            periods[root] = _smallest_period(prefix)
        if periods[root]:
            if period_ends.get(root, 0) < start + reach:
                period_ends[root] = _period_end(text, start + reach, periods[root])
            reach = period_ends[root] - start
        tail = text[start + reach : start + reach + tail_bytes]
        yield start, entry_digest(root, reach, tail), root, reach, tail, (
            text[start - 1] if start else LEFT_DIVERSE
        )


@dataclass(slots=True)
class _Interval:
    length: int
    head: Suffix
    left: int
    count: int
    last: int
    ends_with_head: bool
    children: list["_Interval"] = field(default_factory=list)

    def adopt(self, child: "_Interval") -> None:
        self.children.append(child)
        self.count += child.count
        self.last = child.last
        if child.left != self.left:
            self.left = LEFT_DIVERSE


def _build_lcp_array(suffixes: Sequence[Suffix]) -> list[int]:
    """Return the longest common prefix (LCP) length between each suffix and the next, with 0 for the last."""
    return [
        a.reach + (common_prefix_length(a.tail, b.tail) if a.reach == b.reach else 0)
        for a, b in pairwise(suffixes)
    ] + [0]


def _build_interval_tree(suffixes: Sequence[Suffix]) -> _Interval:
    """Build the LCP interval tree using a stack of open intervals ordered by increasing prefix length."""
    stack: list[_Interval] = []
    for suffix, lcp in zip(suffixes, _build_lcp_array(suffixes), strict=True):
        stack.append(
            _Interval(
                suffix.reach + len(suffix.tail),
                suffix,
                suffix.left,
                suffix.count,
                suffix.last,
                True,
            )
        )
        while stack and stack[-1].length > lcp:
            closed = stack.pop()
            if stack and stack[-1].length >= lcp:
                stack[-1].adopt(closed)
            elif lcp:
                stack.append(
                    _Interval(
                        lcp,
                        closed.head,
                        closed.left,
                        closed.count,
                        closed.last,
                        False,
                        [closed],
                    )
                )
    return closed


def _traverse_interval_tree(
    suffixes: Sequence[Suffix], boundaries: set[int], tail_bytes: int
) -> Iterator[Group | Placement | Suffix]:
    """Traverse the interval tree of one root top-down, yielding groups, placements and border entries.

    Intervals containing a rank in ``boundaries`` may continue into an adjacent partition.
    """
    stack = [(_build_interval_tree(suffixes), False, (None, None, None))]
    while stack:
        node, is_parent_on_boundary, longest_repeat = stack.pop()
        head = node.head
        is_on_boundary = head.first in boundaries or node.last in boundaries
        if is_on_boundary or is_parent_on_boundary:
            longest_repeat = None, None, head.first
            if not is_on_boundary:
                yield head._replace(
                    tail=head.tail[: node.length - head.reach],
                    left=node.left,
                    count=node.count,
                    last=node.last,
                )
            elif node.ends_with_head:
                yield head
        elif node.left == LEFT_DIVERSE and node.count > 1:
            is_open = node.length == head.reach + tail_bytes
            longest_repeat = node.length, is_open, None
            if not is_open:
                yield Group(head.first, node.last, node.length, node.count)
        if node.ends_with_head:
            yield Placement(
                entry_digest(head.root, head.reach, head.tail),
                head.first,
                *longest_repeat,
            )
        stack += [(child, is_on_boundary, longest_repeat) for child in node.children]


def scan_suffixes(
    suffixes: Iterable[Suffix], tail_bytes: int, *, is_cut: bool
) -> Iterator[Group | Placement | Suffix]:
    """Yield the maximal repeat groups and one placement per entry. Input must be sorted by root, reach and tail.

    If ``is_cut`` is true, the entries are one partition of a larger array, so the intervals at its
    boundaries cannot be resolved locally. Each subtree below them is collapsed into a single border
    entry. A second scan over the border entries of all partitions finds the remaining groups.
    """
    entries_by_root = (
        list(entries) for _, entries in groupby(suffixes, lambda suffix: suffix.root)
    )
    current_entries = next(entries_by_root, None)
    boundaries = {current_entries[0].first} if current_entries and is_cut else set()
    while current_entries:
        next_entries = next(entries_by_root, None)
        if is_cut and not next_entries:
            boundaries.add(current_entries[-1].last)
        yield from _traverse_interval_tree(current_entries, boundaries, tail_bytes)
        current_entries = next_entries
