"""Longest common subsequence of two lists of lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

#: Bits kept to trace one alignment back. Longer lists are halved first.
_TRACE_BITS = 1 << 28


def _rows(a: Sequence[Hashable], b: Sequence[Hashable]):
    """For each beginning of ``a``, a number whose zero bits mark where its alignment with ``b`` gets longer."""
    at: dict[Hashable, int] = defaultdict(int)
    for j, line in enumerate(b):
        at[line] |= 1 << j
    full = row = (1 << len(b)) - 1
    for line in a:
        both = row & at.get(line, 0)
        row = ((row + both) | (row - both)) & full
        yield row


def _lengths(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[int]:
    """Length of the alignment of all of ``a`` with each beginning of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    out = [0]
    for bit in reversed(format(row, f"0{len(b)}b")):
        out.append(out[-1] + (bit == "0"))
    return out


def common(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[int]:
    """Places in ``a`` of the lines of a longest common subsequence of ``a`` and ``b``, in order."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        low, high, start, end = todo.pop()
        while low < high and start < end and a[low] == b[start]:
            out.append(low)
            low, start = low + 1, start + 1
        while low < high and start < end and a[high - 1] == b[end - 1]:
            out.append(high - 1)
            high, end = high - 1, end - 1
        if low == high or start == end:
            continue
        if high - low > 1 and (high - low) * (end - start) > _TRACE_BITS:
            middle = (low + high) // 2
            before = _lengths(a[low:middle], b[start:end])
            after = _lengths(a[middle:high][::-1], b[start:end][::-1])[::-1]
            cut = start + max(range(len(before)), key=lambda j: before[j] + after[j])
            todo += [(low, middle, start, cut), (middle, high, cut, end)]
            continue
        rows = list(_rows(a[low:high], b[start:end]))
        i, j = high - low, end - start
        while i and j:
            if rows[i - 1] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if not i or rows[i - 1] >> (j - 1) & 1:
                out.append(low + i)
                j -= 1
    return sorted(out)
