"""Suffix arrays by grouping suffixes on their longest Lyndon prefix."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order, in linear time.

    Groups start as the suffixes with equal first symbols and are taken from
    the largest down.  A suffix of the current group extends the Lyndon prefix
    of the nearest earlier suffix that is still in a lower group; suffixes
    extended more often move further up, into new groups right above their old
    one.  Once all are done, a group holds the suffixes with equal Lyndon
    prefixes.  Every suffix then follows from the smaller suffix that ends its
    prefix, so one pass over the result fills each group in order.
    """
    n = len(text)
    symbols = sorted(set(text))
    first = {symbol: g for g, symbol in enumerate(symbols)}
    group = [first[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for at, g in enumerate(group):
        members[g].append(at)
    below, above = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    smaller, done = [-1] * n, [False] * n
    start, left = {}, n
    current = len(symbols) - 1
    while current >= 0:
        mine = [at for at in members[current] if group[at] == current]
        left -= len(mine)
        start[current] = left
        for at in mine:
            done[at] = True
        mine.sort()
        extended: dict[int, int] = {}
        for at in mine:
            before = at - 1
            while before >= 0 and done[before]:
                before = smaller[before]
            smaller[at] = before
            if before >= 0:
                extended[before] = extended.get(before, 0) + 1
        order = extended.items()
        if len(mine) > len(extended) > 1:
            order = sorted(order, key=lambda item: -item[1])  # the most extended are the largest
        opened: dict[tuple[int, int], int] = {}
        for before, times in order:
            old = group[before]
            new = opened.get((old, times))
            if new is None:
                new = opened[old, times] = len(members)
                members.append([])
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            group[before] = new
            members[new].append(before)
        current = below[current]

    suffixes, placed = [n] * n, [False] * n
    for k in range(-1, n):
        at = (suffixes[k] if k >= 0 else n) - 1
        while at >= 0 and not placed[at]:
            placed[at] = True
            suffixes[start[group[at]]] = at
            start[group[at]] += 1
            at = smaller[at]
    return suffixes
