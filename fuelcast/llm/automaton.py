"""Repetitions of a sequence, found with a suffix automaton and the access operation of link-cut trees."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def suffix_automaton(items: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and greatest length of every state, and the state of every prefix."""
    follow: list[dict] = [{}]
    link, length, prefixes = [-1], [0], []
    last = 0
    for item in items:
        new = len(length)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and item not in follow[at]:
            follow[at][item] = new
            at = link[at]
        if at >= 0:
            old = follow[at][item]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(length)
                follow.append(follow[old].copy())
                length.append(length[at] + 1)
                link.append(link[old])
                while at >= 0 and follow[at].get(item) == old:
                    follow[at][item] = copy
                    at = link[at]
                link[old] = link[new] = copy
        prefixes.append(new)
        last = new
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top state of the heavy path that each state is on."""
    order = sorted(range(1, len(link)), key=length.__getitem__)
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(order):
        size[link[state]] += size[state]
    for state in order:
        above = link[state]
        if not heavy[above] or size[state] > size[heavy[above]]:
            heavy[above] = state
    top = list(range(len(link)))
    for state in order:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def repetitions(items: Sequence[Hashable], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Maximal runs (start, length, smallest period) of at least that length and that many periods, two or more.

    One item after another is appended.  Each recolours the path from its
    prefix's state to the root with its position; the segments that it
    replaces tell how long a text ended both there and here.  Where the
    distance of the two ends fits into that length often enough, the text
    repeats.  The links no longer change by then, so the coloured segments are
    kept as stacks along heavy paths, which replace fewer than n log n of them.
    """
    link, length, prefixes = suffix_automaton(items)
    top = heavy_paths(link, length)
    segments: dict[int, list[tuple[int, int]]] = {}  # by heavy path: (greatest length, last end), nearest the root last
    found, n = [], len(items)
    for end, state in enumerate(prefixes):
        nearest = -1  # towards the root ends come later; a colour that reaches over several heavy paths counts once
        while state:
            depth, stack = length[state], segments.setdefault(top[state], [])
            replaced = []
            while stack and stack[-1][0] <= depth:
                replaced.append(stack.pop())
            if stack and not (replaced and replaced[-1][0] == depth):
                replaced.append((depth, stack[-1][1]))
            stack.append((depth, end))
            for common, earlier in reversed(replaced):
                if earlier <= nearest:
                    continue
                nearest, period = earlier, end - earlier
                if (common >= (least_repeats - 1) * period and common + period >= least_length
                        and (end + 1 == n or items[end + 1] != items[end + 1 - period])):
                    found.append((end + 1 - common - period, common + period, period))
            state = link[top[state]]
    return sorted(found, key=lambda run: (run[0], run[2]))
