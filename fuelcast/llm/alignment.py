"""The cheapest edits that turn a conversation's roles into ``(s?(ua)+)?``.

Roles are aligned with the grammar's strings by edit distance.  Strings of
different lengths share their ends, so one table, filled from the last turn
backwards, holds the alignments with all of them: cell (i, r) is the cheapest
way to turn the turns from i on into the last r roles.  Only cells within reach
of the cost of a simple repair are filled.  Long conversations are aligned
piece by piece; all that a piece needs to know of what follows is the best way
to end empty, with an assistant's turn or with a user's turn first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, OTHER_COST = 4, 3
# A turn's code: its role's place in ROLES (3: any other), plus its fault.
ROLES = "uas"
TRUNCATED, UNWANTED = 4, 8
PIECE = 256
NEVER = 1 << 29

# What the target may start with: nothing, an assistant's turn, a user's, or a system turn still to come.
EMPTY, ASSISTANT, USER, SYSTEM = range(4)
Ending = tuple[int, str]
AT_THE_END: list[Ending] = [(0, ""), (OTHER_COST, INSERT), (2 * OTHER_COST, 2 * INSERT), (NEVER, "")]


def _simple_repair(codes: bytes, left: int) -> int:
    """What it costs to delete unwanted turns only, if the target has ``left`` roles after them; one more may be inserted."""
    cost = OTHER_COST
    for code in reversed(codes):
        if code & UNWANTED:
            cost += DELETE_COST
        else:
            left += 1
            cost += OTHER_COST * (((code & 3) != left % 2) + (code >= TRUNCATED))
    return cost


def _extend(codes: bytes, endings: list[Ending]) -> list[Ending]:
    """The best endings from the first of these turns on, given those after the last one."""
    n = len(codes)
    unwanted = np.array([code >= UNWANTED for code in codes])
    wanted = np.append(np.cumsum(~unwanted[::-1])[::-1], 0)
    truncated = sum(TRUNCATED <= code < UNWANTED for code in codes)
    cheapest = min(cost for cost, _ in endings[:SYSTEM])
    spare = (min(endings[left][0] + _simple_repair(codes, left) for left in (EMPTY, ASSISTANT, USER)) - cheapest
             - DELETE_COST * int(unwanted.sum()) - OTHER_COST * truncated)
    most_inserts, most_deletes = spare // OTHER_COST, spare // DELETE_COST + truncated

    width = int(wanted[0]) + most_inserts + 3
    places = np.arange(width)
    table = np.full((n + 1, width), NEVER)
    table[n, :3] = [cost for cost, _ in endings[:SYSTEM]]
    table[n, 3:] = table[n, 2] + OTHER_COST * (places[3:] - 2)
    # By role: what it costs to give a turn the role at each place; an odd number of roles left starts with the assistant's.
    given = [np.where(places % 2 == role, 0, OTHER_COST) for role in (0, 1)] + [np.full(width, OTHER_COST)] * 2
    for i in range(n - 1, -1, -1):
        low, high = max(0, wanted[i] - most_deletes), wanted[i] + most_inserts + 3
        row = table[i + 1, low:high] + DELETE_COST
        if not unwanted[i]:
            shift = max(low, 1)
            kept = table[i + 1, shift - 1:high - 1] + given[codes[i] & 3][shift:high] + OTHER_COST * (codes[i] >= TRUNCATED)
            np.minimum(row[shift - low:], kept, out=row[shift - low:])
        row -= OTHER_COST * places[low:high]
        np.minimum.accumulate(row, out=row)
        table[i, low:high] = row + OTHER_COST * places[low:high]

    def audit(i: int, left: int) -> str:
        """The first in ASCII order of the cheapest edits from cell (i, left) on."""
        edits = []
        while i < n or left > 2:
            cost = table[i, left]
            if i < n and table[i + 1, left] + DELETE_COST == cost:
                edits.append(DELETE)
                i += 1
            elif left and table[i, left - 1] + OTHER_COST == cost:
                edits.append(INSERT)
                left -= 1
            else:
                edits.append(KEEP if (codes[i] & 3) == left % 2 else REROLE)
                i, left = i + 1, left - 1
        return "".join(edits) + endings[left][1]

    def best(i: int, first: int) -> Ending:
        """Compares the edits for targets of all lengths that start alike."""
        costs = table[i, first::2]
        least = int(costs.min())
        return (least, min(audit(i, first + 2 * int(k)) for k in np.flatnonzero(costs == least))) if least < NEVER else (NEVER, "")

    system = [(DELETE_COST * n + endings[SYSTEM][0], DELETE * n + endings[SYSTEM][1])]
    for i, code in enumerate(codes):
        if code < UNWANTED and code & 3 == 2:
            cost, edits = best(i + 1, USER)
            system.append((DELETE_COST * i + OTHER_COST * (code >= TRUNCATED) + cost, DELETE * i + KEEP + edits))
    return [(DELETE_COST * n + endings[EMPTY][0], DELETE * n + endings[EMPTY][1]), best(0, ASSISTANT), best(0, USER), min(system)]


@lru_cache(1 << 16)
def cheapest_edits(codes: bytes) -> Ending:
    """Cost and edits (one letter each) for turns with these codes; of equally cheap ones the first in ASCII order.

    Keeping a turn is free, a new role or an inserted turn costs 3, a deletion
    4, and a truncated turn that stays 3 more.  Unwanted turns are deleted.
    """
    endings = AT_THE_END
    for end in range(len(codes), 0, -PIECE):
        endings = _extend(codes[max(0, end - PIECE):end], endings)
    return min(endings[EMPTY], endings[USER], endings[SYSTEM])
