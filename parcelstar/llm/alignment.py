"""Edit distance along a band of diagonals, one bit for each diagonal.

State ``reached[d]`` has a bit for every diagonal on which the read part of
``pattern`` aligns with at most ``d`` edits.  Each character of the pattern
updates all diagonals at once: a match or substitution stays on its diagonal,
a character missing from the text moves one down, an extra one moves one up.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

PAD = b"\xff"  # never part of UTF-8, so it matches nothing
WORD_BYTES = 8
STEPS = WORD_BYTES * np.arange(8)
CELLS = 2_000_000
UNREACHED = -(2**40)


def positions(text: bytes) -> dict[int, int]:
    """For each byte value, a bit mask of the places where it stands in ``text``."""
    found: dict[int, int] = defaultdict(int)
    for i, c in enumerate(text):
        found[c] |= 1 << i
    return found


def band(pattern: bytes, text: bytes, start: int, width: int, budget: int) -> list[int]:
    """The diagonals reached by the whole pattern with at most 0, 1, ... ``budget`` edits.

    ``start`` has a bit for each diagonal on which the alignment may begin;
    bit ``b`` pairs ``pattern[j]`` with ``text[j + b]``, and ``width`` bits are
    looked at.
    """
    places = positions(text)
    every = (1 << width) - 1
    reached = [start]
    for _ in range(budget):
        reached.append(reached[-1] | (reached[-1] << 1) & every)
    for j, c in enumerate(pattern):
        match = places.get(c, 0) >> j
        below = above = 0  # the row with one edit less, before and after this character
        for d, old in enumerate(reached):
            new = old & match | below | below >> 1 | above << 1 & every
            reached[d], below, above = new, old, new
        if not above:
            break
    return reached


def within(a: bytes, b: bytes, budget: int) -> bool:
    """Whether ``a`` becomes ``b`` with at most ``budget`` single-byte edits.

    One step for each byte, however many edits are allowed: the bits say where
    along a column of the band the distance grows or falls by one.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > budget:
        return False
    if len(a) <= budget or not budget:
        return a == b or budget > 0
    width = 2 * budget + 1
    every = (1 << width) - 1
    places = positions(a)
    grows, falls = every ^ ((1 << width - budget - 1) - 1), 0
    edits, last, side = budget, 1 << width - 1, 1 << width - 2
    for i, c in enumerate(b):
        at = i + budget + 1 - width
        match = places.get(c, 0)
        match = (match >> at if at >= 0 else match << -at) & every
        same = ((((match & grows) + grows) ^ grows) | match | falls) & every
        right, left = falls | every ^ (same | grows), same & grows
        if i < len(a) - budget:  # down the band's last diagonal, then along the last row
            edits += not same & last
            if edits > 2 * budget + len(b) - len(a):
                return False
        else:
            edits += bool(right & side) - bool(left & side)
            side >>= 1
        grows, falls = left | every ^ (same >> 1 | right), same >> 1 & right
    return edits <= budget


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` on as one integer each; zeros follow its end."""
    data = np.concatenate([data, np.zeros(WORD_BYTES * (len(STEPS) + 2) - len(data) % WORD_BYTES, np.uint8)])
    out = np.empty(len(data) - WORD_BYTES, "<u8")
    for i in range(WORD_BYTES):
        out[i::WORD_BYTES] = data[i : len(data) - WORD_BYTES + i].view("<u8")
    return out


def _same_bytes(differing: np.ndarray) -> np.ndarray:
    return (np.bitwise_count((differing & -differing) - np.uint64(1)) >> 3).astype(np.int64)


def _in_common(x: np.ndarray, i: np.ndarray, y: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes are equal from places ``i`` and ``j`` on, at ``most``."""
    out = _same_bytes(x[i] ^ y[j])
    going = np.flatnonzero((out == WORD_BYTES) & (most > WORD_BYTES))
    while len(going):
        at = out[going, None] + STEPS
        differing = x[i[going, None] + at] ^ y[j[going, None] + at]
        word = (differing != 0).argmax(1)
        last = differing[np.arange(len(going)), word]
        out[going] += np.where(last != 0, word * WORD_BYTES + _same_bytes(last), WORD_BYTES * len(STEPS))
        going = going[(last == 0) & (out[going] < most[going])]
    return np.minimum(out, most)


def all_within(
    x: np.ndarray, start: np.ndarray, size: np.ndarray, y: np.ndarray, other: np.ndarray, other_size: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """For many pairs at once, whether one range of bytes becomes the other with at most ``budget`` edits.

    ``x`` and ``y`` are the ``byte_words`` of two buffers; a range of ``x`` is
    not longer than its partner in ``y``.  For each number of edits and each
    diagonal only the furthest place reached is kept, so the work grows with the
    square of the edits allowed and hardly with the size.
    """
    near = np.zeros(len(start), bool)
    left, most = np.flatnonzero(other_size - size <= budget), 4
    while len(left):
        few = budget[left] <= most
        these = left[few]
        for part in np.array_split(these, len(these) * most // CELLS + 1):
            if len(part):
                near[part] = _reached(x, start[part], size[part], y, other[part], other_size[part], budget[part])
        left, most = left[~few], 2 * most
    return near


def _reached(x: np.ndarray, i: np.ndarray, n: np.ndarray, y: np.ndarray, j: np.ndarray, m: np.ndarray, budget: np.ndarray) -> np.ndarray:
    near, pair = np.zeros(len(i), bool), np.arange(len(i))
    aside = (budget - (m - n)) // 2  # a path that strays further from the first and last diagonal cannot get back
    diagonal = np.arange(int((m - n + 2 * aside).max()) + 1) - aside[:, None]
    far = np.where(diagonal == 0, 0, UNREACHED)
    for edits in range(int(budget.max()) + 1):
        if edits:
            before = np.pad(far, ((0, 0), (1, 1)), constant_values=UNREACHED)
            far = np.maximum(np.maximum(far, before[:, 2:]) + 1, before[:, :-2])
            far = np.minimum(far, np.minimum(n[:, None], m[:, None] - diagonal))
        far[np.abs(diagonal - (m - n)[:, None]) > (budget - edits)[:, None]] = UNREACHED
        row, column = np.nonzero(far >= 0)
        at, moved = far[row, column], diagonal[row, column]
        far[row, column] += _in_common(x, i[row] + at, y, j[row] + at + moved, np.minimum(n[row], m[row] - moved) - at)
        done = far[np.arange(len(n)), m - n + aside] >= n
        near[pair[done]] = True
        use = ~done & (budget > edits)
        if not use.all():
            pair, i, n, j, m, budget, aside, diagonal, far = (v[use] for v in (pair, i, n, j, m, budget, aside, diagonal, far))
        if not len(pair):
            break
    return near


def best_match(pattern: bytes, text: bytes, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and that part's start and end; None beyond ``budget``."""
    width = max(1, len(text) - len(pattern) + 2 * budget + 1)
    reached = band(pattern, PAD * budget + text, (1 << width) - 1, width, budget)
    edits = next((d for d, bits in enumerate(reached) if bits), None)
    if edits is None:
        return None
    end = max(0, min(len(text), len(pattern) + (reached[edits] & -reached[edits]).bit_length() - 1 - budget))
    before = text[:end][::-1]
    back = band(pattern[::-1], PAD * edits + before, 1 << edits, 2 * edits + 1, edits)[-1]
    length = len(pattern) + (back & -back).bit_length() - 1 - edits if back else len(pattern)
    return edits, max(0, end - length), end
