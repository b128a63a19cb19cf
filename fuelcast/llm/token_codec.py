"""Compress token ids by mixing predictions from the last two, one and no ids.

Ids are cut into blocks that are reset, checksummed and decoded independently.
Many blocks are coded side by side, one numpy lane each, as one block alone
must be decoded id by id.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 8192  # ids; also the most symbols that a block can have
RELEARN = 1024  # ids between updates of the order-0 frequencies
BITS, VOTE_BITS = 16, 12  # frequencies add up to these powers of two
HEADER = "<4sIIII"  # mark, ids, CRC-32 of the ids, symbols, bytes of the symbol list
MARK = b"TCM1"
_U = np.uint64
LEAST, TOP = _U(1 << 32), _U(48)


class Lanes:
    """One 64-bit range coder for each block, moving 16 bits at a time."""

    def __init__(self, n: int, data: list[np.ndarray] | None = None):
        self.low, self.span = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
        self.at = np.zeros(n, np.int64)
        width = max(map(len, data)) + 8 if data else 4 * BLOCK
        self.words = np.zeros((width, n), np.uint16)  # lanes move on at about the same pace
        self.code = None
        if data:
            for lane, words in enumerate(data):
                self.words[:len(words), lane] = words
            self.code = np.zeros(n, np.uint64)
            for _ in range(4):
                self._next(np.arange(n))

    def _next(self, lanes: np.ndarray) -> None:
        at = np.minimum(self.at[lanes], len(self.words) - 1)  # a damaged block may run past its end
        self.code[lanes] = self.code[lanes] << _U(16) | self.words[at, lanes]
        self.at[lanes] += 1

    def target(self, lanes, bits: int) -> np.ndarray:
        """Where the next symbol lies in the cumulative frequencies."""
        value = (self.code[lanes] - self.low[lanes]) // (self.span[lanes] >> _U(bits))
        return np.minimum(value, _U((1 << bits) - 1)).astype(np.int64)

    def narrow(self, lanes, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        """Code a symbol of the given share of the range, and move settled bits out."""
        unit = self.span[lanes] >> _U(bits)
        self.low[lanes] += unit * start.astype(np.uint64)
        span = self.span[lanes] = unit * size.astype(np.uint64)
        short = np.flatnonzero(span < LEAST)
        if isinstance(lanes, np.ndarray):
            short = lanes[short]
        while len(short):
            low, span = self.low[short], self.span[short]
            crossing = (low >> TOP) != ((low + (span - _U(1))) >> TOP)
            if crossing.any():  # give up the part beyond the next carry
                span = np.where(crossing, (~low + _U(1)) & _U((1 << 48) - 1), span)
            if self.code is None:
                self.words[self.at[short], short] = (low >> TOP).astype(np.uint16)
                self.at[short] += 1
            else:
                self._next(short)
            self.low[short], self.span[short] = low << _U(16), span << _U(16)
            short = short[self.span[short] < LEAST]

    def finish(self) -> list[bytes]:
        tail = (self.low[:, None] >> np.array([48, 32, 16, 0], np.uint64)).astype(np.uint16)
        return [np.concatenate([w[:n], t]).astype("<u2").tobytes() for w, n, t in zip(self.words.T, self.at, tail)]


class Mixer:
    """Adaptive predictions of each block's next symbol.

    Order 2 and order 1 name the symbol that last followed the same context;
    order 0 has a frequency for every symbol.  Each order's share of the range
    follows how often it was right when the orders agreed as they do now.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.lane = np.arange(n)
        self.row = self.lane * BLOCK
        self.after_two, self.after_one = (np.zeros(n * BLOCK, np.uint16) for _ in range(2))  # symbol + 1
        self.last, self.before = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.votes = np.ones((3, 8 * n))
        self.base = np.concatenate([[0], np.cumsum(symbols)])
        self.counts = np.ones(self.base[-1], np.int64)
        self.relearn()

    def relearn(self) -> None:
        """Scale the frequencies of each block to their fixed sum; none falls to zero."""
        sizes = np.diff(self.base)
        running = np.concatenate([[0], np.cumsum(self.counts)])
        own = running[:-1] - np.repeat(running[self.base[:-1]], sizes)
        totals = np.repeat(running[self.base[1:]] - running[self.base[:-1]], sizes)
        place = np.arange(len(own)) - np.repeat(self.base[:-1], sizes)
        # Starts of all blocks in one ascending array, a whole range apart.
        self.starts = (place + own * ((1 << BITS) - np.repeat(sizes, sizes)) // totals
                       + np.repeat(self.lane << BITS, sizes))
        self.starts = np.append(self.starts, len(sizes) << BITS)

    def predict(self, n: int) -> None:
        """Guesses and shares for the first ``n`` blocks."""
        row, last = self.row[:n], self.last[:n]
        self.two_key = row + ((last + self.before[:n] * 2777) & (BLOCK - 1))
        self.one_key = row + last
        self.two, self.one = self.after_two.take(self.two_key), self.after_one.take(self.one_key)
        self.state = self.lane[:n] * 8 + (self.two > 0) + 2 * (self.one > 0) + 4 * (self.two == self.one)
        two, one, none = (votes.take(self.state) for votes in self.votes)
        scale = ((1 << VOTE_BITS) - 3) / (two + one + none)
        self.first = (two * scale).astype(np.int64) + 1
        self.second = self.first + (one * scale).astype(np.int64) + 1

    def learn(self, n: int, symbol: np.ndarray, order: np.ndarray) -> None:
        self.votes[order, self.state] += 1
        self.after_two[self.two_key] = self.after_one[self.one_key] = symbol + 1
        self.before[:n], self.last[:n] = self.last[:n], symbol
        self.counts[self.base[:n] + symbol] += 1


def _code(lanes: Lanes, mixer: Mixer, lengths: np.ndarray, symbols: np.ndarray) -> None:
    """Encode ``symbols`` (ids x blocks), or fill them in when the lanes hold data; longest blocks first."""
    decoding = lanes.code is not None
    for t in range(lengths[0] if len(lengths) else 0):
        n = int(np.count_nonzero(lengths > t)) if t >= lengths[-1] else len(lengths)
        every = slice(0, n)
        if t % RELEARN == 0 and t:
            mixer.relearn()
        mixer.predict(n)
        if decoding:
            target = lanes.target(every, VOTE_BITS)
            order = (target >= mixer.first).astype(np.int64) + (target >= mixer.second)
            symbol = np.where(order == 0, mixer.two, mixer.one).astype(np.int64) - 1
        else:
            symbol = symbols[t, :n]
            missed = symbol + 1 != mixer.two
            order = missed * (1 + (symbol + 1 != mixer.one))
        start = (order > 0) * mixer.first + (order > 1) * (mixer.second - mixer.first)
        end = np.where(order == 0, mixer.first, np.where(order == 1, mixer.second, 1 << VOTE_BITS))
        lanes.narrow(every, start, end - start, VOTE_BITS)
        rest = np.flatnonzero(order == 2)
        if len(rest):
            if decoding:
                value = lanes.target(rest, BITS) + (rest << BITS)
                place = np.searchsorted(mixer.starts, value, "right") - 1
                symbol[rest] = np.minimum(place, mixer.base[rest + 1] - 1) - mixer.base[rest]
            else:
                place = mixer.base[rest] + symbol[rest]
            start = mixer.starts[place]
            # The last symbol of a block ends where the next block's range begins.
            lanes.narrow(rest, start - (rest << BITS), mixer.starts[place + 1] - start, BITS)
        if decoding:
            symbols[t, :n] = symbol
        mixer.learn(n, symbol, order)


def encode(ids: np.ndarray) -> list[bytes]:
    """Blocks of at most 8192 ids (unsigned 32-bit), each readable by itself."""
    ids = ids.astype("<u4")
    parts = [ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK)]
    lengths = np.array([len(part) for part in parts], np.int64)
    symbols, lists = np.zeros((BLOCK, len(parts)), np.int64), []
    for lane, part in enumerate(parts):
        known, symbols[:len(part), lane] = np.unique(part, return_inverse=True)
        lists.append(known)
    if not parts:
        return []
    lanes = Lanes(len(parts))
    _code(lanes, Mixer(np.array([len(known) for known in lists])), lengths, symbols)
    out = []
    for part, known, body in zip(parts, lists, lanes.finish()):
        names = zlib.compress(np.diff(known, prepend=np.uint32(0)).astype("<u4").tobytes(), 1)
        out.append(struct.pack(HEADER, MARK, len(part), zlib.crc32(part.tobytes()), len(known), len(names)) + names + body)
    return out


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of consecutive blocks; raises ``ValueError`` if one is damaged."""
    if not blocks:
        return np.zeros(0, "<u4")
    heads, lists, bodies = [], [], []
    for block in blocks:
        mark, n, check, known, size = struct.unpack_from(HEADER, block)
        if mark != MARK:
            raise ValueError("not a block of token ids")
        heads.append((n, check, known))
        names = np.frombuffer(zlib.decompress(block[struct.calcsize(HEADER):struct.calcsize(HEADER) + size]), "<u4")
        lists.append(np.cumsum(names, dtype=np.uint32))
        bodies.append(np.frombuffer(block, "<u2", offset=struct.calcsize(HEADER) + size))
    lengths = np.array([head[0] for head in heads], np.int64)
    order = np.argsort(-lengths, kind="stable")
    symbols = np.zeros((BLOCK, len(blocks)), np.int64)
    _code(Lanes(len(blocks), [bodies[i] for i in order]), Mixer(np.array([heads[i][2] for i in order])),
          lengths[order], symbols)
    out: list[np.ndarray] = [None] * len(blocks)
    for lane, i in enumerate(order):
        out[i] = lists[i][symbols[:lengths[i], lane]].astype("<u4")
        if zlib.crc32(out[i].tobytes()) != heads[i][1]:
            raise ValueError(f"block {i} fails its checksum")
    return np.concatenate(out)
