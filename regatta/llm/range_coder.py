"""Compress token ids with an adaptive range coder.

Ids are cut into blocks that are coded side by side, one numpy lane a block.  Each block starts from the same model, so
any block can be read alone.  For every id, two tables tell what followed the last two ids and the last id when they were last
seen.  The order-2 prediction, the order-1 prediction and the order-0 odds of the high part of the id share one scale, each with
a weight that is learned; where both predictions name the same id, their weights add up.  Whether each context was right
the last time selects the weights.  Another symbol gives the low part of an id that no prediction names.  Weights and
odds are estimated anew whenever the block has grown fourfold.
"""

from __future__ import annotations

import zlib

import numpy as np

MAX_ID = 253 * 256
BITS = 12  # odds of one symbol sum to 2 ** BITS
TOTAL = 1 << BITS
CONTEXTS = 1 << 10
ROWS, LOW = 5, 4
FIRST_ESTIMATE = 64
BOTH = 256  # what both predictions name has the first two symbols' shares
ROW = BOTH + 1
SHARE_BITS = BITS + 1
LOG_STEPS = 256  # symbols are counted in parts, which bounds the memory
UNIT = np.uint64(28)  # bits of code written at a time; the coder's range stays above 2 ** 28 and below 2 ** 56
_LOWEST, _WHOLE = np.uint64(1 << 28), np.uint64((1 << 56) - 1)
_DOUBLE = np.uint64(2 * BITS)


class _Model:
    """Predictions and odds of all lanes: four rows of odds for the first symbol of an id and one for its low part.

    What followed a context and whether that was predicted share one number, as do start and width of a symbol's share of the
    odds, so that each takes one look-up.  Entries of all lanes lie side by side: the frequent ones then stay in a core's cache.
    """

    def __init__(self, lanes: int, steps: int, decoding: bool):
        self.lanes, self.lane = lanes, np.arange(lanes)
        self.seen = [np.zeros(CONTEXTS * lanes, np.int32) for _ in range(2)]
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.counts = np.zeros((ROWS, 256, lanes), np.int32)
        self.shares = np.empty((ROWS, ROW, lanes), np.int32)
        self.symbols = np.empty((ROWS, lanes, TOTAL), np.uint8) if decoding else None
        self.steps, self.due = 0, [FIRST_ESTIMATE << 2 * i for i in range(24) if FIRST_ESTIMATE << 2 * i < steps]
        self._estimate()

    def _estimate(self) -> None:
        """Turn counts into running sums of odds, each symbol at least 1, and for decoding into a way back."""
        if self.steps:
            for i in range(0, len(self.log), LOG_STEPS):
                found = np.bincount(self.log[i : i + LOG_STEPS].ravel(), minlength=self.shares.size).reshape(self.shares.shape)
                self.counts += found[:, :BOTH].astype(np.int32)
                self.counts[:, :2] += found[:, BOTH:].astype(np.int32)
        # After the last estimate, nothing is counted.
        self.next = self.due.pop(0) if self.due else 0
        self.log = np.empty((max(0, self.next - self.steps), 2, self.lanes), np.int32)
        for row, counts in enumerate(self.counts):
            running = np.cumsum(counts, axis=0, dtype=np.int32)
            running[:, running[-1] == 0] = np.arange(1, 257)[:, None]
            start = np.zeros((257, self.lanes), np.int32)
            # Such quotients are exact: the numbers are whole and far below 2 ** 53.
            start[1:] = running * float(TOTAL - 256) / running[-1]
            start[1:] += np.arange(1, 257, dtype=np.int32)[:, None]
            width = np.diff(start, axis=0)
            self.shares[row, :BOTH] = start[:-1] << SHARE_BITS | width
            self.shares[row, BOTH] = start[2]
            if self.symbols is not None:
                symbols = np.repeat(np.tile(np.arange(256, dtype=np.uint8), self.lanes), width.T.ravel())
                self.symbols[row] = symbols.reshape(self.lanes, TOTAL)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the last two ids and the last id predict, and the row of weights that their records select."""
        self.at = self.pair * self.lanes + self.lane, (self.last & (CONTEXTS - 1)) * self.lanes + self.lane
        two, one = self.seen[0].take(self.at[0]), self.seen[1].take(self.at[1])
        self.guess = two >> 1, one >> 1
        return *self.guess, ((two & 1) << 1) + (one & 1)

    def share(self, low: bool, row: np.ndarray | int, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the symbols' shares of the odds in a row; ``low`` tells the low part from the first symbol."""
        at = (symbol + row * ROW) * self.lanes + self.lane
        if self.next:
            self.log[self.next - self.steps - 1, int(low)] = at
        share = self.shares.take(at)
        return share >> SHARE_BITS, share & ((1 << SHARE_BITS) - 1)

    def learn(self, ids: np.ndarray) -> None:
        doubled = ids.astype(np.int32) << 1
        for seen, at, guess in zip(self.seen, self.at, self.guess, strict=True):
            seen[at] = doubled + (guess == ids)
        self.pair = ((self.last << 5) ^ ids) & (CONTEXTS - 1)
        self.last = ids
        self.steps += 1
        if self.steps == self.next:
            self._estimate()


def _joint(first: tuple, low: tuple, hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval of both symbols of an id together; a prediction that holds needs no low part."""
    start = first[0] * TOTAL + first[1] * np.where(hit, 0, low[0])
    return start.astype(np.uint64), (first[1] * np.where(hit, TOTAL, low[1])).astype(np.uint64)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode a matrix of ids, one block a row."""
    lanes, steps = ids.shape
    if ids.size and (ids.min() < 0 or ids.max() >= MAX_ID):
        raise ValueError(f"ids must lie in 0..{MAX_ID - 1}")
    model = _Model(lanes, steps, False)
    base, width = np.zeros(lanes, np.uint64), np.full(lanes, _WHOLE)
    units, written = np.zeros((steps + 2, lanes), np.uint32), np.ones((steps + 2, lanes), bool)
    for step, column in enumerate(np.ascontiguousarray(ids.T)):
        column = column.astype(np.int64)
        two, one, row = model.predict()
        second, hit = column == one, column == two
        symbol = np.where(hit, second * BOTH, np.where(second, 1, (column >> 8) + 2))
        hit |= second
        low = model.share(True, LOW, column & 255)
        start, size = _joint(model.share(False, row, symbol), low, hit)
        width >>= _DOUBLE
        base += width * start
        width *= size
        full = np.less(width, _LOWEST, out=written[step])
        units[step] = base >> UNIT
        shift = full * UNIT
        base = np.where(full, base & (_LOWEST - np.uint64(1)), base) << shift
        width <<= shift
        model.learn(column)
    units[steps], units[steps + 1] = base >> UNIT, base & (_LOWEST - np.uint64(1))
    flat, sizes = units.T[written.T], written.sum(axis=0)
    while (carry := flat >> np.uint32(28)).any():
        flat &= np.uint32((1 << 28) - 1)
        flat[:-1] += carry[1:]
    ends = np.cumsum(sizes)
    return [_pack(flat[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]


def _pack(units: np.ndarray) -> bytes:
    """Two units of 28 bits in seven bytes."""
    pairs = np.append(units, np.zeros(len(units) % 2, np.uint32)).astype("<u8").reshape(-1, 2)
    return (pairs[:, 0] | pairs[:, 1] << UNIT).view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpack(block: bytes) -> np.ndarray:
    raw = np.zeros((len(block) // 7, 8), np.uint8)
    raw[:, :7] = np.frombuffer(block, np.uint8).reshape(-1, 7)
    pairs = raw.view("<u8").ravel()
    return np.stack([pairs & (_LOWEST - np.uint64(1)), pairs >> UNIT], axis=1).ravel()


def decode_blocks(blocks: list[bytes], steps: int) -> np.ndarray:
    """The ids of equally long blocks, one block a row."""
    lanes = len(blocks)
    parts = [_unpack(block) for block in blocks]
    units = np.concatenate([*parts, np.zeros(1, np.uint64)])
    at = np.cumsum([0] + [len(p) for p in parts[:-1]])
    code, width = units[at] << UNIT | units[at + 1], np.full(lanes, _WHOLE)
    at += 2
    model = _Model(lanes, steps, True)
    symbols = model.symbols
    out = np.empty((steps, lanes), np.uint16)
    slots = np.arange(lanes) * TOTAL
    for step in range(steps):
        two, one, row = model.predict()
        width >>= _DOUBLE
        value = np.minimum(code // width, np.uint64(TOTAL * TOTAL - 1)).astype(np.int64)
        symbol = symbols.take(row * (lanes * TOTAL) + slots + (value >> BITS)).astype(np.int64)
        hit = symbol < 2
        first = model.share(False, row, np.where(hit & (two == one), BOTH, symbol))
        rest = np.where(hit, 0, (value - first[0] * TOTAL) / first[1]).astype(np.int64)
        part = symbols.take(LOW * lanes * TOTAL + slots + rest)
        ids = np.where(hit, np.where(symbol == 0, two, one), ((symbol - 2) << 8) + part)
        start, size = _joint(first, model.share(True, LOW, ids & 255), hit)
        code -= width * start
        width *= size
        full = width < _LOWEST
        shift = full * UNIT
        code = (code << shift) | np.where(full, units.take(at), np.uint64(0))
        width <<= shift
        at += full
        out[step] = ids
        model.learn(ids)
    return out.T


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
