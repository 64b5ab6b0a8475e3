"""Adaptive range coding of token ids in independent blocks.

A block mixes three predictors.  The order-2 and order-1 contexts (the last two ids, the
last id) each name the id that followed last time, and order 0 knows how often each id
occurred so far.  How much of the range the two named ids get is learnt for every
combination of their recent hit runs; the rest is shared out by the order-0 frequencies.

A block is cut into equal lanes that are coded side by side with one shared model, so every
NumPy step handles one id of each lane.  All state starts anew with each block, and the
decoder repeats the encoder's steps exactly.
"""

from __future__ import annotations

import numpy as np

# Ids per lane that make a lane worthwhile, and the most lanes of a block.
LANE_IDS, MOST_LANES = 512, 2048
# A step divides the range into 2**12 shares for the choice of predictor, each of them into 2**20 for order 0.
CHOICE_BITS, ORDER0_BITS = 12, 20
STEP_BITS = np.uint64(CHOICE_BITS + ORDER0_BITS)
MOST_IDS = 1 << (ORDER0_BITS - 1)
# Hashed order-2 contexts, and the longest run of hits that is told apart.
CONTEXTS, RUNS = 1 << 20, 16
WORD, TOP, BOTTOM = np.uint64(16), np.uint64(1 << 48), np.uint64(1 << 40)


class _Model:
    """What is known of a block so far."""

    def __init__(self, vocabulary: int, lanes: int):
        if vocabulary > MOST_IDS:
            raise ValueError(f"at most {MOST_IDS} different ids can be coded")
        self.named = [np.zeros(CONTEXTS, np.int32), np.zeros(vocabulary, np.int32)]
        self.run = [np.zeros(CONTEXTS, np.int16), np.zeros(vocabulary, np.int16)]
        # Times the order-2 id, the order-1 id or another came next, by hit runs and by whether both ids are equal.
        self.came = np.ones((RUNS * RUNS * 2, 3), np.int64)
        self.counts = np.zeros(vocabulary, np.int64)
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.steps, self.rebuild_at = 0, 0

    def predict(self) -> None:
        """Name the likely ids of every lane and share out the range."""
        self.slots = [((self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 7) & (CONTEXTS - 1), self.last]
        self.guess = [named[slot] for named, slot in zip(self.named, self.slots)]
        self.runs = [run[slot] for run, slot in zip(self.run, self.slots)]
        self.kind = (self.runs[0].astype(np.int64) * RUNS + self.runs[1]) * 2 + (self.guess[0] == self.guess[1])
        room = (1 << CHOICE_BITS) - 3
        sizes = 1 + self.came * room // self.came.sum(axis=1, keepdims=True)
        sizes[:, 2] = (1 << CHOICE_BITS) - sizes[:, 0] - sizes[:, 1]
        self.sizes = sizes.astype(np.uint64).ravel()
        self.starts = (np.cumsum(sizes, axis=1) - sizes).astype(np.uint64).ravel()
        if self.steps >= self.rebuild_at:
            shares = 1 + self.counts * ((1 << ORDER0_BITS) - len(self.counts)) // max(1, int(self.counts.sum()))
            shares[int(np.argmax(self.counts))] += (1 << ORDER0_BITS) - int(shares.sum())
            self.share = shares.astype(np.uint64)
            self.share_start = (np.cumsum(shares) - shares).astype(np.uint64)
            self.by_place = None
            self.rebuild_at = self.steps + max(1, self.steps // 4)

    def part(self, ids: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids' part of the range."""
        at = self.kind * 3 + choice
        start, size = self.starts[at] << np.uint64(ORDER0_BITS), self.sizes[at]
        named = choice < 2
        return (start + np.where(named, np.uint64(0), size * self.share_start[ids]),
                size * np.where(named, np.uint64(1 << ORDER0_BITS), self.share[ids]))

    def find(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and the choice of predictor, whose parts hold the places."""
        rough, at = place >> np.uint64(ORDER0_BITS), self.kind * 3
        choice = (rough >= self.starts[at + 1]).astype(np.int64) + (rough >= self.starts[at + 2])
        ids = np.where(choice == 0, self.guess[0], self.guess[1]).astype(np.int64)
        other = np.flatnonzero(choice == 2)
        if len(other):
            if self.by_place is None:
                self.by_place = np.repeat(np.arange(len(self.share), dtype=np.int32), self.share.astype(np.int64))
            at = at[other] + 2
            ids[other] = self.by_place[(place[other] - (self.starts[at] << np.uint64(ORDER0_BITS))) // self.sizes[at]]
        return ids, choice

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        self.came += np.bincount(self.kind * 3 + choice, minlength=self.came.size).reshape(self.came.shape)
        np.add.at(self.counts, ids, 1)
        for named, run, slot, guess, runs in zip(self.named, self.run, self.slots, self.guess, self.runs):
            named[slot] = ids
            run[slot] = np.minimum(runs + 1, RUNS - 1) * (guess == ids)
        self.before, self.last = self.last, ids
        self.steps += 1


class _Range:
    """Low end and width of each lane's range, renormalised by 16-bit words without carries."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(2**64 - 1))

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        unit = self.width >> STEP_BITS
        self.low += unit * start
        self.width = unit * size
        lanes = np.flatnonzero(((self.low ^ (self.low + self.width)) < TOP) | (self.width < BOTTOM))
        while len(lanes):
            low, width = self.low[lanes], self.width[lanes]
            settled = (low ^ (low + width)) < TOP
            width = np.where(settled, width, (~low + np.uint64(1)) & (BOTTOM - np.uint64(1)))
            self.shift(lanes, low)
            low, width = low << WORD, width << WORD
            self.low[lanes], self.width[lanes] = low, width
            lanes = lanes[((low ^ (low + width)) < TOP) | (width < BOTTOM)]


class _Writer(_Range):
    def __init__(self, lanes: int, length: int):
        super().__init__(lanes)
        self.words, self.used = np.zeros((lanes, 4 * length + 8), np.uint16), np.zeros(lanes, np.int64)

    def shift(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.words[lanes, self.used[lanes]] = low >> np.uint64(48)
        self.used[lanes] += 1


class _Reader(_Range):
    def __init__(self, words: np.ndarray, starts: np.ndarray):
        super().__init__(len(starts))
        self.words, self.at, self.code = words, starts.copy(), np.zeros(len(starts), np.uint64)
        for _ in range(4):
            self.shift(np.arange(len(starts)), self.low)

    def shift(self, lanes: np.ndarray, low: np.ndarray) -> None:
        self.code[lanes] = self.code[lanes] << WORD | self.words[self.at[lanes]]
        self.at[lanes] += 1

    def place(self) -> np.ndarray:
        return np.minimum((self.code - self.low) // (self.width >> STEP_BITS), (np.uint64(1) << STEP_BITS) - np.uint64(1))


def _lanes(n: int) -> tuple[int, int]:
    """Number of lanes and ids per lane; the last lane may be shorter."""
    lanes = min(MOST_LANES, max(1, n // LANE_IDS))
    length = -(-n // lanes)
    return -(-n // length), length


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code ids below ``vocabulary``; the number of ids is needed to decode them."""
    n = len(ids)
    if not n:
        return b""
    lanes, length = _lanes(n)
    grid = np.zeros(lanes * length, np.int64)
    grid[:n] = ids
    model, out = _Model(vocabulary, lanes), _Writer(lanes, length)
    for step in np.ascontiguousarray(grid.reshape(lanes, length).T):
        model.predict()
        choice = np.where(step == model.guess[0], 0, np.where(step == model.guess[1], 1, 2))
        out.narrow(*model.part(step, choice))
        model.learn(step, choice)
    for _ in range(4):
        out.shift(np.arange(lanes), out.low)
        out.low = out.low << WORD
    kept = np.arange(out.words.shape[1]) < out.used[:, None]
    return out.used.astype("<u4").tobytes() + out.words[kept].astype("<u2").tobytes()


def decode_block(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    if not n:
        return np.zeros(0, np.int64)
    lanes, length = _lanes(n)
    used = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.frombuffer(data, "<u2", offset=4 * lanes).astype(np.uint64)
    # A lane may look at a few words behind its end, which belong to the next.
    source = _Reader(np.append(words, np.zeros(4, np.uint64)), np.concatenate([[0], np.cumsum(used)[:-1]]))
    model, grid = _Model(vocabulary, lanes), np.zeros((length, lanes), np.int64)
    for step in grid:
        model.predict()
        ids, choice = model.find(source.place())
        source.narrow(*model.part(ids, choice))
        model.learn(ids, choice)
        step[:] = ids
    return grid.T.reshape(-1)[:n]
