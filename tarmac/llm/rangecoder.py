"""Adaptive context-mixing range coder for token ids.

A block of ids is cut into lanes of equal length, and all lanes are coded in
step with NumPy, one id each at a time. The lanes share one model, which starts
afresh with every block and learns after every step, so a block can be decoded
without any other. An id's interval is the weighted sum of what three predictions
of the next id give it:

- order 2: the id that followed the last two ids before,
- order 1: the id that followed the last id before,
- order 0: how often each id has occurred.

The weights are learned per degree of the first two's past success.
"""

from __future__ import annotations

import numpy as np

_STEPS = 1024  # ids in a lane, at most; short lanes adapt on more ids at once, long ones need fewer NumPy calls
_MIX_BITS = 10
_MOST = 1 << 20  # of all order-0 counts together
_REFRESH = 16  # steps after which new order-0 counts take effect
_U = np.uint64
_TOP, _BOTTOM, _WORD = _U(1 << 48), _U(1 << 32), _U(16)


class _Model:
    """What the coder has learned so far; encoder and decoder keep equal ones."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.last = np.zeros(lanes, np.int64)
        self.last2 = np.zeros(lanes, np.int64)
        self.next1, self.sure1 = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int8)
        self.next2, self.sure2 = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int8)
        self.hits = np.ones((16, 3), np.int64)
        self.counts = np.ones(vocabulary, np.int64)
        self.below = np.arange(vocabulary + 1, dtype=_U)
        self.owner = None
        self.seen: list[np.ndarray] = []
        self.steps = 0
        self.predict()

    def predict(self) -> None:
        self.at1 = self.last & 0xFFFF
        self.at2 = (self.last2 * 40503 + self.last * 2654435761 >> 7) & 0xFFFFF
        self.guess1, self.guess2 = self.next1[self.at1], self.next2[self.at2]
        self.trust = self.sure2[self.at2].astype(np.int64) * 4 + self.sure1[self.at1]
        share = self.hits * ((1 << _MIX_BITS) - 3) // self.hits.sum(1, keepdims=True) + 1
        share[:, 2] = (1 << _MIX_BITS) - share[:, 0] - share[:, 1]
        total = self.below[-1]
        self.weight2, self.weight1, self.weight0 = share.astype(_U).T[:, self.trust]
        self.weight2 *= total
        self.weight1 *= total
        self.total = total << _U(_MIX_BITS)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's share of ``total``: what order 2 and order 1 add to an id lies at its start."""
        start = self.weight0 * self.below[ids] + self.weight1 * (self.guess1 < ids) + self.weight2 * (self.guess2 < ids)
        size = self.weight0 * (self.below[ids + 1] - self.below[ids])
        return start, size + self.weight1 * (self.guess1 == ids) + self.weight2 * (self.guess2 == ids)

    def id_at(self, place: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold these places."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.counts)
        first = self.guess1 < self.guess2
        for one in (first, ~first):  # take out what the lower guess got, then what the higher one did
            start = self.weight0 * self.below[np.where(one, self.guess1, self.guess2)]
            place = place - np.minimum(np.maximum(place, start) - start, np.where(one, self.weight1, self.weight2))
        return self.owner[(place // self.weight0).astype(np.int64)]

    def learn(self, ids: np.ndarray) -> None:
        kind = np.where(self.guess2 == ids, 0, np.where(self.guess1 == ids, 1, 2))
        self.hits += np.bincount(self.trust * 3 + kind, minlength=48).reshape(16, 3)
        for guess, at, follow, sure in (
            (self.guess1, self.at1, self.next1, self.sure1),
            (self.guess2, self.at2, self.next2, self.sure2),
        ):
            was, right = sure[at], guess == ids
            follow[at] = np.where(right | (was > 0), guess, ids)
            sure[at] = np.where(right, np.minimum(was + 1, 3), np.maximum(was - 1, 0))
        self.seen.append(ids[kind == 2])
        self.steps += 1
        if self.steps % _REFRESH == 0:
            self.counts += 8 * np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            while self.counts.sum() > _MOST:
                self.counts = (self.counts + 1) >> 1
            np.cumsum(self.counts, out=self.below[1:].view(np.int64))
            self.owner, self.seen = None, []
        self.last2, self.last = self.last, ids
        self.predict()


def _shifts(low: np.ndarray, width: np.ndarray):
    """The lanes whose interval is settled in its highest 16 bits, again and again; shifts those bits out."""
    while True:
        crossing = (low ^ (low + width)) >= _TOP
        ready = ~crossing | (width < _BOTTOM)
        lanes = np.flatnonzero(ready)
        if not len(lanes):
            return
        narrow = crossing[lanes]
        part = low[lanes]
        yield lanes, part >> _U(48)
        wide = np.where(narrow, (~part + _U(1)) & (_BOTTOM - _U(1)), width[lanes])
        low[lanes], width[lanes] = part << _WORD, wide << _WORD


def _lanes(n: int) -> int:
    return max(1, -(-n // _STEPS))


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """``ids`` (each below ``vocabulary``, at most 2**20 - 1) as bytes; :func:`decode` gives them back."""
    n = len(ids)
    lanes = _lanes(n)
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    owners, words = [], []
    for now in table:
        start, size = model.interval(now)
        width //= model.total
        low += width * start
        width *= size
        for lane, word in _shifts(low, width):
            owners.append(lane)
            words.append(word.astype(np.uint16))
        model.learn(now)
    for _ in range(4):
        owners.append(np.arange(lanes))
        words.append((low >> _U(48)).astype(np.uint16))
        low <<= _WORD
    owner = np.concatenate(owners).astype(np.uint32)
    sizes = np.bincount(owner, minlength=lanes).astype("<u4")
    body = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u2")
    return sizes.tobytes() + body.tobytes()


def decode(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode` turned into ``data``."""
    lanes = _lanes(n)
    steps = -(-n // lanes)
    sizes = np.frombuffer(data, "<u4", lanes)
    words = np.concatenate([np.frombuffer(data, "<u2", offset=4 * lanes), np.zeros(4, "<u2")]).astype(_U)
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _WORD | words[at]
        at += 1
    model = _Model(lanes, vocabulary)
    low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0))
    table = np.empty((steps, lanes), np.int64)
    for now in table:
        width //= model.total
        now[:] = model.id_at((code - low) // width)
        start, size = model.interval(now)
        low += width * start
        width *= size
        for lane, _ in _shifts(low, width):
            code[lane] = code[lane] << _WORD | words[at[lane]]
            at[lane] += 1
        model.learn(now.copy())
    return table.T.reshape(-1)[:n]
