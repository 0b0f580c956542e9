"""Byte-pair encoding of many pre-tokens at once by a rank queue.

All distinct pre-tokens of a batch lie end to end in one linked list of symbols; no pair
reaches over a pre-token's end. A bucket for each merge rank holds the list positions where
that merge applies, and a hierarchical bitmap marks the buckets in use. Finding its first
set bit gives the next merge; positions whose pair has changed since they were queued are
stale and skipped. A merge is applied to all positions of its bucket together, so the cost
per symbol stays flat also for pre-tokens of megabytes.
"""

from __future__ import annotations

import base64
import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex

NO_RANK = np.int32(2**31 - 1)
# Unicode white space; Python's own class also takes four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters, digits and marks as the public vocabularies split them.
BYTE_PATTERN = (rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"""
                rf"""|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+""")
WORD_PATTERN = rf"""'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"""
# A text is first cut at white space; such a stretch splits the same alone as in its text.
BYTE_STRETCH = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
WORD_STRETCH = rf"[^{SPACE}]+"


class RankBitmap:
    """A set of ranks; its least member is found by first set bits in three levels."""

    def __init__(self) -> None:
        self.top = 0
        self.middle: dict[int, int] = {}
        self.low: dict[int, int] = {}

    def add(self, rank: int) -> None:
        a, b = rank >> 12, rank >> 6
        self.top |= 1 << a
        self.middle[a] = self.middle.get(a, 0) | 1 << (b & 63)
        self.low[b] = self.low.get(b, 0) | 1 << (rank & 63)

    def pop_least(self) -> int:
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= self.low[b] - 1
        if not self.low[b]:
            self.middle[a] &= self.middle[a] - 1
            if not self.middle[a]:
                self.top &= self.top - 1
        return rank

    def __bool__(self) -> bool:
        return self.top != 0


class PairTable:
    """Merge rank and resulting symbol of a pair of symbols; open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray,
                 merged: np.ndarray) -> None:
        self.bits = max(4, int(4 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == -1]
            self.keys[slots[free]] = keys[free]  # of several for a slot, one stays
            todo = todo[self.keys[slots[todo]] != keys[todo]]
            slots[todo] = slots[todo] + 1 & (1 << self.bits) - 1
        self.ranks[slots] = rank
        self.merged = np.zeros(int(rank.max(initial=0)) + 1, np.int32)
        self.merged[rank] = merged
        # Ranks whose symbol takes part in an earlier merge; those go one at a time.
        made = np.full(int(max(left.max(initial=0), right.max(initial=0),
                               merged.max(initial=0))) + 1, -1, np.int64)
        made[merged] = rank
        self.early = {int(r) for part in (left, right)
                      for r in made[part][made[part] > rank]}

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.ranks[slots], NO_RANK)
        todo = np.flatnonzero((held != keys) & (held != -1))
        while len(todo):
            slots[todo] = slots[todo] + 1 & (1 << self.bits) - 1
            held = self.keys[slots[todo]]
            hit = held == keys[todo]
            out[todo[hit]] = self.ranks[slots[todo[hit]]]
            todo = todo[~hit & (held != -1)]
        return out


def merge_all(symbols: np.ndarray, lengths: np.ndarray,
              pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """The symbols left after all merges, and how many each pre-token has."""
    n = len(symbols)
    if not n:
        return symbols, np.zeros(len(lengths), np.int64)
    ids = np.append(symbols, 0).astype(np.int32)
    owner = np.append(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), -1)
    after = np.arange(1, n + 2, dtype=np.int32)
    after[n] = n
    before = np.arange(-1, n, dtype=np.int32)
    alive = np.ones(n + 1, bool)
    alive[n] = False

    def rank_at(at: np.ndarray) -> np.ndarray:
        follow = after[at]
        return np.where(owner[at] == owner[follow], pairs.rank(ids[at], ids[follow]), NO_RANK)

    current = np.append(rank_at(np.arange(n)), NO_RANK).astype(np.int32)
    buckets: dict[int, list[np.ndarray]] = {}
    waiting = RankBitmap()

    def push(at: np.ndarray) -> None:
        ranks = current[at]
        at, ranks = at[ranks != NO_RANK], ranks[ranks != NO_RANK]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(at)]
        for rank, start, end in zip(ranks[edges[:-1]].tolist(), edges, edges[1:], strict=False):
            if rank in buckets:
                buckets[rank].append(at[start:end])
            else:
                buckets[rank] = [at[start:end]]
                waiting.add(rank)

    push(np.arange(n, dtype=np.int32))
    while waiting:
        rank = waiting.pop_least()
        queued = buckets.pop(rank)
        at = queued[0] if len(queued) == 1 else np.concatenate(queued)
        at = np.unique(at[current[at] == rank])
        if not len(at):
            continue
        if rank in pairs.early:
            first = np.append(True, owner[at[1:]] != owner[at[:-1]])
            later, at = at[~first], at[first]
            push(later)
        elif len(at) > 1:
            # Where pairs overlap, as in a run of one letter, every second one merges.
            joined = np.append(False, after[at[:-1]] == at[1:])
            if joined.any():
                steps = np.arange(len(at))
                start = np.maximum.accumulate(np.where(joined, 0, steps))
                at = at[(steps - start) % 2 == 0]
        gone = after[at]
        ids[at] = pairs.merged[rank]
        alive[gone] = False
        current[gone] = NO_RANK
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        changed = np.concatenate((at, left[left >= 0]))
        current[changed] = rank_at(changed)
        push(changed)
    kept = np.flatnonzero(alive)
    return ids[kept], np.bincount(owner[kept], minlength=len(lengths))


class Remembered:
    """Results by name in two generations. When the younger one is full, the older one goes and
    it takes its place; what is asked for again becomes young again. So frequent names stay."""

    def __init__(self, keep: int) -> None:
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.keep = keep

    def missing(self, names: set[str]) -> set[str]:
        """The names without a result; all others are in ``young`` afterwards."""
        if len(self.young) > self.keep:
            self.young, self.old = {}, self.young
        absent = names.difference(self.young)
        again = absent.intersection(self.old)
        self.young.update(zip(again, map(self.old.__getitem__, again), strict=True))
        return absent - again


class Encoder:
    """Texts to ids; what pre-tokens and the stretches between spaces encode to is remembered,
    up to about ``keep`` entries in a generation."""

    def __init__(self, pattern: str, stretch: str, first: np.ndarray, last: np.ndarray,
                 pairs: PairTable, keep: int = 500_000) -> None:
        self.split, self.stretches = regex.compile(pattern).findall, re.compile(stretch).findall
        self.first, self.last, self.pairs = first, last, pairs
        self.known, self.pieces = Remembered(keep), Remembered(keep)

    def normal(self, text: str) -> str:
        return text

    def _merge(self, new: list[str]) -> None:
        """Encode pre-tokens, all in one queue."""
        raw = [piece.encode() for piece in new]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, ends = self.first[data], np.cumsum(lengths)
        symbols[ends - 1] = self.last[data[ends - 1]]
        ids, counts = merge_all(symbols, lengths, self.pairs)
        packed, edges = ids.astype("<u4").tobytes(), [0, *(np.cumsum(counts) * 4).tolist()]
        self.pieces.young.update(zip(new, map(packed.__getitem__, map(slice, edges, edges[1:])),
                                     strict=True))

    def _learn(self, new: list[str]) -> None:
        parts = list(map(self.split, new))
        unknown = self.pieces.missing({piece for part in parts for piece in part})
        if unknown:
            self._merge(list(unknown))
        ids = self.pieces.young.__getitem__
        self.known.young.update(zip(new, [
            ids(part[0]) if len(part) == 1 else b"".join(map(ids, part)) for part in parts],
            strict=True))

    def encode(self, texts: Iterable[str], at_once: int = 25_000_000) -> Iterable[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers. Texts are taken
        together until they have ``at_once`` characters, to bound memory."""
        held, size = [], 0
        for text in texts:
            held.append(self.normal(text))
            size += len(text)
            if size >= at_once:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterable[bytes]:
        """Texts are cut twice, since holding all their stretches would take much more memory."""
        names: set[str] = set()
        for text in texts:
            names.update(self.stretches(text))
        self._learn(list(self.known.missing(names)))
        for text in texts:
            yield b"".join(map(self.known.young.__getitem__, self.stretches(text)))


class WordEncoder(Encoder):
    """A vocabulary of lower-case words with word ends; white space is dropped."""

    def __init__(self, *parts) -> None:
        super().__init__(*parts)
        search = self.stretches
        # Splitting is faster than searching, but it also cuts at four control characters.
        self.stretches = lambda text: (
            search(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split())

    def normal(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> tuple[Encoder, dict[int, bytes]]:
    """Encoder and id-to-bytes table of a file of base64 tokens with their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    found = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
             for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    left, right, rank = np.array(found, np.int32).reshape(-1, 3).T
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return (Encoder(BYTE_PATTERN, BYTE_STRETCH, single, single, PairTable(left, right, rank, rank)),
            {rank: token for token, rank in ranks.items()})


def printable_bytes() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1
    stands for itself, the rest follows from U+0100 on."""
    itself = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in itself else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """Encoder of a tokenizer file whose merges close words with an end mark."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, end = model["vocab"], model["end_of_word_suffix"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, merged = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32).reshape(-1, 3).T
    letters = printable_bytes()
    return WordEncoder(WORD_PATTERN, WORD_STRETCH,
                       np.array([ids[c] for c in letters], np.int32),
                       np.array([ids[c + end] for c in letters], np.int32),
                       PairTable(left, right, np.arange(len(merges), dtype=np.int32), merged))
