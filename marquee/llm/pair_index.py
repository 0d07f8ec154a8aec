"""Byte-pair merging over a pair occurrence index.

All distinct pieces of a block are laid out as one linked list of symbols.  The index
maps every mergeable pair to all the positions where it occurs.  Ranks are then applied
in ascending order: one rank merges all its positions at once, and the pairs that the
merge creates to the left and right are entered in the lists of their own ranks.

Ascending order gives what merging each piece on its own gives if a merged symbol takes
part only in later rules, and comes from one rule alone.  ``MergeRules`` checks that.
"""

from __future__ import annotations

import json

import numpy as np


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte value."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeRules:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("expected a plain byte-level BPE model")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        rules = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = self.vocabulary
        self.left = np.array([ids[a] for a, _ in rules], dtype=np.int64)
        self.right = np.array([ids[b] for _, b in rules], dtype=np.int64)
        self.merged = np.array([ids[a + b] for a, b in rules], dtype=np.int64)
        self.size = max(ids.values()) + 2  # one id beyond the vocabulary marks the end of a piece
        made_at = np.full(self.size, -1)
        made_at[self.merged] = np.arange(len(rules))
        places = np.arange(len(rules))
        if len(set(self.merged.tolist())) < len(rules) or (
            np.maximum(made_at[self.left], made_at[self.right]) >= places
        ).any():
            raise ValueError("merge rules are not in the order in which their symbols arise")
        keys = self.left * self.size + self.right
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        # First symbols: each byte, inside a piece and (with the suffix) at its end.
        letters = byte_alphabet()
        self.inner = np.array([ids[c] for c in letters], dtype=np.int32)
        self.last = np.array([ids[c + self.suffix] for c in letters], dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1 where no rule merges it."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], -1)


def _by_rank(ranks: np.ndarray, places: np.ndarray, index: list) -> None:
    """Enter positions in the lists of their ranks."""
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
    begins = [0, *cuts.tolist()]
    for r, a, b in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)], strict=True):
        if index[r] is None:
            index[r] = [places[a:b]]
        else:
            index[r].append(places[a:b])


def encode_pieces(pieces: list[bytes], rules: MergeRules) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and where each piece's ids start.

    Pieces are non-empty byte strings.  The second array has one more entry, the total.
    """
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    ends = np.cumsum(lengths)
    n = int(ends[-1]) if len(ends) else 0
    if not n:
        return np.empty(0, np.int32), np.zeros(len(pieces) + 1, np.int64)
    raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    nowhere, end_mark = n, rules.size - 1  # position n stands for "outside the piece"
    symbol = np.empty(n + 1, dtype=np.int32)
    symbol[:n] = rules.inner[raw]
    symbol[ends - 1] = rules.last[raw[ends - 1]]
    symbol[nowhere] = end_mark
    after = np.arange(1, n + 2, dtype=np.int32)
    after[ends - 1] = nowhere
    before = np.arange(-1, n, dtype=np.int32)
    before[ends - lengths] = nowhere

    index: list = [None] * len(rules.merged)
    first = symbol[:n].astype(np.int64) * rules.size + symbol[after[:n]]
    distinct = np.sort(first)
    distinct = distinct[np.concatenate([[True], distinct[1:] != distinct[:-1]])]
    known = rules.rank(distinct // rules.size, distinct % rules.size)
    ranks = known[np.searchsorted(distinct, first)]
    places = np.flatnonzero(ranks >= 0)
    if len(places):
        _by_rank(ranks[places], places.astype(np.int32), index)

    for rank, lists in enumerate(index):
        if lists is None:
            continue
        index[rank] = None
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        a, b, ab = int(rules.left[rank]), int(rules.right[rank]), int(rules.merged[rank])
        at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
        if a == b and len(at) > 1:  # of overlapping pairs, every other one from the left
            at = np.sort(at)
            fresh = np.concatenate([[True], after[at[:-1]] != at[1:]])
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        symbol[at] = ab
        symbol[gone] = -1
        follows = after[gone]
        after[at] = follows
        before[follows] = at
        leads = before[at]
        # A neighbour merged by this same rank is entered once, from its own right side.
        left_of = symbol[leads]
        use = (leads != nowhere) & (left_of != ab)
        leads, left_of = leads[use], left_of[use]
        use = follows != nowhere
        here, right_of = at[use], symbol[follows[use]]
        pair_left = np.concatenate([left_of, np.full(len(here), ab, np.int32)])
        if not len(pair_left):
            continue
        pair_right = np.concatenate([np.full(len(leads), ab, np.int32), right_of])
        made = rules.rank(pair_left, pair_right)
        use = made >= 0
        if use.any():
            _by_rank(made[use], np.concatenate([leads, here])[use], index)

    alive = symbol[:n] >= 0
    counts = np.add.reduceat(alive, ends - lengths, dtype=np.int64)
    return symbol[:n][alive], np.concatenate([[0], np.cumsum(counts)])
