"""A deterministic automaton that accepts exactly the token sequences that BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state with a self-loop for every base symbol and applies one gadget
per merge ``(u, v)``, in merge order:

1. for every arc ``u``, add an arc ``uv`` from the same state to the target of ``v``;
2. redirect the arcs ``u`` to a copy of their old target without the arc ``v``
   (and without ``uv``, if ``u`` and ``v`` are the same).

All arcs with the same label share a target, so a state is identified by its incoming label. A
dense transition table would have billions of entries. However, a state that excludes a label also
excludes all tokens later formed by appending to it, and labels are numbered so that those tokens
form a contiguous range. Each state's row is therefore stored as the bounds of its excluded ranges.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, run_starts

# A symbol is a byte times two, plus one if it is the last byte of its word.
SYMBOLS = 512
_NONE = -1


class Merge(NamedTuple):
    """A BPE merge rule: two input token ids and the merged token id."""

    left: int
    right: int
    merged: int


def _assign_label_intervals(
    base_ids: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list, list]:
    """Return the start position and size of each label's interval.

    An interval holds the label followed by the tokens formed by appending to it, latest first.
    """
    sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        sizes[left] += sizes[merged]
    starts, next_start = [0] * vocab_size, 0
    for label in base_ids:
        starts[label], next_start = next_start, next_start + sizes[label]
    remaining = sizes.copy()
    for left, _, merged in merges:
        remaining[left] -= sizes[merged]
        starts[merged] = starts[left] + remaining[left]
    return starts, sizes


def _exclude_arc_range(bounds: tuple[int, ...], low: int, high: int) -> tuple[int, ...]:
    """Return a copy of a state with ``[low, high)`` merged into its excluded arc ranges."""
    low_idx = bisect_left(bounds, low)
    high_idx = bisect_right(bounds, high)
    return (
        bounds[:low_idx]
        + (low,)[low_idx % 2 :]
        + (high,)[high_idx % 2 :]
        + bounds[high_idx:]
    )


def _apply_gadgets(
    base_ids: Sequence[int],
    merges: Sequence[Merge],
    interval_starts: list[int],
    interval_sizes: list[int],
) -> dict[int, tuple[int, ...]]:
    """Map each label to its target state, omitting tokens that BPE can never produce."""
    targets = dict.fromkeys(base_ids, ())
    remaining = interval_sizes.copy()
    for left, right, merged in merges:
        low = interval_starts[right]
        high = interval_starts[right] + remaining[right]
        remaining[left] -= interval_sizes[merged]
        if (
            left in targets
            and right in targets
            and bisect_right(targets[left], low) % 2 == 0
        ):
            targets[merged] = targets[right]
            targets[left] = _exclude_arc_range(targets[left], low, high)
    return targets


@dataclass(frozen=True)
class _Spellings:
    """A trie of the labels' symbol sequences, stored as a flattened transition table."""

    row: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    longest_label: np.ndarray
    shorter_label: np.ndarray

    @classmethod
    def of(
        cls, label_symbols: dict[int, tuple[int, ...]], vocab_size: int
    ) -> "_Spellings":
        edges: dict[tuple[int, int], int] = {}
        longest_match = [_NONE]
        fallback = np.full(vocab_size + 1, _NONE)
        for label, symbols in sorted(
            label_symbols.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for symbol in symbols:
                if (node, symbol) not in edges:
                    edges[node, symbol] = len(longest_match)
                    longest_match.append(longest_match[node])
                node = edges[node, symbol]
            fallback[label], longest_match[node] = longest_match[node], label
        nodes, symbols, children = np.array(
            sorted((*edge, target) for edge, target in edges.items())
        ).T
        first_edges = np.flatnonzero(run_starts(nodes))
        offsets = (
            lengths_to_offsets(
                np.maximum.reduceat(symbols, first_edges) - symbols[first_edges] + 1
            )
            + SYMBOLS
        )
        row = np.zeros(len(longest_match), np.int32)
        row[nodes[first_edges]] = offsets[:-1] - symbols[first_edges]
        parent, child = np.full((2, offsets[-1] + SYMBOLS), _NONE, np.int32)
        parent[row[nodes] + symbols], child[row[nodes] + symbols] = nodes, children
        return cls(row, parent, child, np.array(longest_match, np.int32), fallback)

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest label starting at each position, never crossing a word boundary."""
        deepest_nodes = self.child[self.row[0] + symbols]
        starts = np.arange(len(symbols))
        nodes = deepest_nodes
        depth = 1
        while len(starts):
            slots = self.row[nodes] + symbols.take(starts + depth, mode="clip")
            active = np.flatnonzero(self.parent[slots] == nodes)
            starts = starts[active]
            nodes = self.child[slots[active]]
            depth = depth + 1
            deepest_nodes[starts] = nodes
        return self.longest_label[deepest_nodes]


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled DFA tables. Those indexed by label end with a sentinel entry for "no label"."""

    spellings: _Spellings
    length: np.ndarray
    ends_word: np.ndarray
    place: np.ndarray
    row_after: np.ndarray
    lacking: np.ndarray

    @classmethod
    def compile(
        cls, base_ids: Sequence[int], merges: Sequence[Merge]
    ) -> "TokenAutomaton":
        """Build the automaton from each base symbol's token id and the ordered merges.

        Each merge must create a new token from existing ones, as trained merges do.
        """
        label_symbols = {label: (symbol,) for symbol, label in enumerate(base_ids)}
        for left, right, merged in merges:
            if (
                merged in label_symbols
                or left not in label_symbols
                or right not in label_symbols
            ):
                raise ValueError(
                    f"the merge into token {merged} is repeated or comes too early"
                )
            label_symbols[merged] = label_symbols[left] + label_symbols[right]
        vocab_size = max(label_symbols) + 1
        interval_starts, interval_sizes = _assign_label_intervals(
            base_ids, merges, vocab_size
        )
        targets = _apply_gadgets(base_ids, merges, interval_starts, interval_sizes)

        length, row_after = np.zeros((2, vocab_size + 1), np.int64)
        ends_word = np.zeros(vocab_size + 1, bool)
        state_offsets = {(): 0}
        for label, state in targets.items():
            length[label], ends_word[label] = (
                len(label_symbols[label]),
                label_symbols[label][-1] % 2,
            )
            if not ends_word[label]:
                row_after[label] = state_offsets.setdefault(
                    state, len(state_offsets) * (vocab_size + 1)
                )
        row_offsets = np.repeat(
            list(state_offsets.values()), [len(state) for state in state_offsets]
        )
        excluded_bounds = row_offsets + np.fromiter(
            chain.from_iterable(state_offsets), np.int64
        )
        trie = _Spellings.of(
            {label: label_symbols[label] for label in targets}, vocab_size
        )
        return cls(
            trie,
            length,
            ends_word,
            np.array([*interval_starts, 0]),
            row_after,
            excluded_bounds,
        )

    def has_arc(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Check whether each label can follow its previous label (-1 for the start state)."""
        keys = self.row_after[prev_labels] + self.place[labels]
        return (self.length[labels] > 0) & (
            np.searchsorted(self.lacking, keys, "right") & 1 == 0
        )

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as bytes and offsets, into token ids and their offsets.

        Each word matches exactly one path through the automaton. The search is vectorized across
        words: each tries the longest untried label at its position and backtracks at a dead end.
        Only one path reaches any position, so the running time is linear in the word length.
        """
        symbols = data.astype(np.int32) * 2
        symbols[offsets[1:] - 1] += 1
        candidates = self.spellings.longest_at(symbols)
        label_by_end = np.full(len(symbols), _NONE, np.int32)
        positions = offsets[:-1].copy()
        while len(positions):
            labels = candidates[positions]
            prev_labels = label_by_end[positions - 1]
            candidates[positions] = self.spellings.shorter_label[labels]
            can_advance = self.has_arc(prev_labels, labels)
            dead_ends = np.flatnonzero(labels == _NONE)
            label_by_end[positions[dead_ends] - 1] = _NONE
            positions[dead_ends] -= self.length[prev_labels[dead_ends]]
            positions += self.length[labels] * can_advance
            label_by_end[positions[can_advance] - 1] = labels[can_advance]
            positions = positions[~(can_advance & self.ends_word[labels])]
        token_ends = np.flatnonzero(label_by_end != _NONE)
        return label_by_end[token_ends], np.searchsorted(token_ends, offsets)
