"""A HAT-trie that counts phrases: hash containers under a shallow trie of word ids.

See Askitis and Sinha, "HAT-trie: a cache-conscious trie-based data structure for strings" (2007).
Each phrase is encoded as a positive integer whose digits are its word ids, and phrases are inserted
in batches. Phrases with rare first words share a container. A container that outgrows the cache is
burst into several, and a frequent word gets its own node, which branches on the next word.
"""

from collections.abc import Iterator

import numpy as np

from tideglass.llm.kernels.arrays import GOLDEN_GAMMA, run_offsets, sorted_distinct

Entries = tuple[np.ndarray, np.ndarray]

BURST_ENTRIES = 1 << 15


class HatTrie:
    """A counter for keys with ``depth`` digits of ``bits`` bits each. No digit may be all ones."""

    def __init__(self, depth: int, bits: int, burst_entries: int = BURST_ENTRIES):
        self._shape = bits * (depth - 1), bits, burst_entries
        self._root = _TrieNode(*self._shape)

    def __len__(self) -> int:
        return len(self._root)

    def add(self, keys: np.ndarray) -> None:
        """Increment each key's count once per occurrence in ``keys``."""
        sorted_keys = np.sort(keys)
        offsets = run_offsets(sorted_keys)
        self._root.add(sorted_keys[offsets[:-1]], np.diff(offsets))

    def spill(self) -> Entries:
        """Return all keys in ascending order with their counts, and reset the trie."""
        subtrees, self._root = self._root.drain(), _TrieNode(*self._shape)
        keys, counts = zip(*subtrees)
        return np.concatenate(keys), np.concatenate(counts)


class _HashContainer:
    """An open-addressing hash table with a maximum load factor of 0.5. Key 0 marks empty slots."""

    def __init__(self):
        self._allocate(0)

    def __len__(self) -> int:
        return self._size

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts of ``keys``, which must be distinct."""
        if 2 * (self._size + len(keys)) > len(self._keys):
            existing_entries = self._entries()
            self._allocate(self._size + len(keys))
            self._probe(*existing_entries)
        self._probe(keys, counts)

    def drain(self) -> Iterator[Entries]:
        keys, counts = self._entries()
        sort_indices = np.argsort(keys)
        yield keys[sort_indices], counts[sort_indices]

    def _allocate(self, n_entries: int) -> None:
        self._bits, self._size = n_entries.bit_length() + 1, 0
        self._keys, self._counts = np.zeros((2, 1 << self._bits), np.int64)

    def _entries(self) -> Entries:
        occupied = np.flatnonzero(self._keys != 0)
        return self._keys[occupied], self._counts[occupied]

    def _probe(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Upsert keys using vectorized quadratic probing.

        If several keys collide on an empty slot, one is inserted and the rest continue probing.
        """
        slots = (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)
        step = 0
        while len(keys):
            slot_keys = self._keys[slots]
            is_empty = slot_keys == 0
            self._keys[slots] = np.where(is_empty, keys, slot_keys)
            is_match = self._keys[slots] == keys
            self._size += int(np.count_nonzero(is_match & is_empty))
            matched = np.flatnonzero(is_match)
            pending = np.flatnonzero(~is_match)
            self._counts[slots[matched]] += counts[matched]
            step += 1
            keys, counts = keys[pending], counts[pending]
            slots = (slots[pending] + step) & (len(self._keys) - 1)


class _TrieNode:
    """A node that range-partitions keys by the digit at ``shift``.

    ``_starts`` holds the inclusive lower bound of each child's key range.
    """

    def __init__(self, shift: int, bits: int, burst_entries: int):
        self._shift = shift
        self._bits = bits
        self._burst_entries = burst_entries
        self._starts = [0]
        self._children = [_HashContainer()]

    def __len__(self) -> int:
        return sum(map(len, self._children))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the counts of ``keys``, which must be distinct and in ascending order."""
        offsets = np.append(np.searchsorted(keys, self._starts), len(keys))
        for index in np.flatnonzero(np.diff(offsets))[::-1]:
            child = self._children[index]
            child_slice = slice(offsets[index], offsets[index + 1])
            child.add(keys[child_slice], counts[child_slice])
            if isinstance(child, _HashContainer) and len(child) > self._burst_entries:
                self._burst(index)

    def drain(self) -> Iterator[Entries]:
        """Yield the entries in ascending key order, freeing each child once it is consumed."""
        while self._children:
            yield from self._children.pop(0).drain()

    def _burst(self, index: int) -> None:
        ((keys, counts),) = self._children[index].drain()
        prefixes = keys >> self._shift << self._shift
        target_size = max(self._burst_entries // 4, 1)
        offsets = run_offsets(prefixes)
        hot_prefixes = prefixes[offsets[:-1][np.diff(offsets) > 2 * target_size]]
        hot_prefix_ends = hot_prefixes + (1 << self._shift)
        boundaries = [
            self._starts[index : index + 1],
            prefixes[target_size::target_size],
            hot_prefixes,
            hot_prefix_ends,
        ]
        starts = sorted_distinct(np.concatenate(boundaries)).tolist()
        if starts[-1:] == self._starts[index + 1 : index + 2]:
            starts.pop()
        child_args = self._shift - self._bits, self._bits, self._burst_entries
        self._starts[index : index + 1] = starts
        self._children[index : index + 1] = [
            _TrieNode(*child_args) if start in hot_prefixes else _HashContainer()
            for start in starts
        ]
        self.add(keys, counts)
