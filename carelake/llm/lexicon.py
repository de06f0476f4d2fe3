"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words with equal endings share the states of those endings.  Each transition
carries a number; their sum along a word is the word's rank among all words,
which leads to its token ids.  Transitions lie in one hash table, found by state
and byte.
"""

from __future__ import annotations

import mmap
from array import array

_HEADER = 5
#: An odd number that scatters the states over the hash table.
_SPREAD = 40503


def _minimal_states(words: list[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """The fewest states for the sorted distinct words, each (final, transitions), and the root's number."""
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # states that later words may still extend

    def close(depth: int) -> int:
        while True:
            final, moves = path[-1]
            shape = (final, tuple(moves))
            if shape not in known:
                known[shape] = len(states)
                states.append(shape)
            if len(path) == depth + 1:
                return known[shape]
            path.pop()
            path[-1][1][-1] = (path[-1][1][-1][0], known[shape])

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    return states, close(0)


def packed_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file's content for words and their token ids."""
    words = sorted(entries)
    states, root = _minimal_states(words)
    below = []
    for final, moves in states:
        below.append(final + sum(below[to] for _, to in moves))
    size = 1 << (2 * sum(len(moves) for _, moves in states) + 1).bit_length()
    key, target, output = (array("i", bytes(4 * size)) for _ in range(3))
    for state, (final, moves) in enumerate(states):
        passed = int(final)
        for byte, to in moves:
            wanted = (state << 8 | byte) + 1
            cell = state * _SPREAD + byte & size - 1
            while key[cell]:
                cell = cell + 1 & size - 1
            key[cell], target[cell], output[cell] = wanted, to, passed
            passed += below[to]
    final_at = array("i", [final for final, _ in states])
    offsets, ids = array("i", [0]), array("i")
    for word in words:
        ids.extend(entries[word])
        offsets.append(len(ids))
    header = array("i", [size, len(states), root, len(offsets), len(ids)])
    return b"".join(part.tobytes() for part in (header, key, target, output, final_at, offsets, ids))


class Lexicon:
    """Looks words up in a packed lexicon file without loading it."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            mapped = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        size, n_states, self.root, *lengths = mapped[: 4 * _HEADER].cast("i")
        parts, at = [], 4 * _HEADER
        for length in (size, size, size, n_states, *lengths):
            parts.append(mapped[at : at + 4 * length].cast("i"))
            at += 4 * length
        self.key, self.target, self.output, self.final, self.offsets, self.ids = parts
        self.mask = size - 1

    def get(self, word: bytes) -> bytes | None:
        """The word's token ids as 32-bit integers, or None if the lexicon lacks the word."""
        key, target, output, mask = self.key, self.target, self.output, self.mask
        state, rank = self.root, 0
        for byte in word:
            wanted = (state << 8 | byte) + 1
            cell = state * _SPREAD + byte & mask
            while (found := key[cell]) != wanted:
                if not found:
                    return None
                cell = cell + 1 & mask
            rank += output[cell]
            state = target[cell]
        if not self.final[state]:
            return None
        return self.ids[self.offsets[rank] : self.offsets[rank + 1]].tobytes()
