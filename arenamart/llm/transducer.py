"""A minimal acyclic finite-state transducer (FST) that maps words to id lists, readable from a memory-mapped file.

See Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers" (CIAA 2000). Each id is
emitted on the earliest arc that determines it. This lets words with a common suffix share suffix outputs and states.
"""

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from arenamart.llm.arrays import (
    from_lists,
    get_string_buffers,
    lengths_to_offsets,
    to_list_array,
)

# End-of-word marker. This byte never occurs in valid UTF-8.
_END_LABEL = 0xFF

# (label, output ids, target state)
_Arc = tuple[int, tuple[int, ...], int]


class Transducer(NamedTuple):
    """An FST stored as flat arrays, with arcs sorted by state and label. The last state is the start state.

    Each state has four 64-bit `masks` with one bit set per outgoing label. `first_arc` holds the index of each mask's
    first arc. Each arc has a `target` state and an `output`, which indexes the lists defined by `output_offsets` and
    `output_ids`.
    """

    masks: np.ndarray
    first_arc: np.ndarray
    target: np.ndarray
    output: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @property
    def states(self) -> int:
        return len(self.masks) // 4

    @classmethod
    def compile(cls, entries: Iterable[tuple[bytes, tuple[int, ...]]]) -> Self:
        """Build the minimal transducer from distinct UTF-8 words and their ids."""
        states = _build_minimal_states(
            sorted((word + bytes([_END_LABEL]), ids) for word, ids in entries)
        )
        output_indices = {(): 0}
        arcs = (
            (state, label, target, output_indices.setdefault(ids, len(output_indices)))
            for state, outgoing_arcs in enumerate(states)
            for label, ids, target in outgoing_arcs
        )
        state, label, target, output = np.fromiter(
            arcs, np.dtype((np.int32, 4))
        ).T.copy()
        mask_index = 4 * state + (label >> 6)
        masks = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(
            masks, mask_index, np.uint64(1) << (label & 63).astype(np.uint64)
        )
        first_arc = np.searchsorted(mask_index, np.arange(len(masks))).astype(np.int32)
        output_lists = pa.array(list(output_indices), pa.list_(pa.int32()))
        return cls(
            masks,
            first_arc,
            target,
            output,
            output_lists.offsets.to_numpy(),
            output_lists.values.to_numpy(),
        )

    def to_bytes(self) -> bytes:
        """Serialize as a header with the byte size of each array, followed by the array data."""
        return b"".join(
            array.tobytes()
            for array in (np.array([array.nbytes for array in self], np.int64), *self)
        )

    @classmethod
    def memory_mapped(cls, path: str) -> Self:
        """Memory-map a serialized transducer, so that all processes on a machine share its pages."""
        content = np.asarray(np.memmap(path, np.uint8, "r"))
        header_size = 8 * len(cls._fields)
        masks, *int32_arrays = np.split(
            content[header_size:], content[:header_size].view(np.int64).cumsum()[:-1]
        )
        return cls(
            masks.view(np.uint64), *(array.view(np.int32) for array in int32_arrays)
        )

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and the ids of those words. Vectorized over all words, one byte per step."""
        data, offsets = get_string_buffers(words)
        labels = np.insert(data, offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        emitted = np.zeros(len(labels), np.int32)
        accepted = np.zeros(len(labels), bool)
        positions = offsets[:-1]
        state = np.full(len(words), self.states - 1)
        while len(positions):
            label = labels.take(positions)
            mask_index = 4 * state + (label >> 6)
            bits_up_to_label = self.masks.take(mask_index) << (63 - (label & 63))
            (matched,) = (bits_up_to_label.view(np.int64) < 0).nonzero()
            arc = (
                self.first_arc.take(mask_index) + np.bitwise_count(bits_up_to_label) - 1
            ).take(matched)
            positions = positions.take(matched)
            is_end = label.take(matched) == _END_LABEL
            emitted[positions], accepted[positions] = self.output.take(arc), is_end
            positions = positions[~is_end] + 1
            state = self.target.take(arc[~is_end])

        (output_positions,) = emitted.nonzero()
        outputs = pa.ListArray.from_arrays(self.output_offsets, self.output_ids)
        ids, lengths = from_lists(outputs.take(emitted[output_positions]))
        is_known = accepted[offsets[1:] - 1]
        return is_known, to_list_array(
            ids,
            np.diff(
                lengths_to_offsets(lengths)[np.searchsorted(output_positions, offsets)]
            ),
        ).filter(is_known)


def _build_minimal_states(
    entries: list[tuple[bytes, tuple[int, ...]]],
) -> list[tuple[_Arc, ...]]:
    """Return the arcs of each state, given sorted entries. State 0 is the accepting state and the last is the start.

    Only the states on the current word's path are mutable. A state is frozen once no later word can reach it: the
    common prefix of its outputs is pushed to its incoming arc, and an equivalent state is reused if one exists.
    """
    register: dict[tuple[_Arc, ...], int] = {(): 0}
    path: list[list[_Arc]] = [[]]

    def freeze_suffix(word: bytes, depth: int) -> None:
        while len(path) > depth + 1:
            arcs = path.pop()
            output_prefix = (
                arcs[0][1]
                if len(arcs) == 1
                else commonprefix([ids for _, ids, _ in arcs])
            )
            state = tuple(
                [
                    (label, ids[len(output_prefix) :], target)
                    for label, ids, target in arcs
                ]
            )
            path[-1].append(
                (
                    word[len(path) - 1],
                    output_prefix,
                    register.setdefault(state, len(register)),
                )
            )

    previous = b""
    for word, ids in entries:
        freeze_suffix(previous, len(commonprefix([previous, word])))
        path += [[] for _ in range(len(word) - len(path))]
        path[-1].append((_END_LABEL, ids, 0))
        previous = word
    freeze_suffix(previous, 0)
    return [*register, tuple(path[0])]
