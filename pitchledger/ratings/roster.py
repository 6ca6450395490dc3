"""An index of the teams seen by a task, backed by arrays since a segment can have millions."""

from array import array
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INDEX_MASK = 2**32 - 1


class TeamIndex:
    """Assigns indices to teams in first-seen order. Each team takes 16 bytes plus its name."""

    def __init__(self) -> None:
        self._text = bytearray()
        self._bounds = array("q", [0])
        # Sorted. Each entry packs a name hash in its upper 32 bits and the index in its lower 32.
        self._entries = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self._entries)

    def places_of(self, teams: Sequence[str]) -> np.ndarray:
        """Return the indices of distinct `teams`, assigning the next free indices to new ones."""
        hashes = np.fromiter(map(hash, teams), np.int64, len(teams)) & ~_INDEX_MASK
        indices = self._find(pa.array(teams, pa.string()), hashes)
        missing = np.flatnonzero(indices < 0)
        if missing.size:
            indices[missing] = len(self) + np.arange(missing.size)
            names = [teams[i].encode() for i in missing.tolist()]
            self._text += b"".join(names)
            self._bounds.extend(accumulate(map(len, names), initial=self._bounds.pop()))
            entries = np.sort(hashes[missing] | indices[missing])
            self._entries = np.insert(
                self._entries, self._entries.searchsorted(entries), entries
            )
        return indices

    def names_at(self, indices: np.ndarray) -> pa.Array:
        """Return the team names at the given indices."""
        buffers = map(pa.py_buffer, (self._bounds, self._text))
        return (
            pa.LargeStringArray.from_buffers(len(self), *buffers)
            .take(indices)
            .cast(pa.string())
        )

    def _find(self, names: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each name's index, or -1 if absent, comparing names to resolve hash collisions."""
        indices = np.full(len(names), -1)
        pending = np.argsort(hashes)
        cursor = self._entries.searchsorted(hashes[pending])
        end = self._entries.searchsorted(hashes[pending] | _INDEX_MASK, "right")
        while (has_candidate := cursor < end).any():
            pending = pending[has_candidate]
            cursor = cursor[has_candidate]
            end = end[has_candidate]
            candidates = self._entries[cursor] & _INDEX_MASK
            is_equal = pc.equal(
                self.names_at(candidates), names.take(pending)
            ).to_numpy(False)
            indices[pending[is_equal]] = candidates[is_equal]
            cursor += 1
        return indices
