"""Token ids of texts whose pieces are encoded apart, each different piece once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of known pieces and their ids that a worker keeps before it starts afresh.
KEPT = 1 << 25


class KnownPieces:
    """Looks pieces up in a table that new ones join. ``encode`` gives the ids of each of a list of pieces."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of some different pieces stands in the table."""
        if self.pieces.nbytes + self.ids.nbytes + self.sizes.nbytes > KEPT:
            self._forget()
        places = pc.index_in(pieces, value_set=self.pieces)
        unknown = pc.is_null(places)
        new = pieces.filter(unknown)
        places = places.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        places[unknown.to_numpy(zero_copy_only=False)] = len(self.pieces) + np.arange(len(new))
        found = list(self.encode(new.to_pylist()))
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        return places

    def ids_of(self, pieces: pa.Array, counts: np.ndarray, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end in ``pieces``, ``counts`` pieces
        each, and the bounds of every text's ids. ``end`` follows each text."""
        different = pieces.dictionary_encode()
        order = self._places(different.dictionary)[different.indices.to_numpy()]
        ids, sizes, last = self.ids, self.sizes, np.cumsum(counts, dtype=np.int64)
        if end is not None:  # one more piece, after all known ones
            order = np.insert(order, last, len(sizes))
            ids, sizes, last = np.append(ids, np.uint32(end)), np.append(sizes, 1), last + np.arange(1, len(last) + 1)
        lengths, starts = sizes[order], (np.cumsum(sizes) - sizes)[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return ids[at], np.concatenate([[0], ends[last]])
