"""Encoding of texts piece by piece, with a memory of the pieces met before."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces whose ids a worker remembers by default, and the longest of them.
REMEMBERED, PIECE_CHARS = 300_000, 40


class PieceMemory:
    """Encodes texts whose pieces can be encoded one by one; subclasses say how."""

    def __init__(self, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.long: list[str] = []

    def split(self, text: str) -> list[str]:
        """The pieces that make up a text, none of them empty."""
        raise NotImplementedError

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit numbers."""
        raise NotImplementedError

    def look_up(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """A table that holds the ids of at least these pieces, until the next call."""
        if len(self.known) > self.remembered:  # the older half goes; frequent pieces soon return
            for old in list(islice(self.known, len(self.known) // 2)):
                del self.known[old]
        for piece in self.long:
            self.known.pop(piece, None)
        new = list(set(pieces).difference(self.known))
        self.known.update(zip(new, self.encode_pieces(new)))
        self.long = [piece for piece in new if len(piece) > PIECE_CHARS]
        return self.known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [self.split(text) for text in texts]
        known = self.look_up(chain.from_iterable(split))
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]


class PieceTable:
    """The ids of pieces met before, in Arrow arrays: a fraction of the memory of a dictionary."""

    def __init__(self, remembered: int = REMEMBERED) -> None:
        self.remembered = remembered
        self.clear()

    def __len__(self) -> int:
        return len(self.pieces)

    def clear(self) -> None:
        """Forget all pieces."""
        self.pieces = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def look_up(self, distinct: pa.LargeStringArray,
                encode: Callable[[list[str]], list[bytes]]) -> pa.LargeBinaryArray:
        """The ids of some pieces, all different; ``encode`` is asked for those not met before."""
        if len(self) > self.remembered:  # the older half goes; frequent pieces soon return
            half = len(self) // 2
            self.pieces, self.ids = self.pieces[half:], self.ids[half:]
        # The few are hashed and the many looked up, which takes less memory than the reverse.
        at = pc.index_in(self.pieces, value_set=distinct).fill_null(-1).to_numpy()
        met = np.flatnonzero(at >= 0)
        place = np.full(len(distinct), -1)
        place[at[met]] = met
        new = distinct.filter(pa.array(place < 0))
        place[place < 0] = len(self) + np.arange(len(new))
        ids = pa.array(encode(new.to_pylist()), pa.large_binary())
        found = pa.concat_arrays([self.ids, ids]).take(pa.array(place))
        short = pc.less_equal(pc.utf8_length(new), PIECE_CHARS)
        self.pieces = pa.concat_arrays([self.pieces, new.filter(short)])
        self.ids = pa.concat_arrays([self.ids, ids.filter(short)])
        return found


def stretches(batches: Iterator[pa.RecordBatch], chars: int
              ) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows in stretches of about ``chars`` characters of text, with their texts (null: empty)."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        number = np.cumsum(pc.utf8_length(texts).to_numpy()) // chars
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a), texts[a:b].to_pylist()
