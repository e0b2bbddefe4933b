"""Token ids of texts by way of their words: each distinct word is encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 600_000


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``flat[start : start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    small = np.int32 if max(total, len(flat)) < 1 << 31 else np.int64  # half the memory of an index for each element
    places = np.repeat((starts - (ends - lengths)).astype(small), lengths)
    places += np.arange(total, dtype=small)
    return flat[places]


class WordCache:
    """Maps words to their token ids and joins them again for whole texts.

    ``encode`` takes an array of words and returns all their ids in one array and the
    number of ids of each word. The cache starts anew beyond ``max_words`` words, so
    its memory is bounded whatever the corpus holds. Make one for each task, so that it
    ends with the task: workers live on and serve other jobs.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], max_words: int = MAX_WORDS):
        self._encode = encode
        self._max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.int32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _add(self, words: pa.Array) -> None:
        ids, lengths = self._encode(words)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def ids(self, words: pa.Array, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given all words and where each text's words start and how many they are; also each text's number of ids."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary
        found = pc.fill_null(pc.index_in(distinct, value_set=self._words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(found < 0)
        if len(new):
            if len(self._words) + len(new) > self._max_words:
                self._clear()
                new = np.arange(len(distinct))
            found[new] = np.arange(len(self._words), len(self._words) + len(new))
            self._add(distinct.take(pa.array(new)))
        found = gather(found[coded.indices.to_numpy()], starts, counts)
        lengths = self._lengths[found]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self._ids, self._starts[found], lengths), np.diff(total[np.cumsum(counts, dtype=np.int64)], prepend=0)
