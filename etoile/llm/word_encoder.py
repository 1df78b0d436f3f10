"""Encode texts word by word, calling a tokenizer once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from etoile.llm.spans import HashIndex, TextSlice, pre_tokens, ragged

#: Words remembered before those not seen lately are forgotten.
CACHED_WORDS = 400_000
#: New words that are looked up one by one before the index takes them in.
NEW_WORDS = 20_000


class WordEncoder:
    """Token ids of text slices, with a bounded memory of words seen before.

    Byte-level BPE encodes every pre-token by itself, so the ids of a text are
    those of its pre-tokens one after the other.  ``encode_words`` gives the ids of a
    list of words one after the other, and each word's number of ids.

    Words have places.  An index finds those of most words of a slice at once; words that
    came after it was made are in a dictionary until it is made anew.
    """

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode_words
        self.index = HashIndex(np.zeros(0, np.uint64))
        self.new: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.seen = np.zeros(0, bool)
        self._place()

    def _place(self) -> None:
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _renew_index(self) -> None:
        """Take new words into the index; forget words not seen since the last time if there are too many."""
        keys = np.concatenate((self.index.keys, np.fromiter(self.new, np.uint64, len(self.new))))
        if len(keys) > CACHED_WORDS:
            kept = np.flatnonzero(self.seen)
            self.ids = self.ids[ragged(self.starts[kept], self.lengths[kept])]
            keys, self.lengths = keys[kept], self.lengths[kept]
            self._place()
        self.seen = np.zeros(len(keys), bool)
        self.index, self.new = HashIndex(keys), {}

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        ids, lengths = self.encode_words(words)
        self.new.update(zip(hashes, range(len(self.lengths), len(self.lengths) + len(words)), strict=True))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.seen = np.concatenate((self.seen, np.ones(len(words), bool)))
        self._place()

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice and the number of ids of each row."""
        if len(self.new) > NEW_WORDS:
            self._renew_index()
        tokens = pre_tokens(part)
        entry = self.index.find(tokens.hashes)
        others = np.flatnonzero(entry < 0)
        if len(others):
            distinct, sample, place = np.unique(tokens.hashes[others], return_index=True, return_inverse=True)
            keys = distinct.tolist()
            missing = [i for i, key in enumerate(keys) if key not in self.new]
            if missing:
                self._learn([keys[i] for i in missing], [tokens.word(others[sample[i]]) for i in missing])
            entry[others] = np.fromiter(map(self.new.__getitem__, keys), np.int64, len(keys))[place]
        self.seen[entry] = True
        lengths = self.lengths[entry]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[ragged(self.starts[entry], lengths)], np.diff(before[tokens.firsts])
