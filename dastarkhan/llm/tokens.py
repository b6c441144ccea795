"""Token ids of whole texts by a public tokenizer whose tokens never cross white space."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_TOKENIZER = "word_bpe_49k.json"
#: Bytes of text that are encoded at once, unless a single text is longer.
BLOCK_BYTES = 2 << 20
#: Words, and bytes of them, remembered before the memory starts afresh.
REMEMBERED_WORDS, REMEMBERED_BYTES = 400_000, 16 << 20
#: Words that the tokenizer gets in one string, and the character between them.
JOINED_WORDS, BETWEEN = 50, "\x00"

_ASCII = np.arange(256) < 128
_BLANK = np.isin(np.arange(256), [10, 32])
_LETTER = np.array([chr(i).isalpha() for i in range(128)] + [False] * 128)
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
#: After a letter or digit, an ASCII character that is no letter always begins a token of its own.
_CLOSES, _OPENS = _LETTER | _DIGIT, _ASCII & ~_LETTER & ~_BLANK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of at most ``BLOCK_BYTES`` of text, or of one longer text.

    After the last one, Arrow's free memory goes back to the system, as workers outlive their tasks.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()


class TextEncoder:
    """Encodes texts word by word, each distinct word once.

    The tokenizer folds case, drops white space and splits at it, so the ids of a text are
    those of its words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.between = self._ids(BETWEEN)[0]
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def __call__(self, text: str | None) -> np.ndarray:
        """The text's ids as uint32; NULL counts as empty."""
        return self.encode(pa.array([text], pa.string()), 0)[0][:-1]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts in a row, each followed by ``end_id``, and where each text's ids end."""
        texts = texts.fill_null("").cast(pa.large_string())
        bounds = _offsets(texts)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        words, before = _words(data, bounds - bounds[0])
        found = words.dictionary_encode()
        # The end id stands behind each text like one more word.
        ids = pa.concat_arrays([self._known(found.dictionary), pa.array([np.uint32(end_id).tobytes()], pa.large_binary())])
        ids = ids.take(pa.array(np.insert(found.indices.to_numpy(), before[1:], len(ids) - 1)))
        ends = _offsets(ids) // 4
        return np.frombuffer(ids.buffers()[2] or b"", "<u4")[: ends[-1]], ends[before[1:] + np.arange(1, len(texts) + 1)]

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _known(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, as bytes. New words are remembered."""
        if len(self.words) > REMEMBERED_WORDS or self.words.nbytes > REMEMBERED_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        place = pc.index_in(words, self.words)
        fresh = words.filter(place.is_null())
        if len(fresh):
            place = place.fill_null(-1).to_numpy().copy()
            place[place < 0] = len(self.words) + np.arange(len(fresh))
            self.words = pa.concat_arrays([self.words, fresh])
            self.ids = pa.concat_arrays([self.ids, self._encoded(fresh.to_pylist())])
        return self.ids.take(pa.array(place))

    def _encoded(self, words: list[str]) -> pa.Array:
        groups = [words[at : at + JOINED_WORDS] for at in range(0, len(words), JOINED_WORDS)]
        joined = ["".join([f"{w} {BETWEEN} " for w in group]) for group in groups]
        parts, counts = [], []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.between)
            if len(ends) == len(group):
                parts.append(np.delete(ids, ends))
                counts.append(np.diff(ends, prepend=-1) - 1)
            else:  # Some word has the character itself.
                single = [self._ids(w) for w in group]
                parts.append(np.array([i for one in single for i in one], "<u4"))
                counts.append(np.array([len(one) for one in single]))
        offsets = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int64) * 4
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(parts))])


def _offsets(array: pa.Array) -> np.ndarray:
    """Where the values of a large string or binary array begin, and the end of the last."""
    return np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of texts that lie between ``bounds`` in ``data``, and how many words come before each bound.

    Small letters take the place of A-Z and marks behind a word stand apart, so that fewer words differ.
    """
    low = _LOWER[data]
    apart = np.zeros(len(data), bool)
    apart[1:] = _CLOSES[low[:-1]] & _OPENS[low[1:]]
    # Capitals tell a special token's name from the token. The tokenizer composes letters before it folds case, and
    # some, like h with a line below, have only a small composed form. Such marks begin with one of two bytes.
    special = (data == 0xCC) | (data == 0xCD)
    special[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    for text in np.unique(np.searchsorted(bounds, np.flatnonzero(special), "right")):
        own = slice(bounds[text - 1], bounds[text])
        low[own], apart[own] = data[own], False
    solid = ~_BLANK[data]
    apart[1:] |= ~solid[:-1]
    apart[bounds[:-1][np.diff(bounds) > 0]] = True
    apart &= solid
    firsts = np.searchsorted(np.flatnonzero(apart), bounds)
    low = low[solid]
    offsets = np.append(np.flatnonzero(apart[solid]), len(low))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(low)), firsts


def id_bytes(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of ids, up to each of ``ends``, as little-endian bytes."""
    offsets = np.append(0, ends) * 4
    if offsets[-1] < 2**31:
        return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4", copy=False))])
    return pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets[:-1] // 4, ends)], pa.binary())


@cache
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary, read once for all tasks of a worker."""
    return TextEncoder(path)
