"""Batch tokenization of texts using a ``tokenizers`` vocabulary file."""

import os
import string
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitwall.llm.batches import Ragged, worker_cache

# The dtype of the token ids packed into the binary columns that operators return.
ID_DTYPE = np.dtype("<u4")

# Maximum number of words whose token ids each Python worker caches (128 MiB in total).
_CACHE_SLOTS = 2**21
_SLOT_BYTES, _WORD_BYTES = 64, 24
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

_PUNCTUATION = '.,;:!?")]-/#$%&*'
_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \n"))
_IS_WHITESPACE_OR_PUNCTUATION = _IS_WHITESPACE | np.isin(
    _BYTES, list(_PUNCTUATION.encode())
)
_IS_ALPHANUMERIC = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
)
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"
# Covers every kind of word boundary and every letter that _PLAIN_WORD accepts.
_PROBE_TEXT = f"It's 3.14, of the  (end).\n\nOf 1,000: café é. é\nx; a!? \n b.c in the {_LETTERS}\n"
_PROBE_TEXT += "".join(f" a{mark}s" for mark in _PUNCTUATION)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document id, serialized with the tasks that use it."""

    definition: str = field(repr=False)
    size: int
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
            "utf-8"
        )
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, max(max_id, end_id) + 1, end_id)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that holds every token id, used when shuffling and staging ids."""
        return np.dtype("<u2") if self.size <= 2**16 else ID_DTYPE

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without special tokens and append ``end_id``."""
        ids = _get_encoder(self.definition, self.dtype).encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged.of_lengths(terminated_ids, ids.lengths + 1)


class _WordEncoder:
    """Splits texts at boundaries that no token can span, and caches the token ids of each word.

    This produces the same ids as the tokenizer, several times faster. If the ids differ on a probe
    text because the tokenizer splits words differently, it falls back to encoding whole texts.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._dtype = dtype
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._spellings[ord(" ")] = self._spelling(" a").removesuffix("a")
        # Direct-mapped cache: a slot holds a word and its ids, and a collision evicts the entry.
        self._cache = np.zeros((_CACHE_SLOTS, _SLOT_BYTES), np.uint8)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *(token.content for token in added_tokens)])
        self._splits_at_words = self._by_word(
            pa.array([probe])
        ).values.tolist() == self._ids(probe)

    def encode(self, texts: pa.Array) -> Ragged:
        if self._splits_at_words:
            return self._by_word(texts)
        return self._rows(list(map(self._ids, texts.to_pylist())))

    def _by_word(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts, np.uint8)
        boundaries = _word_boundaries(text_bytes)
        words = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        lookup = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        ids = Ragged.of_spans(
            lookup.values, lookup.offsets.take(codes), lookup.lengths.take(codes)
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _look_up(self, words: pa.Array) -> Ragged:
        """Return the ids of distinct words. Cache misses are tokenized, and cached if they fit."""
        keys, word_fits = _pad_to_fixed_width(
            Ragged.of_bytes(words, np.uint8), _WORD_BYTES
        )
        slots = (keys.view(np.uint64) @ _MULTIPLIERS >> 32) * len(self._cache) >> 32
        entries = self._cache.take(slots.view(np.int64), axis=0)
        key_mismatch = entries[:, :_WORD_BYTES].view(np.uint64) != keys.view(np.uint64)
        misses = np.flatnonzero(key_mismatch.any(axis=1) | ~word_fits)
        new_ids = self._tokenize_words(words.take(misses).view(pa.string()))

        packed = Ragged.of_bytes(new_ids.to_binary(), np.uint8)
        values, ids_fit = _pad_to_fixed_width(packed, _SLOT_BYTES - _WORD_BYTES)
        cacheable = word_fits[misses] & ids_fit
        self._cache[slots[misses][cacheable]] = np.hstack([keys[misses], values])[
            cacheable
        ]

        width = self._dtype.itemsize
        starts = (
            len(new_ids.values)
            + (np.arange(len(words)) * _SLOT_BYTES + _WORD_BYTES) // width
        )
        lengths = entries[:, -1].astype(np.int64) // width
        starts[misses], lengths[misses] = new_ids.offsets[:-1], new_ids.lengths
        combined = np.concatenate([new_ids.values, entries.view(self._dtype).ravel()])
        return Ragged.of_spans(combined, starts, lengths)

    def _tokenize_words(self, words: pa.Array) -> Ragged:
        """Tokenize words. Letter-only words skip pre-tokenization and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        return self._rows(
            [
                (
                    [token.id for token in tokenize(word.translate(char_map))]
                    if is_plain
                    else self._ids(word)
                )
                for word, is_plain in zip(
                    words.to_numpy(zero_copy_only=False), plain_mask.tolist()
                )
            ]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelling(self, text: str) -> str:
        """Return the text after normalization and pre-tokenization, as the model receives it."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if splitter is None
            else "".join(p for p, _ in splitter.pre_tokenize_str(text))
        )

    def _rows(self, rows: list[list[int]]) -> Ragged:
        ids = np.fromiter(chain.from_iterable(rows), self._dtype)
        return Ragged.of_lengths(ids, np.fromiter(map(len, rows), np.int64))


def _pad_to_fixed_width(rows: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded byte rows with the length in the last byte, and a mask of rows that fit."""
    padded = np.concatenate([rows.values, np.zeros(width, np.uint8)])
    lengths = rows.lengths.clip(max=width).astype(np.uint8)
    table = np.lib.stride_tricks.sliding_window_view(padded, width)[rows.offsets[:-1]]
    table *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    table[:, -1] = lengths
    return table, lengths < width


@worker_cache
def _get_encoder(definition: str, dtype: np.dtype) -> _WordEncoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return _WordEncoder(definition, dtype)


def _word_boundaries(text_bytes: Ragged) -> np.ndarray:
    """Return the byte offsets at which texts are split into words.

    These are the start and end of each text, whitespace after a non-space, and punctuation after a
    letter or digit. A newline between a non-space and a letter or digit is split on both sides.
    """
    data = text_bytes.values
    positions = np.flatnonzero(_IS_WHITESPACE_OR_PUNCTUATION.take(data[2:])) + 2
    prev = data[positions - 1]
    prev2 = data[positions - 2]
    # UTF-8 lead bytes C3 to DF start the two-byte characters from U+00C0 on; none is whitespace.
    after_non_space = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    # Characters with lead byte C3 are letters, except for the multiplication and division signs.
    after_alnum = _IS_ALPHANUMERIC[prev] | (
        (prev2 == 0xC3) & (prev != 0x97) & (prev != 0xB7)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_alnum | (
        _IS_WHITESPACE[data[positions]] & after_non_space
    )
    line_starts = positions[is_boundary[positions] & (data[positions] == ord("\n"))] + 1
    first_bytes = data.take(line_starts, mode="clip")
    is_boundary[line_starts[_IS_ALPHANUMERIC[first_bytes] | (first_bytes == 0xC3)]] = (
        True
    )
    is_boundary[text_bytes.offsets] = True
    return np.flatnonzero(is_boundary)
