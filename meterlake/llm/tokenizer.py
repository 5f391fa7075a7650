"""Batch-encode texts with a pretrained tokenizer, matching its library's output exactly.

Texts are split into words at safe boundaries, which no token spans. This bounds the work per batch
regardless of text length, and since words repeat, most can be served from a cache.
"""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from meterlake.llm.arrays import (
    SPACE,
    RaggedArray,
    eight_byte_windows,
    leading_bytes,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    translate,
)
from meterlake.llm.sentence_pieces import PieceEncoder
from meterlake.llm.tasks import BATCH_BYTES, slice_by_size

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
IS_VISIBLE = bytes(
    byte > SPACE and byte not in WHITESPACE_LEAD_BYTES for byte in range(256)
)
IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
ENDS_WORD = bytes(chr(byte) in string.digits + ".,;:!?\n\t" for byte in range(256))
IDEOGRAPHIC_STOP = np.frombuffer("。".encode(), np.uint8)

# Covers every boundary type. Splitting is disabled for a tokenizer if it changes this text's ids.
PROBE_TEXT = "It's of the 2nd of May, e.g. in H2O; yes:  no!\nWhy?\tone\ntwo\tthree   é 中文。文 end "

# Words are joined with this separator, registered as a special token, to encode many per call.
SEPARATOR = "\x01"
WORDS_PER_CALL = 256

# The cache uses 20 bytes per slot and 4 per token id, about 150 MB per worker when full.
CACHE_SLOT_BITS = 22
CACHE_IDS = 2**24
CACHED_WORD_BYTES = 15
COUNT_BITS = 6


def tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file, resolving relative names against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)


def load_encoder(name: str, batch_bytes: int = BATCH_BYTES) -> Encoder | PieceEncoder:
    """Load a SentencePiece encoder for a ``.model`` file, or a ``tokenizers`` encoder otherwise."""
    if (path := tokenizer_path(name)).suffix == ".model":
        return PieceEncoder(path, batch_bytes)
    return Encoder(name, batch_bytes)


def safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, marking where a token must start.

    Boundaries fall before a space that precedes a word, between a letter and a following digit,
    line break or punctuation mark, and between an ideograph and a full stop.
    """
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[:-2] = (data[:-1] == SPACE) & translate(data[1:], IS_VISIBLE).view(bool)
    is_safe[1:-1] |= (
        translate(data[:-1], IS_LETTER) & translate(data[1:], ENDS_WORD)
    ).view(bool)
    stops = np.flatnonzero(data[3:-2] == IDEOGRAPHIC_STOP[0]) + 3
    stops = stops[(data[stops[:, None] + np.arange(3)] == IDEOGRAPHIC_STOP).all(axis=1)]
    is_safe[stops[(data[stops - 3] >= 0xE5) & (data[stops - 3] <= 0xE8)]] = True
    return is_safe


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding. Nulls count as empty.

    Stores the contents of a ``tokenizers`` file, so executors don't need the file. Broadcast the
    encoder so that each Python worker loads it once and reuses its word cache across tasks.
    """

    def __init__(self, name: str, batch_bytes: int = BATCH_BYTES) -> None:
        self._definition = tokenizer_path(name).read_text(encoding="utf-8")
        self._batch_bytes = batch_bytes

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words, text_offsets = self._split(texts, self._may_cut)
        counts = [self._locate(batch)[1] for batch in self._batches(words)]
        return np.diff(
            sizes_to_offsets(np.concatenate([np.zeros(0, int), *counts]))[text_offsets]
        )

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        words, text_offsets = self._split(texts, self._may_cut)
        ids = [np.zeros(0, np.uint32)]
        counts = [np.zeros(0, int)]
        for batch in self._batches(words):
            starts, sizes = self._locate(batch)
            ids.append(self._cache.ids[concat_ranges(starts, sizes)])
            counts.append(sizes)
        return RaggedArray(
            np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))[text_offsets]
        )

    @staticmethod
    def _split(texts: pa.Array, split_words: bool) -> tuple[RaggedArray, np.ndarray]:
        """Return the words of all texts and the index of each text's first word."""
        raw = RaggedArray.of_bytes(texts)
        is_boundary = safe_boundaries(raw.values) & split_words
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(raw.values, boundaries), np.searchsorted(
            boundaries, raw.offsets
        )

    def _batches(self, words: RaggedArray) -> list[RaggedArray]:
        chunks = slice_by_size(words.sizes, self._batch_bytes)
        chunk_offsets = (
            words.offsets[chunk.start : chunk.stop + 1] for chunk in chunks
        )
        return [
            RaggedArray(words.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            for offsets in chunk_offsets
        ]

    def _locate(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, encoding any cache misses."""
        keys = WordCache.keys(words)
        starts, sizes, misses = self._cache.find(keys)
        distinct = words.take(misses).to_binary().dictionary_encode()
        indices = distinct.indices.to_numpy()
        encoded = self._encode(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        starts[misses] = self._cache.append(encoded.values) + encoded.offsets[indices]
        sizes[misses] = encoded.sizes[indices]
        self._cache.remember(keys[:, misses], starts[misses], sizes[misses])
        return starts, sizes

    def _encode(self, words: list[bytes]) -> RaggedArray:
        separator = SEPARATOR.encode()
        chunk_starts = range(0, len(words), WORDS_PER_CALL)
        joined = [
            separator.join(words[i : i + WORDS_PER_CALL]) + separator
            for i in chunk_starts
        ]
        if not self._may_cut or sum(text.count(separator) for text in joined) != len(
            words
        ):
            return _encode_each(self._tokenizer, words)
        ids = _encode_each(self._separating_tokenizer, joined).values
        is_separator = ids == self._separating_tokenizer.token_to_id(SEPARATOR)
        return RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )

    def _load(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _separating_tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        tokenizer.add_special_tokens([AddedToken(SEPARATOR, normalized=False)])
        return tokenizer

    @cached_property
    def _may_cut(self) -> bool:
        tokenizer = self._separating_tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = PROBE_TEXT + "".join(
            f"a {content} a{content}." for content in added_tokens
        )
        words = self._split(pa.array([probe]), True)[0].to_binary().to_pylist()
        unsplit_ids, split_ids = (
            _encode_each(tokenizer, texts) for texts in ([probe.encode()], words)
        )
        return np.array_equal(unsplit_ids.values, split_ids.values)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()


class WordCache:
    """Token id cache for short words, keyed by raw bytes so collisions never cause false hits."""

    def __init__(self) -> None:
        self._heads, self._tails = np.zeros((2, 1 << CACHE_SLOT_BITS), np.uint64)
        self._places = np.zeros(1 << CACHE_SLOT_BITS, np.uint32)
        self.ids = np.empty(CACHE_IDS, np.uint32)
        self._used = 0

    @staticmethod
    def keys(words: RaggedArray) -> np.ndarray:
        """Build cache keys as three rows: first 8 bytes, next 7 bytes plus length, and slot."""
        windows = eight_byte_windows(words.values)
        starts = words.offsets[:-1]
        sizes = words.sizes
        heads = leading_bytes(windows, starts, sizes)
        tails = leading_bytes(windows, starts + 8, sizes - 8) << 8
        tails |= np.minimum(sizes, 0xFF).astype(np.uint64)
        return np.stack(
            [heads, tails, splitmix64(heads + 31 * tails) >> (64 - CACHE_SLOT_BITS)]
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's cache offset and token count, and the indices of cache misses."""
        if self._used >= CACHE_IDS:
            self._tails.fill(0)
            self._used = 0
        heads = keys[0]
        tails = keys[1]
        slots = keys[2].view(np.int64)
        entries = self._places[slots].astype(np.int64)
        misses = np.flatnonzero(
            (self._heads[slots] != heads) | (self._tails[slots] != tails)
        )
        return entries >> COUNT_BITS, entries & ((1 << COUNT_BITS) - 1), misses

    def append(self, ids: np.ndarray) -> int:
        """Append token ids to the buffer and return their start offset."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.concatenate([self.ids[:start], ids])
        self.ids[start : self._used] = ids
        return start

    def remember(self, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Insert cacheable words into their slots, evicting any existing entries."""
        is_short = (keys[1] & 0xFF <= CACHED_WORD_BYTES) & (sizes < 1 << COUNT_BITS)
        cacheable = np.flatnonzero(is_short & (starts < CACHE_IDS))
        slots, first_indices = np.unique(keys[2, cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._heads[slots], self._tails[slots] = keys[:2, selected]
        self._places[slots] = starts[selected] << COUNT_BITS | sizes[selected]


def _encode_each(tokenizer: Tokenizer, texts: list[bytes]) -> RaggedArray:
    decoded = [text.decode(errors="replace") for text in texts]
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
    sizes = np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    return RaggedArray.of_sizes(
        np.fromiter(chain.from_iterable(token_ids), np.uint32, sizes.sum()), sizes
    )
