"""Batch tokenization with a SentencePiece model, matching the library's output exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from meterlake.llm.arrays import RaggedArray

# SentencePiece prepends a space (the dummy prefix) to each input, restoring the one a split drops.
SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~]) (?=[!-~])")

# Chunking is disabled for models that encode this text differently when it is split.
PROBE_TEXT = (
    b" It's one of the 2 . 5 ways , e.g. in the <s> H2O ;  yes: no !\nWhy ? a \t b "
)


class PieceEncoder:
    """SentencePiece encoder that adds no BOS or EOS tokens and treats null as empty text.

    Texts longer than ``batch_bytes`` are split at single spaces, which no token spans. The encoder
    stores the serialised model, so executors don't need access to the model file.
    """

    def __init__(self, path: Path, batch_bytes: int) -> None:
        self._definition = path.read_bytes()
        self._batch_bytes = batch_bytes

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.array(
            [sum(map(len, chunks)) for chunks in self._encoded(texts)], np.int64
        )

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        token_ids = [np.concatenate(list(chunks)) for chunks in self._encoded(texts)]
        sizes = np.array(list(map(len, token_ids)), np.int64)
        return RaggedArray.of_sizes(
            np.concatenate([np.zeros(0, np.uint32), *token_ids]), sizes
        )

    def _encoded(self, texts: pa.Array) -> Iterator[Iterator[np.ndarray]]:
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
            yield self._encoded_parts(
                text, self._batch_bytes if self._may_cut else len(text)
            )

    def _encoded_parts(self, text: bytes, chunk_bytes: int) -> Iterator[np.ndarray]:
        start = 0
        while start <= len(text):
            separator = SAFE_SPLIT_PATTERN.search(text, start + chunk_bytes)
            end = separator.start() if separator else len(text)
            yield np.array(
                self._model.encode(text[start:end].decode(errors="replace")), np.uint32
            )
            start = end + 1

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _may_cut(self) -> bool:
        unsplit_ids, split_ids = (
            list(self._encoded_parts(PROBE_TEXT, size)) for size in (len(PROBE_TEXT), 1)
        )
        return np.array_equal(np.concatenate(unsplit_ids), np.concatenate(split_ids))
