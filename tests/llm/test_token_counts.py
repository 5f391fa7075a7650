"""Tests that token IDs and counts match the tokenizer library's output on unsplit texts."""

import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterlake.llm import tokenizer
from meterlake.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from meterlake.llm.token_counts import count_tokens
from tests.llm.corpora import documents, generate_text, collect_sorted_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER_NAMES = (COUNTING_TOKENIZER, TRAINING_TOKENIZER, SENTENCEPIECE_MODEL)

# Inputs that tokenizers treat specially: contractions, unusual whitespace, marks and special tokens.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x01\x1c\x85\xa0",
    *map(chr, (0x0301, 0x1680, 0x2003, 0x200D, 0x2028, 0x3000)),
    *"aZ19.,;:!?'-éΣİ中。䷀😀",
    *(
        "  ",
        "'s",
        "'ll",
        "the",
        " the",
        "<|endoftext|>",
        "<|startoftext|>",
        "x" * 15,
        "y" * 300,
    ),
    *("<s>", "▁"),
]


@cache
def library(name):
    if name == SENTENCEPIECE_MODEL:
        return SentencePieceProcessor(model_file=str(tokenizer.tokenizer_path(name)))
    return Tokenizer.from_file(str(tokenizer.tokenizer_path(name)))


def expected_ids(name, text):
    if name == SENTENCEPIECE_MODEL:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_encodes_like_the_library(encoder, name, texts):
    column = pa.array(texts, pa.string())
    expected = [expected_ids(name, text) for text in texts]
    actual = encoder.ids(column)
    assert [actual[row].tolist() for row in range(len(texts))] == expected
    assert encoder.lengths(column).tolist() == list(map(len, expected))


@pytest.fixture(scope="module", params=TOKENIZER_NAMES)
def named_encoder(request):
    return tokenizer.load_encoder(request.param, batch_bytes=16), request.param


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_splitting_preserves_token_ids(named_encoder, texts):
    assert_encodes_like_the_library(*named_encoder, texts)


def test_typical_texts_split_into_short_segments():
    for text in (
        generate_text(50, 1),
        "aGVsbG8gd29ybGQ5" * 20,
        "中文句子。" * 20,
        "word\n" * 20,
    ):
        text_bytes = tokenizer.RaggedArray.of_bytes(pa.array([text]))
        assert (
            tokenizer.safe_boundaries(text_bytes.values).sum()
            >= len(text_bytes.values) / 16
        )


def test_cache_overflow_and_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizer, "CACHE_IDS", 50)
    encoder = tokenizer.Encoder(TRAINING_TOKENIZER, batch_bytes=40)
    texts = [f"{generate_text(5, seed % 3)} {'z' * 70 * seed}" * 4 for seed in range(9)]
    assert_encodes_like_the_library(encoder, TRAINING_TOKENIZER, texts)


def test_falls_back_to_whole_texts_when_splitting_is_unsafe(tmp_path):
    config = json.loads(library(TRAINING_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    assert_encodes_like_the_library(
        tokenizer.Encoder(path), path, ["One, two.", "", "a1 b"]
    )


def test_sentencepiece_encodes_long_text_in_small_chunks(monkeypatch):
    original_encode = SentencePieceProcessor.encode
    chunk_sizes = []

    def encode_spy(model, text):
        chunk_sizes.append(len(text))
        return original_encode(model, text)

    monkeypatch.setattr(SentencePieceProcessor, "encode", encode_spy)
    tokenizer.load_encoder(SENTENCEPIECE_MODEL, batch_bytes=200).lengths(
        pa.array([generate_text(5_000, 1)])
    )
    assert max(chunk_sizes) < 400


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, SENTENCEPIECE_MODEL])
def test_counts_tokens_for_every_row_without_truncation(spark, name):
    texts = [
        None,
        "",
        " \n ",
        "Héllo <|endoftext|>",
        generate_text(40_000, 1),
        "é" * 9_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "No id", None)]
    token_counts_df = count_tokens(documents(spark, rows), name, batch_bytes=4_096)
    expected = [
        (doc_id, len((text or "").encode()), len(expected_ids(name, text)))
        for doc_id, text, *_ in rows
    ]
    actual = collect_sorted_rows(token_counts_df, "doc_id", "n_bytes", "n_tokens")
    assert actual == expected[-1:] + sorted(expected[:-1])
