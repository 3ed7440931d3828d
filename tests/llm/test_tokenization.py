import json
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import random_text, read_docs
from watchstats.llm import tokenization
from watchstats.llm.texts import Texts
from watchstats.llm.tokenization import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
WHITESPACE_CHARS = " \n\t\r\u00a0\u0085\u2003\u2028\u3000\x1f\x00"
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *".,;!?'-09aZéßÿÞ×İΣ漢😀\u0301",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def encoders(name: str, prefix_space: bool = False) -> tuple[Encoder, Tokenizer]:
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    if prefix_space:
        tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(tokenizer_config)), Tokenizer.from_str(
        json.dumps(tokenizer_config)
    )


def assert_same_ids(encoder, reference_tokenizer, texts):
    encoded = encoder.encode(Texts.joined([text.encode() for text in texts]), 7)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=20),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert_same_ids(*encoders(name), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoding_matches_reference_tokenizer_on_sample_data(name, data_root):
    assert_same_ids(
        *encoders(name), [text for _, text in read_docs(data_root / "sf0.001")]
    )


def test_cache_overflow_and_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 1000)
    monkeypatch.setattr(tokenization, "_CACHE_SLOTS", 64)
    encoder, reference_tokenizer = encoders.__wrapped__(VOCABULARIES[0])
    for seed in range(30):
        assert_same_ids(
            encoder, reference_tokenizer, [random_text(seed, 100, vocabulary=300)]
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    assert_same_ids(
        *encoders(VOCABULARIES[0], prefix_space=True), ["One, two.\nThree", ""]
    )
