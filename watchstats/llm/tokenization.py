"""Tokenization from a `tokenizers` file, matching the library's output exactly but caching token ids per word."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from watchstats.llm.texts import Texts, hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger chunks have a lower ratio of distinct words to total words.
TOKENIZER_CHUNK_BYTES = 2**20

_CACHE_BYTES = 24 * 2**20
_CACHE_SLOTS = 2**21
_MAX_CACHED_WORD_BYTES = 64

# The pre-tokenizer split pattern used by word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map printable bytes to their Latin-1 characters, and unprintable bytes to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

_BLANK, _STOP, _LETTER = 1, 2, 3
_BYTE_CLASSES = bytes(
    _BLANK * (byte in b" \n")
    + _STOP * (byte in b".,;:!?")
    + _LETTER * bytes([byte]).isalpha()
    for byte in range(256)
)
# Flags the second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer's JSON file on the driver and broadcast its `Encoder` to the executors.

    A Python worker retains a broadcast value for as long as its tasks use it. The encoder's word cache is therefore
    reused across tasks, and its memory is freed when the worker moves on to other work.
    """
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """Encodes texts without adding special tokens. Initialized lazily on first use, on an executor.

    Standard byte-level and word-level BPE tokenizers encode each side of a word boundary independently. For these,
    texts are split at word boundaries and token ids are cached per word. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _family(self) -> str | None:
        return _detect_tokenizer_family(json.loads(self._definition))

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    def encode(self, texts: Texts, end_id: int) -> list[bytes]:
        """Return each text's token ids followed by `end_id`, serialized as `TOKEN_ID_DTYPE` integers."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[texts.offsets] = True
        if self._family:
            is_boundary[_find_word_boundaries(texts.data)] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = Texts.of(
            self._cache.ids_of(words.dictionary, self._encode_word).take(words.indices)
        )
        end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
        return [
            text_ids + end_token
            for text_ids in Texts(
                ids.data, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
            )
        ]

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._family and _PLAIN_WORD_PATTERN.fullmatch(text):
            # Fast path: plain words need no pre-tokenization, which takes the library longer than the BPE merges do.
            normalized = (
                text.lstrip().lower().encode() if self._family == "word-level" else word
            )
            byte_level_text = normalized.decode("latin-1").translate(
                _BYTE_TO_CODE_POINT
            )
            ids = [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


class _WordCache:
    """A direct-mapped cache of token ids by word, backed by Arrow arrays, which use a quarter of the memory of a dict.

    Each word hashes to one slot, which holds the entry index of the first word stored there, or 0 if empty. Entry 0 is
    a sentinel: the empty word, which never occurs. Frequent words appear early, so a full cache evicts its newest
    entries.
    """

    def __init__(self) -> None:
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)

    def ids_of(self, words: pa.Array, encode_fn: Callable[[bytes], bytes]) -> pa.Array:
        """Return the token ids of the given distinct words, calling `encode_fn` on cache misses."""
        word_bytes = Texts.of(words)
        slots = hash_spans(
            word_bytes.data, word_bytes.offsets[:-1], word_bytes.offsets[1:]
        ) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        new_ids = pa.array(
            map(encode_fn, new_words.to_numpy(zero_copy_only=False)), pa.large_binary()
        )
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)

        cacheable = np.flatnonzero(
            (entries == 0) & (np.diff(word_bytes.offsets) <= _MAX_CACHED_WORD_BYTES)
        )
        n_retained = len(self._words)
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            n_retained -= n_retained // 4
            self._slots[self._slots >= n_retained] = 0
        self._slots[slots[cacheable]] = n_retained + np.arange(len(cacheable))
        self._words = pa.concat_arrays(
            [self._words[:n_retained], words.take(cacheable)]
        )
        self._ids = pa.concat_arrays([self._ids[:n_retained], ids.take(cacheable)])
        # Arrow's allocator would otherwise retain the memory of several previous copies of the arrays.
        pa.default_memory_pool().release_unused()
        return ids


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return the offsets of punctuation after an ASCII letter, and of spaces or newlines after known non-whitespace."""
    byte_values = np.frombuffer(data, np.uint8)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_space_boundary = (byte_classes[2:] == _BLANK) & (byte_values[1:-1] > ord(" "))
    boundaries = (
        np.flatnonzero(
            is_space_boundary
            | (byte_classes[2:] == _STOP) & (byte_classes[1:-1] == _LETTER)
        )
        + 2
    )
    return boundaries[
        (byte_values[boundaries - 1] < 128)
        | ~_IS_MULTIBYTE_SPACE_BYTE[byte_values[boundaries - 2]]
    ]


def _detect_tokenizer_family(config: dict) -> str | None:
    """Return "byte-level" or "word-level" if splitting at `_find_word_boundaries` is known to be safe, else None."""

    def get_stage_steps(stage_key: str, sequence_key: str) -> list[tuple]:
        stage = config.get(stage_key)
        steps = stage.get(sequence_key, [stage]) if stage else []
        setting_keys = (
            "type",
            "pattern",
            "content",
            "behavior",
            "invert",
            "add_prefix_space",
            "use_regex",
        )
        return [
            tuple(step[key] for key in setting_keys if key in step) for step in steps
        ]

    for token in config.get("added_tokens", []):
        if (
            re.search(r"[\s.,;:!?]|^\w*$", token["content"])
            or token["lstrip"]
            or token["rstrip"]
        ):
            return None
    normalizers = get_stage_steps("normalizer", "normalizers")
    pre_tokenizers = get_stage_steps("pre_tokenizer", "pretokenizers")
    if not normalizers and pre_tokenizers == [("ByteLevel", False, True)]:
        return "byte-level"
    has_word_level_normalizers = normalizers == [
        ("NFC",),
        ("Replace", {"Regex": r"\s+"}, " "),
        ("Lowercase",),
    ]
    if has_word_level_normalizers and pre_tokenizers == [
        ("Split", {"Regex": _WORD_PATTERN}, "Removed", True),
        ("ByteLevel", False, False),
    ]:
        return "word-level"
    return None
