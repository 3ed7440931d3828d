"""Detect license texts and notices using conditional compression.

Candidate blocks are built from the words around license keywords. Each block is compressed without a dictionary and
with each template as a raw Zstandard dictionary, and the templates are ranked by bytes saved. The top candidates are
then diffed against the block word by word, which either confirms the match or shows exactly how the text was modified.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from watchstats.llm.documents import chunked_arrow_udf, with_struct_fields
from watchstats.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from watchstats.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    Texts,
    Words,
    code_point_offsets,
)

MIN_SIMILARITY = 0.9

# Treat non-ASCII bytes as separators so that typographic quotes and dashes also split words.
_ASCII_WORD_TABLE = PUNCTUATION_SPLIT_TABLE[:128] + b" " * 128
_COMPRESSION_LEVEL = 3
# A candidate template must save at least this fraction of the bytes it saves on its own text.
_MIN_COMPRESSION_SAVING = 0.25
# Below this similarity, a passage is treated as unrelated text rather than a modified license.
_MIN_RESEMBLANCE = 0.8
_MAX_GAP_WORDS = 30
# After a truncated license, matching runs shorter than this occur by chance in any text.
_MIN_LAST_RUN_WORDS = 4
# Zstandard may or may not entropy-code a tiny block, which would mask the saving. This padding ensures it never does.
_PADDING = bytes(range(128, 256))

_MATCH_DDL = (
    "struct<license:string, start:long, end:long, saved_bytes:int, similarity:double, confirmed:boolean, "
    "missing:array<string>, added:array<string>>"
)


class LicenseMatch(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    confirmed: bool
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `licenses` (sorted identifiers of confirmed licenses) and `license_matches` (all matches) to each document.

    Each match has `start` and exclusive `end` offsets in code points, `saved_bytes`, `similarity` (the fraction of
    matching words), and the phrases `missing` or `added` relative to the template. A match is `confirmed` if its
    similarity is at least `min_similarity` and no version number or distinguishing word such as "not" differs.
    Unconfirmed matches are modified licenses that need manual review. Null and empty texts have no matches.
    """
    scan = partial(_scan_texts, tuple(templates), min_similarity)
    return with_struct_fields(
        docs,
        chunked_arrow_udf(
            scan, f"licenses array<string>, license_matches array<{_MATCH_DDL}>"
        )("text"),
    )


class LicenseScanner:
    """Matches a set of license templates against one text at a time."""

    def __init__(
        self, templates: tuple[LicenseTemplate, ...], min_similarity: float
    ) -> None:
        self._min_similarity = min_similarity
        self._plain = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)
        self._cues = {keyword.encode() for keyword in LICENSE_KEYWORDS}
        self._by_stride: dict[int, list[_Dictionary]] = defaultdict(list)
        full_dicts = [
            _Dictionary(template, template.wording, self._plain)
            for template in templates
        ]
        opening_dicts = [
            _Dictionary(template, template.opening, self._plain)
            for template in templates
            if template.opening
        ]
        for dictionary in full_dicts + opening_dicts:
            self._by_stride[max(1 << len(dictionary.words).bit_length(), 8)].append(
                dictionary
            )
            if not any(
                keyword in _encode_words(dictionary.words) for keyword in self._cues
            ):
                self._cues.add(max(dictionary.words, key=len).encode())

    def scan(self, text: bytes) -> list[LicenseMatch]:
        """Return matches ordered by position. Where matches overlap, keep the one with the most matching words."""
        keyword_positions = self._cue_positions(text.translate(_ASCII_WORD_TABLE))
        if not keyword_positions:
            return []
        words = Words.of(Texts.joined([text]), _ASCII_WORD_TABLE)
        candidates = self._search(
            words.data.decode().split(), np.searchsorted(words.ends, keyword_positions)
        )
        covered = np.zeros(len(words.starts), bool)
        matches = []
        for match in sorted(candidates, key=_match_sort_key):
            if not covered[match.start : match.end].any():
                covered[match.start : match.end] = True
                matches.append(match)
        matches.sort(key=lambda match: match.start)
        byte_offsets = [
            int(pos)
            for match in matches
            for pos in (words.starts[match.start], words.ends[match.end - 1])
        ]
        offsets = code_point_offsets(text, byte_offsets)
        return [
            match._replace(start=start, end=end)
            for match, start, end in zip(matches, offsets[::2], offsets[1::2])
        ]

    def _cue_positions(self, text: bytes) -> list[int]:
        positions = []
        for keyword in self._cues:
            position = text.find(keyword)
            while position >= 0:
                positions.append(position)
                position = text.find(keyword, position + 1)
        return positions

    def _search(
        self, words: list[str], keyword_indices: np.ndarray
    ) -> Iterator[LicenseMatch]:
        """Yield the matches from all candidate blocks, with offsets in words.

        Blocks are sliding windows two strides long and one stride apart, so any template-length passage fits entirely
        within one block. With much longer blocks, noise would mask the saving from a short template.
        """
        for stride, dictionaries in self._by_stride.items():
            for offset in (
                stride
                * np.union1d(
                    keyword_indices // stride,
                    np.maximum(keyword_indices // stride - 1, 0),
                )
            ).tolist():
                block = words[offset : offset + 2 * stride]
                for saved_bytes, dictionary in self._winners(
                    _encode_words(block), dictionaries
                ):
                    lookahead = words[
                        offset
                        + len(block) : offset
                        + len(block)
                        + len(dictionary.whole)
                    ]
                    for match in self._compare(
                        dictionary, block, lookahead, saved_bytes
                    ):
                        yield match._replace(
                            start=offset + match.start, end=offset + match.end
                        )

    def _winners(
        self, block: bytes, dictionaries: list["_Dictionary"]
    ) -> list[tuple[int, "_Dictionary"]]:
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - dictionary.size_of(block), dictionary)
            for dictionary in dictionaries
        ]
        ranked = sorted(savings, key=lambda entry: -entry[0])
        return [
            (saved_bytes, dictionary)
            for saved_bytes, dictionary in ranked
            if saved_bytes >= dictionary.min_saving
        ]

    def _compare(
        self,
        dictionary: "_Dictionary",
        block: list[str],
        lookahead: list[str],
        saved_bytes: int,
    ) -> Iterator[LicenseMatch]:
        """Yield matches for the passage that resembles a dictionary, scored against the full template text.

        A matched opening is yielded both alone and extended with any later matching text, since that text may belong
        to a different license.
        """
        dict_words = dictionary.words
        full_words = dictionary.whole
        if sum(word in block for word in dict_words) < _MIN_RESEMBLANCE * len(
            dict_words
        ):
            return
        score = partial(self._judge, dictionary.license, saved_bytes)
        runs = _find_matching_blocks(dict_words, block)
        match = score(dict_words, block, runs)
        if match.similarity < _MIN_RESEMBLANCE:
            return
        if dict_words == full_words:
            yield match
            return
        yield score(full_words, block, runs)
        extended_block = (block + lookahead)[match.start : match.end + len(full_words)]
        runs = _find_matching_blocks(full_words, extended_block)
        while runs and runs[-1].size < _MIN_LAST_RUN_WORDS:
            runs.pop()
        # Matches with higher similarity are already found by the full-text dictionary.
        if (
            runs
            and (extended := score(full_words, extended_block, runs)).similarity
            < _MIN_RESEMBLANCE
        ):
            yield extended._replace(
                start=match.start + extended.start, end=match.start + extended.end
            )

    def _judge(
        self,
        license_id: str,
        saved_bytes: int,
        template_words: list[str],
        block: list[str],
        runs: list,
    ) -> LicenseMatch:
        gaps = [
            (
                template_words[prev.a + prev.size : run.a],
                block[prev.b + prev.size : run.b],
            )
            for prev, run in pairwise(runs)
        ]
        diffs = [
            (template_words[: runs[0].a], []),
            *gaps,
            (template_words[runs[-1].a + runs[-1].size :], []),
        ]
        num_matched = sum(run.size for run in runs)
        similarity = num_matched / (
            num_matched + sum(max(len(missing), len(added)) for missing, added in diffs)
        )
        confirmed = similarity >= self._min_similarity and not any(
            _is_significant_diff(*diff) for diff in diffs
        )
        missing, added = (
            [" ".join(phrase) for phrase in side if phrase] for side in zip(*diffs)
        )
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        return LicenseMatch(
            license_id, start, end, saved_bytes, similarity, confirmed, missing, added
        )


class _Dictionary:
    """A raw Zstandard dictionary for a template's full text or opening, with the minimum saving a match requires."""

    def __init__(
        self,
        template: LicenseTemplate,
        passage: str,
        baseline_compressor: zstandard.ZstdCompressor,
    ) -> None:
        self.license = template.license
        self.words = _tokenize(passage)
        self.whole = _tokenize(template.wording)
        if not self.words:
            raise ValueError(f"The template for {template.license} has no words.")
        encoded = _encode_words(self.words)
        zstd_dict = zstandard.ZstdCompressionDict(
            encoded.removesuffix(_PADDING), zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL, dict_data=zstd_dict
        )
        exact_match_saving = len(baseline_compressor.compress(encoded)) - self.size_of(
            encoded
        )
        self.min_saving = _MIN_COMPRESSION_SAVING * exact_match_saving

    def size_of(self, block: bytes) -> int:
        return len(self._compressor.compress(block))


def _match_sort_key(match: LicenseMatch) -> tuple[float, float]:
    return (match.start - match.end) * max(
        2 * match.similarity - 1, 0
    ), -match.similarity


def _tokenize(text: str) -> list[str]:
    return text.encode().translate(_ASCII_WORD_TABLE).decode().split()


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode() + _PADDING


def _find_matching_blocks(template_words: list[str], words: list[str]) -> list:
    """Return runs of matching words in order, dropping outliers separated by a gap that is large for their size."""
    runs = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()[:-1]
    clusters = [runs[:1]]
    for index, (prev, run) in enumerate(pairwise(runs), 1):
        extra_words = (run.b - prev.b) - (run.a - prev.a)
        min_side_words = min(
            sum(left.size for left in clusters[-1]),
            sum(right.size for right in runs[index:]),
        )
        if extra_words > min(2 * min_side_words, _MAX_GAP_WORDS):
            clusters.append([])
        clusters[-1].append(run)
    return max(clusters, key=lambda cluster: sum(run.size for run in cluster))


def _is_significant_diff(missing: list[str], added: list[str]) -> bool:
    number_changed = any(map(str.isdigit, missing)) and any(map(str.isdigit, added))
    return number_changed or not DISTINGUISHING_WORDS.isdisjoint([*missing, *added])


@lru_cache(maxsize=1)
def _get_scanner(
    templates: tuple[LicenseTemplate, ...], min_similarity: float
) -> LicenseScanner:
    return LicenseScanner(templates, min_similarity)


def _scan_texts(
    templates: tuple[LicenseTemplate, ...], min_similarity: float, texts: pa.Array
) -> dict:
    matches = list(map(_get_scanner(templates, min_similarity).scan, Texts.of(texts)))
    licenses = [
        sorted({match.license for match in doc_matches if match.confirmed})
        for doc_matches in matches
    ]
    return {"licenses": licenses, "license_matches": matches}
