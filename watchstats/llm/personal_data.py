"""Detect and redact personal data, including terms that could re-identify it after redaction.

Protected entities are the direct identifiers detected by `identifiers`, plus any names supplied by the caller.
Following Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term `t`
discloses the fraction

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

of the information content of an entity `c`. Probabilities are document frequencies over the whole corpus, and a term
co-occurs with an entity in every document that contains both, at any distance. In documents that contain an entity,
each term that reaches the disclosure threshold is generalised to its stem (its first few letters), or removed if the
stem also discloses too much. Other documents are unchanged.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.llm.arrays import merge_ranges, concat_ranges, run_start_mask
from watchstats.llm.documents import (
    MAX_LOOKUP_BYTES,
    byte_lengths,
    chunk_by_size,
    document_key,
    map_batches,
    chunked_arrow_udf,
    with_struct_fields,
    join_lookup,
)
from watchstats.llm.identifiers import Mention, find_identifiers, compile_names_pattern
from watchstats.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    Texts,
    Words,
    code_point_offsets,
    hash_spans,
)
from watchstats.operators.skew import lookup_join, salted_join, repartition_for_fanout
from watchstats.scratch import materialize

_STEM_LETTERS = 3
_BLOOM_FILTER_BITS = 24
# Length of a UTF-8 sequence, indexed by its leading byte.
_UTF8_SEQUENCE_LENGTHS = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), "right")
_SPAN_SCHEMA = "struct<kind:string, start:long, end:long>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected names and disclosure thresholds for redaction.

    A term is sanitised when its disclosure score reaches `term_threshold`. It is removed instead of generalised when
    its stem's score reaches `generalisation_threshold`. A threshold of 1 only matches terms that never occur without
    the entity.

    The term must co-occur with the entity in at least `min_support` distinct texts, at any distance. With only one
    supporting text, a surname is indistinguishable from other rare words, so the term must also be within
    `context_words` of a mention.
    """

    names: tuple[str, ...] = ()
    term_threshold: float = 0.9
    generalisation_threshold: float = 0.7
    context_words: int = 20
    min_support: int = 1


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add a `spans` column of ranges to redact, as structs of `kind`, `start` and exclusive `end` in code points.

    The kinds are `email`, `ip`, `card`, `phone` and `name`, plus `generalised` and `removed` for disclosing terms.
    Spans are sorted by start, then by kind in that order. Null and empty texts have no spans.
    """
    docs, terms_col = join_lookup(docs, _find_terms_to_redact(docs, policy))
    spans_udf = chunked_arrow_udf(
        partial(_find_spans, compile_names_pattern(policy.names)),
        f"struct<spans:array<{_SPAN_SCHEMA}>>",
    )
    return with_struct_fields(docs, spans_udf("text", terms_col)).drop(terms_col)


def sanitize(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace each span in `text` with a tag such as `[EMAIL]` or `[REMOVED]`, or `Abc*` for a generalised term.

    Overlapping spans are merged into one tag. No rows are dropped, and rows without spans are unchanged.
    """
    docs, terms_col = join_lookup(docs, _find_terms_to_redact(docs, policy))
    redacted_text = chunked_arrow_udf(
        partial(_redact_texts, compile_names_pattern(policy.names)), "binary"
    )("text", terms_col)
    return docs.withColumn(
        "text", F.coalesce(redacted_text.cast("string"), "text")
    ).drop(terms_col)


def _find_terms_to_redact(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the hashes of disclosing terms, each with a `remove` flag, for every document `key` that has any."""
    texts = docs.select(document_key().alias("key"), "text")
    schema = "key struct<id:long, text_hash:long>, entity long, terms array<long>, stems array<long>"
    extracted = materialize(
        map_batches(texts, partial(_extract_entity_contexts, policy), schema)
    )
    contexts = extracted.filter("entity IS NOT NULL")
    documents = extracted.filter("entity IS NULL").drop("entity")
    # Join on each document's own terms first, so a very common entity does not fan out all its terms to every document.
    doc_terms = documents.select("key", F.explode("terms").alias("term"))
    disclosures = _find_disclosing_terms(contexts, documents, texts, policy)
    candidates = lookup_join(
        doc_terms, disclosures, ["term"], spread_by=["key"], max_bytes=MAX_LOOKUP_BYTES
    )
    terms_to_redact = candidates.join(
        contexts.select("key", "entity").distinct(), ["key", "entity"]
    )
    return terms_to_redact.groupBy("key").agg(
        F.collect_set(F.struct("term", "remove")).alias("value")
    )


def _find_disclosing_terms(
    contexts: DataFrame, documents: DataFrame, texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the (`entity`, `term`) pairs that reach the disclosure threshold, with `remove` set if the stem does too."""
    support = F.count_distinct("key.text_hash").alias("support")
    has_min_support = F.col("support") >= policy.min_support
    is_recurring = F.col("support") > 1
    entities = (
        contexts.groupBy("entity")
        .agg(F.count("*").alias("with_entity"), support)
        .filter(has_min_support)
    )
    contexts = salted_join(contexts, entities, ["entity"], spread_by=["key"])

    # For an entity in several texts, count co-occurrences over all their words and use the contexts only to flag nearby
    # ones. For an entity in a single text, only context words can qualify, so only those need counting.
    entity_docs = (
        contexts.filter(is_recurring).select("key", "entity", "with_entity").distinct()
    )
    doc_terms = documents.join(entity_docs, "key").withColumns(
        {"counted": F.lit(True), "near": F.lit(False)}
    )
    context_terms = contexts.withColumns(
        {"counted": ~is_recurring, "near": F.lit(True)}
    ).drop("support")

    def make_term_struct(term: Column, stem: Column) -> Column:
        return F.struct(term.alias("term"), stem.alias("stem"))

    # Stems are counted like any other term and are identified by a null `stem`.
    words = F.zip_with("terms", "stems", make_term_struct)
    stems = F.transform(
        F.array_distinct("stems"),
        lambda stem: make_term_struct(stem, F.lit(None).cast("long")),
    )
    cooccurrences = materialize(
        repartition_for_fanout(doc_terms.unionByName(context_terms), "key", "entity")
        .select(
            "key",
            "entity",
            "with_entity",
            "counted",
            "near",
            F.inline(F.concat(words, stems)),
        )
        .groupBy("entity", "with_entity", "term", "stem")
        .agg(
            F.count_if("counted").alias("with_both"),
            F.bool_or("near").alias("near"),
            support,
        )
        .filter(has_min_support & (is_recurring | F.col("near")))
    )
    scored = salted_join(
        cooccurrences,
        _compute_document_frequencies(texts, cooccurrences),
        ["term"],
        spread_by=["entity"],
    )
    scored = scored.select(
        "entity", "term", "stem", _disclosure_score(texts.count()).alias("disclosure")
    )
    threshold = F.when(
        F.col("stem").isNull(), policy.generalisation_threshold
    ).otherwise(policy.term_threshold)
    disclosing = materialize(scored.filter(F.col("disclosure") >= threshold))

    disclosing_stems = disclosing.filter("stem IS NULL").select(
        "entity", F.col("term").alias("stem"), F.lit(True).alias("remove")
    )
    return (
        disclosing.filter("stem IS NOT NULL")
        .join(disclosing_stems, ["entity", "stem"], "left")
        .fillna({"remove": False})
    )


def _disclosure_score(num_docs: int) -> Column:
    information_content = F.log(F.lit(num_docs) / F.col("with_entity"))
    return 1 + F.try_divide(
        F.log(F.col("with_both") / F.col("with_term")), information_content
    )


def _compute_document_frequencies(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the documents containing each `term` in `candidates`. A fixed-size Bloom filter drops most other terms."""
    slot = (
        F.shiftrightunsigned("term", 64 - _BLOOM_FILTER_BITS).cast("int").alias("slot")
    )
    bits = (
        candidates.select(slot)
        .groupBy(F.expr("slot >> 6").alias("word"))
        .agg(F.expr("bit_or(1L << slot % 64) AS bits"))
    )
    nonzero_words = bits.toArrow()
    bloom_filter = np.zeros(2**_BLOOM_FILTER_BITS // 64, "<i8")
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    count_fn = partial(
        _count_terms, texts.sparkSession.sparkContext.broadcast(bloom_filter)
    )
    counts = map_batches(texts.select("text"), count_fn, "term long, documents long")
    return counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _count_terms(bloom_filter: Broadcast, batch: pa.RecordBatch) -> Iterator[dict]:
    bitmap = bloom_filter.value.view(np.uint8)
    matched_terms = [np.empty(0, np.uint64)]
    for rows in chunk_by_size(byte_lengths(batch["text"])):
        words = Words.of(Texts.of(batch["text"][rows]), PUNCTUATION_SPLIT_TABLE)
        for terms in (words.hashes(), _stem_hashes(words)):
            slots = (terms >> 64 - _BLOOM_FILTER_BITS).view(np.int64)
            hits = np.flatnonzero(bitmap[slots >> 3] >> (slots & 7) & 1)
            hits = hits[np.argsort(terms[hits], kind="stable")]
            matched_terms.append(
                terms[hits][run_start_mask(terms[hits], words.text_of(hits))]
            )
    terms, counts = np.unique(np.concatenate(matched_terms), return_counts=True)
    yield {"term": terms.view(np.int64), "documents": counts}


def _extract_entity_contexts(
    policy: RedactionPolicy, batch: pa.RecordBatch
) -> Iterator[dict]:
    """Yield one row per document and entity, with the distinct words around its mentions and their stems.

    Each document with a mention also gets a row with a null entity, holding all its non-mention words and their stems.
    """
    names = compile_names_pattern(policy.names)
    records = []
    for row, text in enumerate(Texts.of(batch["text"])):
        if not (mentions := find_identifiers(text, names)):
            continue
        words, outside_mention = _tokenize_with_mention_mask(text, mentions)
        terms = words.hashes().view(np.int64)
        stems = _stem_hashes(words).view(np.int64)
        doc_terms, first_indices = np.unique(terms[outside_mention], return_index=True)
        records.append((row, None, doc_terms, stems[outside_mention][first_indices]))
        mentions_by_entity: dict[bytes, list[Mention]] = {}
        for mention in mentions:
            mentions_by_entity.setdefault(
                f"{mention.kind}:".encode() + mention.value, []
            ).append(mention)
        for entity, entity_mentions in mentions_by_entity.items():
            context_indices = _context_word_indices(
                words, entity_mentions, policy.context_words
            )
            context_indices = context_indices[outside_mention[context_indices]]
            context_indices = context_indices[
                np.unique(terms[context_indices], return_index=True)[1]
            ]
            records.append(
                (
                    row,
                    xxhash.xxh3_64_intdigest(entity) - 2**63,
                    terms[context_indices],
                    stems[context_indices],
                )
            )
    if records:
        rows, *columns = zip(*records)
        yield {
            "key": batch["key"].take(list(rows)),
            **dict(zip(("entity", "terms", "stems"), columns)),
        }


def _tokenize_with_mention_mask(
    text: bytes, mentions: list[Mention]
) -> tuple[Words, np.ndarray]:
    """Return the words of a text and a mask that is true for words outside every mention."""
    words = Words.of(Texts.joined([text]), PUNCTUATION_SPLIT_TABLE)
    outside_mention = np.ones(len(words.starts), bool)
    outside_mention[_context_word_indices(words, mentions, 0)] = False
    return words, outside_mention


def _context_word_indices(
    words: Words, mentions: list[Mention], context_words: int
) -> np.ndarray:
    starts = (
        np.searchsorted(words.ends, [mention.start for mention in mentions], "right")
        - context_words
    )
    ends = (
        np.searchsorted(words.starts, [mention.end for mention in mentions])
        + context_words
    )
    starts, ends = merge_ranges(
        np.maximum(starts, 0), np.minimum(ends, len(words.starts))
    )
    return concat_ranges(starts, ends - starts)


def _stem_ends(words: Words) -> np.ndarray:
    data = np.frombuffer(words.data + b" ", np.uint8)
    ends = words.starts
    for _ in range(_STEM_LETTERS):
        ends = np.minimum(ends + _UTF8_SEQUENCE_LENGTHS[data[ends]], words.ends)
    return ends


def _stem_hashes(words: Words) -> np.ndarray:
    """Hash each word's stem, inverting the bits so it does not collide with a whole word of the same spelling."""
    return ~hash_spans(words.data, words.starts, _stem_ends(words))


def _build_replacements(
    text: bytes, hidden: list[dict] | None, names: re.Pattern | None
) -> list[Mention]:
    """Return the spans to redact in one text, sorted by start, each with its replacement as `value`."""
    mentions = find_identifiers(text, names)
    spans = [
        mention._replace(value=f"[{mention.kind.upper()}]".encode())
        for mention in mentions
    ]
    if hidden:
        words, outside_mention = _tokenize_with_mention_mask(text, mentions)
        terms = words.hashes().view(np.int64)
        stem_ends = _stem_ends(words)
        terms_to_remove = {entry["term"] for entry in hidden if entry["remove"]}
        for word_index in np.flatnonzero(
            outside_mention & np.isin(terms, [entry["term"] for entry in hidden])
        ):
            start = int(words.starts[word_index])
            end = int(words.ends[word_index])
            if terms[word_index] in terms_to_remove or stem_ends[word_index] == end:
                spans.append(Mention("removed", start, end, b"[REMOVED]"))
            else:
                spans.append(
                    Mention(
                        "generalised",
                        start,
                        end,
                        text[start : stem_ends[word_index]] + b"*",
                    )
                )
    return sorted(spans, key=lambda span: span.start)


def _find_spans(names: re.Pattern | None, texts: pa.Array, hidden: pa.Array) -> dict:
    def find_text_spans(text: bytes, terms: list[dict] | None) -> list[tuple]:
        spans = _build_replacements(text, terms, names)
        offsets = code_point_offsets(
            text, [offset for span in spans for offset in (span.start, span.end)]
        )
        return list(zip([span.kind for span in spans], offsets[::2], offsets[1::2]))

    return {"spans": list(map(find_text_spans, Texts.of(texts), hidden.to_pylist()))}


def _redact_texts(
    names: re.Pattern | None, texts: pa.Array, hidden: pa.Array
) -> list[bytes | None]:
    def redact_text(text: bytes, terms: list[dict] | None) -> bytes | None:
        parts, cursor = [], 0
        for span in _build_replacements(text, terms, names):
            if span.start >= cursor:
                parts += [text[cursor : span.start], span.value]
            cursor = max(cursor, span.end)
        return b"".join([*parts, text[cursor:]]) if parts else None

    return list(map(redact_text, Texts.of(texts), hidden.to_pylist()))
