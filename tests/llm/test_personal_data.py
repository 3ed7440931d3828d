"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_docs,
)
from watchstats.llm import queries
from watchstats.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from watchstats.llm.personal_data import RedactionPolicy, find_personal_data, sanitize

TEXT_FRAGMENTS = [
    *"@.+-_ ()a0é",
    "255",
    "256",
    "1.2",
    "b.c",
    "4111111111111111",
    "4111 1111",
    "+1 555",
    "0001",
]
FILLER_DOCS = [
    (100 + i, f"write to the harbour office about {random_text(i, 10)}")
    for i in range(60)
]
DOCS = [
    (1, "Write to ann@example.org about the Xylophonist, é Harpooner."),
    (
        2,
        "The xylophonist and harpooner: ANN@example.org " + "the " * 30 + "xylophonist",
    ),
    (3, "Write to bob@example.org about the zeppelin"),
    (4, "Write to bob@example.org about the zeppelin"),
    (
        5,
        "😀 +1 (555) 010-9999, 10.0.0.1, 10.0.0.256, 4111-1111-1111-1111, 4111111111111112, 10.0.0.2@example.org",
    ),
    *FILLER_DOCS,
    *edge_case_docs(),
]


def reference_identifier_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def passes_luhn(match):
        return (
            sum(
                int(char)
                for i, digit in enumerate(extract_digits(match)[::-1])
                for char in str(digit << i % 2)
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
@example("a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4 +4111111111111111")
def test_identifiers_match_reference_regexes(text):
    mentions = sorted(
        find_identifiers(text.encode()), key=lambda mention: mention.start
    )
    assert [mention[:3] for mention in mentions] == reference_identifier_spans(
        text.encode().decode("latin-1")
    )


def test_long_runs_are_scanned_in_linear_time():
    assert (
        find_identifiers(
            b"a" * 10**6 + b" @ " + b"7" * 10**6 + b" 1.2.3." + b"9" * 10**6
        )
        == []
    )


@pytest.mark.usefixtures("either_route")
def test_redacts_identifiers_and_disclosing_terms(spark):
    # "Xylophonist" and all words sharing its prefix co-occur with a single address, so it is removed.
    # "Harpooner" is only generalized, as "harbour" makes its prefix common. "Zeppelin" occurs only in duplicates of one text.
    redacted_texts = {
        1: "Write to [EMAIL] about the [REMOVED], é Har*.",
        2: "The [REMOVED] and har*: [EMAIL] " + "the " * 30 + "[REMOVED]",
        3: "Write to [EMAIL] about the zeppelin",
        4: "Write to [EMAIL] about the zeppelin",
        5: "😀 [PHONE], [IP], 10.0.0.256, [CARD], 4111111111111112, [EMAIL]",
    }
    sanitized_df = sanitize(make_docs_df(spark, DOCS), RedactionPolicy(min_support=2))
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        [(doc_id, redacted_texts.get(doc_id, text)) for doc_id, text in DOCS],
    )
    assert_extra_columns_preserved(sanitized_df)


def test_default_policy_redacts_rare_term_near_single_mention(spark):
    distant_text = "about the " * 10 + "Zeppelin"
    sanitized_df = sanitize(
        make_docs_df(
            spark,
            [(1, f"Write to Quibbleworth, 10.0.0.1 {distant_text}"), *FILLER_DOCS],
        )
    )
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        [(1, f"Write to [REMOVED], [IP] {distant_text}"), *FILLER_DOCS],
    )


@pytest.mark.usefixtures("either_route")
def test_redacts_recurring_term_at_any_distance_from_entity(spark):
    def make_docs(surname, address):
        return [(i, f"{surname} {'about the ' * (20 + i)}{address}") for i in range(3)]

    sanitized_df = sanitize(
        make_docs_df(
            spark, [*make_docs("Quibbleworth", "ann@example.org"), *FILLER_DOCS]
        )
    )
    assert_same_rows(
        sanitized_df.select("doc_id", "text"),
        [*make_docs("[REMOVED]", "[EMAIL]"), *FILLER_DOCS],
    )


@pytest.mark.parametrize("margin, hidden", [(-0.001, True), (0.001, False)])
def test_disclosure_counts_near_distant_and_duplicate_rows_once_each(
    spark, margin, hidden
):
    distant_doc = (2, f"violinist {'about the ' * 20}ann@example.org")
    docs = [
        (1, "violinist ann@example.org"),
        distant_doc,
        distant_doc,
        (3, "violinist"),
        *FILLER_DOCS,
    ]
    disclosure = 1 + math.log(3 / 4) / math.log(len(docs) / 3)
    rows = find_personal_data(
        make_docs_df(spark, docs), RedactionPolicy(term_threshold=disclosure + margin)
    ).collect()
    assert (
        sorted(row.doc_id for row in rows if ("removed", 0, 9) in row.spans)
        == [1, 2, 2] * hidden
    )


@pytest.mark.parametrize("margin, hidden", [(-0.001, True), (0.001, False)])
def test_threshold_applies_to_pmi_normalized_by_entity_information(
    spark, margin, hidden
):
    docs = [
        (1, "é Jo Doe, violinist"),
        (2, "violinist jo doe"),
        (3, "Jo Doe"),
        (4, "violinist Jo Doeman"),
        *FILLER_DOCS,
    ]
    p_entity, p_term, p_joint = (count / len(docs) for count in (3, 3, 2))
    disclosure = math.log(p_joint / (p_entity * p_term)) / -math.log(p_entity)
    policy = RedactionPolicy(
        names=("Jo Doe",), term_threshold=disclosure + margin, min_support=2
    )
    spans_df = find_personal_data(make_docs_df(spark, docs), policy)
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in spans_df.collect()}
    assert spans[1] == [("name", 2, 8)] + [("removed", 10, 19)] * hidden
    assert spans[4] == []


def test_personal_data_spans_query_on_sample_data(spark, data_root):
    texts = dict(read_docs(data_root / "sf0.01"))
    rows = queries.personal_data_spans(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_identifier_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_empty_input(spark):
    assert find_personal_data(make_docs_df(spark, [])).collect() == []
