"""Tests for property bag parsing. The malformed and malicious inputs are synthetic."""

import ast
import json
import warnings

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from watchstats.functions.properties import (
    is_dict_literal,
    with_property,
    with_property_keys,
)
from watchstats.schema import PROPERTIES_COLUMN, LANGUAGE_COLUMN


def make_bags_df(spark, bags):
    return make_df(spark, [(bag,) for bag in bags], f"{PROPERTIES_COLUMN} string")


def assert_languages(spark, expected: dict, **options):
    """Assert that each bag in `expected` parses to its mapped language. KEY is a placeholder for the language key."""
    expected = {
        bag and bag.replace("KEY", LANGUAGE_COLUMN): language
        for bag, language in expected.items()
    }
    assert (
        dict(
            with_property(
                make_bags_df(spark, expected), LANGUAGE_COLUMN, **options
            ).collect()
        )
        == expected
    )


def test_extracts_language_from_well_formed_bags(spark):
    expected = {
        '{"KEY": "English", "other": "data"}': "English",
        " { 'KEY' : ' hindi ' , 'hd': True, 'size': (1280, 720), } ": " hindi ",
        "{'KEY': 'first', 'KEY': 'last'}": "last",
        "{'KEY': 'outer', 'previous': {'KEY': 'inner'}}": "outer",
        "{0: \"it's {fine}\", 'KEY': 'Ko\\'rai'}": "Ko'rai",
        "{u'KEY': u'Falor\\u00e9'}": "Faloré",
        '{"KEY": "\\ud83c\\udf7f"}': "🍿",
        "{'selected' 'AudioLanguage': 'Tamil'}": "Tamil",
        "{'KEY': None}": None,
        "{'KEY': 7}": "7",
        "{'KEY': False}": "False",
        '{"KEY": ["a","b"]}': "['a', 'b']",
    }
    assert_languages(spark, expected)


def test_missing_key_or_malformed_bag_returns_empty_string(spark):
    bags = [
        None,
        "",
        "{}",
        "123",
        '{"KEY": ""}',
        '{"other": "value"}',
        "{'selectedaudiolanguage': 'English'}",
    ]
    bags += [
        "{'previous': {'KEY': 'English'}}",
        "{'note': \"'KEY': 'English'\"}",
        "[{'KEY': 'English'}]",
    ]
    suffixes = [
        ", invalid}",
        ", 'hd': true}",
        ", 'x': nan}",
        ", 'x': 01}",
        ", [1]: 2}",
        ", 'x': int('1')}",
    ]
    suffixes += ["} x", ",,}", ""]
    assert_languages(
        spark,
        dict.fromkeys(bags + ["{'KEY': 'English'" + suffix for suffix in suffixes], ""),
    )


def test_malicious_bags_do_not_execute_code_or_raise(spark, tmp_path):
    marker_file = tmp_path / "witness"
    expected = {
        f"{{'KEY': open({str(marker_file)!r}, 'w')}}": "",
        "{'KEY': " + "[" * 20_000 + "]" * 20_000 + "}": "",
        "{'KEY': " + "-" * 50_000 + "1}": "",
        "{'KEY': 'a\x00b'}": "",
        "{'KEY': '\\ud83c'}": "\ufffd",
        "{" + "'trace': [{'stall': 1}], " * 50_000 + "'KEY': 'English'}": "English",
    }
    assert_languages(spark, expected)
    assert not marker_file.exists()


def test_invalid_utf8_does_not_raise(spark):
    simple_bag = b"{'selectedAudioLanguage': 'a\xff'}"
    int_key_bag = b"{0: 0, 'selectedAudioLanguage': 'a\xff'}"
    bags = make_df(spark, [(simple_bag,), (int_key_bag,)], "raw binary").select(
        F.col("raw").cast("string").alias(PROPERTIES_COLUMN)
    )
    assert (
        with_property(bags, LANGUAGE_COLUMN).select(LANGUAGE_COLUMN).collect()
        == [("a\ufffd",)] * 2
    )


def test_parses_json_dialect(spark):
    expected = {
        '{"KEY": "English", "hd": true, "subtitle": null}': "English",
        " {'KEY': 'Ko\\'rai'} retry=1": "Ko'rai",
        '{"KEY": "first", "KEY": "last"}': "last",
        "{'KEY': ['a', 7]}": '["a",7]',
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            '{"KEY": null}',
            '[{"KEY": "English"}]',
            '{"a": {"KEY": "English"}}',
        ],
        "",
    )
    suffixes = [', "hd": True}', ', "x": NaN}', ",}", ', "cut": "of', ", x: 1}"]
    expected |= {'{"KEY": "English"' + suffix: "" for suffix in suffixes}
    assert_languages(spark, expected, dialect="json")


def test_rejects_unknown_dialect(spark):
    with pytest.raises(ValueError, match="dialect"):
        with_property(make_bags_df(spark, []), LANGUAGE_COLUMN, dialect="yaml")


TEXT = st.text("ab {}[],:'\"\\é🍿\t", max_size=4)
KEYS = st.sampled_from([LANGUAGE_COLUMN, LANGUAGE_COLUMN, "hd", ""]) | TEXT
VALUES = st.recursive(
    st.sampled_from(["English", "", None, True, 0, -102, 1.25, (1280, 720)]) | TEXT,
    lambda inner: st.lists(inner, max_size=2)
    | st.tuples(inner)
    | st.dictionaries(KEYS, inner, max_size=2),
    max_leaves=4,
)


@st.composite
def damaged_bags(draw) -> list[str]:
    """Generate a bag plus every mutation with one character deleted or replaced by a noise character."""
    serialize = draw(
        st.sampled_from(
            [repr, json.dumps, lambda value: json.dumps(value, ensure_ascii=False)]
        )
    )
    entries = draw(st.lists(st.tuples(KEYS, VALUES), max_size=3))
    bag = (
        "{"
        + ", ".join(f"{serialize(key)}: {serialize(value)}" for key, value in entries)
        + "}"
    )
    noise_char = draw(st.sampled_from(list("{}[](),:'\"\\#0u-. \n")))
    return [
        bag,
        *(
            bag[:n] + replacement + bag[n + 1 :]
            for n in range(len(bag))
            for replacement in ("", noise_char)
        ),
    ]


def reference_parse_bag(bag: str) -> dict | None:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            literal = ast.literal_eval(bag)
        except (SyntaxError, ValueError, TypeError):
            return None
    return literal if isinstance(literal, dict) else None


def normalize_surrogates(text: str) -> str:
    """Combine surrogate pairs and replace lone surrogates, which Python preserves but a UTF-8 column cannot store."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


# Skip shrinking: it would run a Spark job per attempt, and the assertions already report the failing bag.
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_bags(), min_size=40, max_size=40))
def test_fast_path_matches_literal_eval(spark, bag_variants):
    bags = make_bags_df(spark, {bag for variants in bag_variants for bag in variants})
    parsed = with_property_keys(
        with_property(bags, LANGUAGE_COLUMN), "keys"
    ).withColumn("is_dict", is_dict_literal(F.col(PROPERTIES_COLUMN)))
    for bag, language, keys, is_dict in parsed.collect():
        literal = reference_parse_bag(bag)
        value = (literal or {}).get(LANGUAGE_COLUMN, "")
        assert is_dict == (literal is not None), bag
        assert language == (
            None if value is None else normalize_surrogates(str(value))
        ), bag
        string_key_entries = {
            normalize_surrogates(key): value
            for key, value in (literal or {}).items()
            if isinstance(key, str)
        }
        assert sorted(keys or []) == sorted(
            (key, value in (None, "")) for key, value in string_key_entries.items()
        ), bag
