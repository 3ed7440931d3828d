"""Parse each event's property bag: a string that should contain a dict literal but is often malformed.

Most bags are *simple*: unescaped string keys, common value types and shallow nesting. These are parsed with a regex in
the JVM. The rest fall back to a Python UDF, which receives null for rows that the regex has already handled.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions import literals
from watchstats.schema import PROPERTIES_COLUMN

# All quantifiers are possessive, so matching takes linear time and constant stack space for any bag length. Spark's
# per-row overhead grows with pattern length, so less common syntax is left to the Python fallback.
_SIMPLE_STRING_PATTERN = r"""u?+'[^'\\\x00\r\n]*+'|u?+"[^"\\\x00\r\n]*+["]"""
_ESCAPE_PATTERN = r"""\\[\\'"nrt]|\\u\p{XDigit}{4}"""
_ESCAPED_STRING_PATTERN = rf"""u?+'(?:[^'\\\x00\r\n]++|{_ESCAPE_PATTERN})*+'|u?+"(?:[^"\\\x00\r\n]++|{_ESCAPE_PATTERN})*+["]"""
_NUMBER_PATTERN = r"-?+(?!0\d)\d{1,18}+(?:\.\d++)?+"
_PYTHON_KEYWORDS = "True|False|None"
_NON_PYTHON_KEYWORDS = "true|false|null|nan"
_BLANK_LITERALS = ("None", "''", '""', "u''", 'u""')

_KEY_LIST_DDL = "array<struct<key:string,blank:boolean>>"
_CORRUPT_RECORD_COLUMN = "_corrupt_bag"


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    """Build a regex for comma-separated items enclosed in brackets."""
    return rf"\{opening} *+(?:(?>{item}) *+(?:, *+|(?=\{closing})))*+\{closing}"


def _entry_pattern(key: str, value: str) -> str:
    return f"(?>{key}) *+: *+(?>{value})"


def _value_pattern(keywords: str) -> str:
    """Build a regex for a scalar, a dict of scalars, a list of either, or a tuple of numbers."""
    scalar = f"{_SIMPLE_STRING_PATTERN}|{_NUMBER_PATTERN}|{keywords}"
    item = f"{scalar}|{_delimited_list_pattern('{', _entry_pattern(_SIMPLE_STRING_PATTERN, scalar), '}')}"
    return "|".join(
        [
            item,
            _ESCAPED_STRING_PATTERN,
            _delimited_list_pattern("[", item, "]"),
            _delimited_list_pattern("(", _NUMBER_PATTERN, ")"),
        ]
    )


def _bag_pattern(entry: str) -> str:
    return r"\A *+" + _delimited_list_pattern("{", entry, "}") + r" *+\z"


_SIMPLE_VALUE_PATTERN = _value_pattern(_PYTHON_KEYWORDS)
_SIMPLE_ENTRY_PATTERN = _entry_pattern(_SIMPLE_STRING_PATTERN, _SIMPLE_VALUE_PATTERN)
_SIMPLE_BAG_PATTERN = _bag_pattern(_SIMPLE_ENTRY_PATTERN)
_LENIENT_BAG_PATTERN = _bag_pattern(
    _entry_pattern(
        _SIMPLE_STRING_PATTERN,
        _value_pattern(f"{_PYTHON_KEYWORDS}|{_NON_PYTHON_KEYWORDS}"),
    )
)


def with_property(
    events: DataFrame,
    key: str,
    *,
    dialect: str = "python",
    source: str = PROPERTIES_COLUMN,
) -> DataFrame:
    """Extract the top-level `key` from each bag into a string column of the same name.

    Duplicate keys resolve to the last value. The result is "" if the key is missing, or if the bag is null, malformed
    anywhere or not a dict. The `python` dialect parses bags as Python literals and maps `None` to null. The `json`
    dialect parses them as JSON objects with single or double quotes and maps `null` to "".
    """
    if dialect == "python":
        return _with_literal_property(events, F.col(source), key)
    if dialect == "json":
        return _with_json_property(events, F.col(source), key)
    raise ValueError(f"Unknown dialect {dialect!r}: expected 'python' or 'json'.")


def _with_literal_property(events: DataFrame, bag: Column, key: str) -> DataFrame:
    # For a simple bag, `token` is the key's last value if it is a string or None, otherwise that value's first character.
    capture_pattern = _entry_pattern(
        rf"""u?+(?:'\Q{key}\E'|"\Q{key}\E")""", f"({_ESCAPED_STRING_PATTERN}|None|.)"
    )
    token = F.col("_token")
    is_resolved = F.col("_settled")
    is_simple_string = (
        token.startswith("'") | token.startswith('"')
    ) & ~token.contains("\\")
    has_no_value = (token == "") & (
        ~bag.contains("}") | bag.rlike(_LENIENT_BAG_PATTERN)
    )
    # If only a string needs decoding, send the UDF just that entry. Such strings repeat often, so they deduplicate well.
    udf_input = F.when(
        F.octet_length(token) > 1, F.concat(F.lit(f"{{{key!r}: "), token, F.lit("}"))
    ).otherwise(bag)
    udf_value = _apply_arrow_udf(
        lambda bags: literals.extract_property_values(bags, key),
        "string",
        F.when(~is_resolved, udf_input),
    )
    value = (
        F.when(~is_resolved, udf_value)
        .when(is_simple_string, _strip_quotes(token))
        .when(token == "None", None)
        .otherwise("")
    )
    return (
        events.withColumn(
            "_token",
            F.regexp_extract(
                bag, _bag_pattern(f"(?={capture_pattern}|){_SIMPLE_ENTRY_PATTERN}"), 1
            ),
        )
        .withColumn(
            "_settled",
            bag.isNull() | is_simple_string | (token == "None") | has_no_value,
        )
        .withColumn(key, value)
        .drop("_token", "_settled")
    )


def _with_json_property(events: DataFrame, bag: Column, key: str) -> DataFrame:
    # Without the corrupt-record field, a bag that is malformed after the key would still yield its value.
    options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "allowNonNumericNumbers": "false",
    }
    parsed = F.col("_parsed")
    return (
        events.withColumn(
            "_parsed",
            F.from_json(
                bag, f"`{key}` string, {_CORRUPT_RECORD_COLUMN} string", options
            ),
        )
        .withColumn(
            key,
            F.coalesce(
                F.when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed[key]), F.lit("")
            ),
        )
        .drop("_parsed")
    )


def is_dict_literal(bag: Column) -> Column:
    """Check whether a bag is a well-formed Python dict literal. Null bags yield null."""
    udf_input = F.when(~bag.rlike(_SIMPLE_BAG_PATTERN), bag)
    return F.when(
        bag.isNotNull(),
        F.coalesce(
            _apply_arrow_udf(literals.are_dicts, "boolean", udf_input), F.lit(True)
        ),
    )


def with_property_keys(
    events: DataFrame, output_column: str, *, source: str = PROPERTIES_COLUMN
) -> DataFrame:
    """Add each bag's distinct top-level string keys as an array of `(key, blank)`. Malformed bags yield null.

    `blank` is true if the key's last value is `None` or "".
    """
    bag = F.col(source)
    is_simple = F.col("_plain")
    keys = F.col("_keys")
    values = F.col("_values")
    entry_pattern = F.lit(
        _entry_pattern(f"u?+({_SIMPLE_STRING_PATTERN})", f"({_SIMPLE_VALUE_PATTERN})")
    )
    unquoted_keys = F.transform(
        F.regexp_extract_all(bag, entry_pattern, 1), _strip_quotes
    )

    def build_key_struct(key: Column) -> Column:
        last_value = F.get(values, (F.array_position(keys, key) - 1).cast("int"))
        return F.struct(
            key.alias("key"), last_value.isin(*_BLANK_LITERALS).alias("blank")
        )

    udf_keys = _apply_arrow_udf(
        literals.keys_of, _KEY_LIST_DDL, F.when(~is_simple, bag)
    )
    return (
        events.withColumn("_plain", bag.rlike(_SIMPLE_BAG_PATTERN))
        .withColumn("_keys", F.when(is_simple, F.reverse(unquoted_keys)))
        .withColumn(
            "_values",
            F.when(is_simple, F.reverse(F.regexp_extract_all(bag, entry_pattern, 2))),
        )
        .withColumn(
            output_column,
            F.when(
                is_simple, F.transform(F.array_distinct(keys), build_key_struct)
            ).otherwise(udf_keys),
        )
        .drop("_plain", "_keys", "_values")
    )


def _strip_quotes(string: Column) -> Column:
    return string.substr(F.lit(2), F.length(string) - 2)


def _apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, bag: Column
) -> Column:
    return F.arrow_udf(func, result_type)(F.make_valid_utf8(bag))
