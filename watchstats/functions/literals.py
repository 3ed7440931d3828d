"""Arrow UDF helpers for the few property bags that need Python's literal parser. Bags are parsed, never executed."""

import ast
import sys
import warnings
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY_LIST_TYPE = pa.list_(pa.struct([("key", pa.string()), ("blank", pa.bool_())]))


def extract_property_values(bags: pa.Array, key: str) -> pa.Array:
    """Extract `key` from each bag as a string: null for `None`, and "" for a missing key or a malformed bag."""

    def extract_value(properties: dict) -> str | None:
        value = properties.get(key, "")
        return None if value is None else _fix_surrogates(str(value))

    return _map_distinct_bags(bags, extract_value, pa.string(), broken="")


def keys_of(bags: pa.Array) -> pa.Array:
    """List each bag's string keys, flagging those whose value is `None` or "". Malformed bags yield null."""

    def extract_keys(properties: dict) -> list[tuple[str, bool]]:
        string_keyed = {
            _fix_surrogates(key): value
            for key, value in properties.items()
            if isinstance(key, str)
        }
        return [(key, value in (None, "")) for key, value in string_keyed.items()]

    return _map_distinct_bags(bags, extract_keys, _KEY_LIST_TYPE, broken=None)


def are_dicts(bags: pa.Array) -> pa.Array:
    """Check whether each bag is a well-formed dict literal."""
    return _map_distinct_bags(bags, lambda _: True, pa.bool_(), broken=False)


def _map_distinct_bags(
    bags: pa.Array,
    func: Callable[[dict], object],
    result_type: pa.DataType,
    broken: object,
) -> pa.Array:
    """Apply `func` once per distinct bag in the batch. Malformed bags yield `broken`, and nulls are preserved."""

    def parse_and_apply(bag: str) -> object:
        try:
            literal = ast.literal_eval(bag)
            return func(literal) if isinstance(literal, dict) else broken
        except (
            SyntaxError,
            ValueError,
            TypeError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            return broken

    encoded = bags.dictionary_encode()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        results = [parse_and_apply(bag) for bag in encoded.dictionary.to_pylist()]
    return pa.array(results, result_type).take(encoded.indices)


def _fix_surrogates(text: str) -> str:
    """Combine escaped surrogate pairs and replace lone surrogates, which UTF-8 cannot encode."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
