"""Strict parsing of flat JSON objects, entirely within the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from seatcast.functions.columns import constant_array
from seatcast.functions.text import matches

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
EXPONENT_PATTERN = "[eE][+-]?[0-9]+"


def parse_variant_fields(payload: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of variants, or null unless the payload is exactly one object.

    ``from_json`` ignores trailing content after the first JSON value. To detect it, the payload is
    parsed as the first element of an array whose second element must be a random sentinel.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit("["), payload, F.lit(f',{{"{sentinel}":1}}]'))
    schema = StructType(
        [StructField(name, VariantType()) for name in (*keys, sentinel)]
    )
    parsed = F.from_json(wrapped, ArrayType(schema), STRICT_JSON_OPTIONS)
    return _evaluate_once(
        parsed,
        lambda items: F.when(F.get(items, 1)[sentinel].isNotNull(), F.get(items, 0)),
    )


def extract_string(field: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for numbers and other types."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def extract_numbers(payload: Column, keys: Sequence[str]) -> Column:
    """Extract the numeric value of each key, in order, with null where missing or non-numeric.

    Accepts JSON numbers and plain decimal strings. ``keys`` must be distinct and match exactly.
    Duplicate payload keys use their last value. The plan size is independent of the number of keys.
    """
    requested_keys = F.map_from_arrays(constant_array(keys), constant_array(keys))

    def select_values(text: Column) -> Column:
        # map_zip_with joins the two maps by hashing and puts the first map's keys first.
        joined = F.map_zip_with(
            requested_keys, _parse_raw_fields(text), lambda key, name, raw: raw
        )
        return F.slice(F.map_values(joined), 1, len(keys))

    return _evaluate_once(
        select_values(payload),
        lambda raw: _parse_numbers(raw, select_values(_mask_quoted_exponents(payload))),
    )


def extract_numeric_entries(payload: Column, ignored_keys: Sequence[str]) -> Column:
    """Return a map of all entries with numeric values, excluding ``ignored_keys``."""

    def select_fields(text: Column) -> Column:
        return F.map_filter(
            _parse_raw_fields(text), lambda key, raw: ~key.isin(*ignored_keys)
        )

    def to_numeric_map(fields: Column) -> Column:
        numbers = _parse_numbers(
            F.map_values(fields),
            F.map_values(select_fields(_mask_quoted_exponents(payload))),
        )
        numbers_by_key = F.map_from_arrays(F.map_keys(fields), numbers)
        return F.map_filter(numbers_by_key, lambda key, number: number.isNotNull())

    return _evaluate_once(select_fields(payload), to_numeric_map)


def _parse_raw_fields(payload: Column) -> Column:
    """Parse the payload into a map of strings, keeping the last value of each key."""

    def ensure_unique_keys(fields: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(F.map_keys(fields))) < F.size(fields)
        return F.when(has_duplicates, _deduplicate_keys(fields)).otherwise(fields)

    return _evaluate_once(
        F.from_json(payload, "map<string,string>"), ensure_unique_keys
    )


def _deduplicate_keys(fields: Column) -> Column:
    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("index"), entry.alias("entry")
        )

    def keep_last(sorted_entries: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return ~item["key"].eqNullSafe(F.get(sorted_entries, index + 1)["key"])

        return F.map_from_entries(F.filter(sorted_entries, is_last)["entry"])

    return _evaluate_once(
        F.sort_array(F.transform(F.map_entries(fields), add_index)), keep_last
    )


def _mask_quoted_exponents(payload: Column) -> Column:
    """Blank out strings like ``"1e5"``, which are indistinguishable from numbers once parsed."""
    return F.regexp_replace(
        payload, rf':\s*"{PLAIN_DECIMAL_PATTERN}{EXPONENT_PATTERN}"', ':""'
    )


def _parse_numbers(raw_values: Column, masked_values: Column) -> Column:
    """Parse raw field values as doubles.

    Fast path: nearly all records contain only plain decimals, which one regex match confirms.
    Otherwise ``masked_values``, the same fields with quoted exponents masked, are validated in turn.
    """

    def parse_value(field: Column) -> Column:
        return F.when(
            matches(field, f"{PLAIN_DECIMAL_PATTERN}(?:{EXPONENT_PATTERN})?"),
            field.cast("double"),
        )

    all_plain = matches(
        F.array_join(raw_values, ";"),
        f"{PLAIN_DECIMAL_PATTERN}(?:;{PLAIN_DECIMAL_PATTERN})*+",
    )
    fallback = F.transform(masked_values, parse_value)
    return F.when(all_plain, raw_values.try_cast("array<double>")).otherwise(fallback)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
