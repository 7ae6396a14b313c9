"""Strict JSON parsing.

By default, `from_json` ignores trailing content, treats missing keys and nulls alike, and coerces
any value in a string field to a string. The ingest rules depend on these distinctions, which
Spark's variant type preserves.

Variants are used only for type checks. Spark decodes their strings with the JVM's default
charset, so accented characters would be lost on a machine without a UTF-8 locale.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.times import parse_iso

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# The deepest nesting Spark can copy. Fields outside the schema are skipped at any depth.
MAX_DEPTH = 1000
TOO_DEEP = "too_deep"

# Randomly generated after the input was written, so the input can't contain it.
_SENTINEL = uuid.uuid4().hex

# Patterns matching the Spark variant type names that each column type accepts.
_VARIANT_TYPE_PATTERNS = {
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "bigint": "^BIGINT",
    "string": "^STRING",
}

_AMBIGUOUS_STRING_PATTERN = r"(?m)^([\[{]|true$|false$|[-+.\deE]+$)"


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


@dataclass(frozen=True, eq=False)
class ParsedJson:
    """Wrapper for the result of `parse`: a JSON string parsed against a schema."""

    column: Column

    def document(self) -> Column:
        """Return the parsed fields as a struct."""
        return F.get(self.column["entries"], 1)

    def fits(self) -> Column:
        """Check that the input is a single JSON object whose fields are null or match the schema."""
        entries = self.column["entries"]
        has_sentinel = [
            F.get(entries, index)["_seal"].eqNullSafe(_SENTINEL) for index in (0, 2)
        ]
        is_single_value = (
            F.array_size(entries).eqNullSafe(3) & has_sentinel[0] & has_sentinel[1]
        )
        return (
            self.column["misfit"].isNull()
            & is_single_value
            & self.document().isNotNull()
        )


def parse(text: Column, schema: str) -> Column:
    """Parse a JSON string for use with `ParsedJson`. Invalid UTF-8 always fails validation.

    The input is wrapped in an array between two sentinel objects. Anything beyond a single JSON
    value either changes the array length or displaces a sentinel.
    """
    sentinel = f'{{"_seal":"{_SENTINEL}"}}'
    wrapped_json = F.concat(
        F.lit(f'{{"entries":[{sentinel},'), text, F.lit(f",{sentinel}]}}")
    )
    fields = ", ".join(filter(None, [schema, "_seal string"]))
    wrapper_schema = f"entries array<struct<{fields}>>, misfit string"
    return F.from_json(
        F.try_validate_utf8(wrapped_json), wrapper_schema, _STRICT_OPTIONS
    )


def is_object(text: Column, copying: Iterable[str] = ()) -> Column:
    """Check that `text` is exactly one JSON object whose `copying` fields are readable as strings."""
    schema = ", ".join(f"{key} string" for key in copying)
    return once(parse(text, schema), lambda parsed: ParsedJson(parsed).fits())


def are_unambiguous_strings(columns: Iterable[Column]) -> Column:
    """Check that none of the parsed strings could have been coerced from another JSON type."""
    return ~F.concat_ws("\n", *columns).rlike(_AMBIGUOUS_STRING_PATTERN)


def drop_top_level_keys(text: Column, keys: Iterable[str]) -> Column:
    """Remove the given top-level keys from a serialised JSON object."""

    def quote(value: Column) -> Column:
        return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]\z", "")

    def serialise(entry: Column, variant: Column) -> Column:
        key = entry["key"]
        value = F.coalesce(entry["value"], F.lit("null"))
        value = F.when(
            F.schema_of_variant(variant) == "STRING", quote(value)
        ).otherwise(value)
        return F.when(~key.isin(*keys), F.concat(quote(key), F.lit(":"), value))

    entries = F.map_entries(F.from_json(text, "map<string, string>"))
    variants = F.map_values(F.from_json(text, "map<string, variant>"))
    return F.concat(
        F.lit("{"),
        F.concat_ws(",", F.zip_with(entries, variants, serialise)),
        F.lit("}"),
    )


@dataclass(frozen=True, eq=False)
class JsonValue:
    """A lazy reference to a JSON path in a variant. Nothing is copied until it is inspected."""

    variant: Column
    path: str = "$"

    def __getitem__(self, step: str | int) -> Self:
        """Select an array element by index, or a field by key or path, such as `weather[0].id`."""
        suffix = f"[{step}]" if isinstance(step, int) else f".{step}"
        return type(self)(self.variant, self.path + suffix)

    def suits(self, column_type: str) -> Column:
        """Check whether the value's JSON type is compatible with `column_type`."""
        if column_type == "timestamp":
            return self.suits("string") & parse_iso(self._cast("string")).isNotNull()
        return F.schema_of_variant(self._value()).rlike(
            _VARIANT_TYPE_PATTERNS[column_type]
        )

    def number(self) -> Column:
        """Return the value as a double if it is a JSON number, otherwise null."""
        return F.when(self.suits("double"), self._cast("double"))

    def is_present(self) -> Column:
        """Check whether the key exists, even if its value is null."""
        return self._value().isNotNull()

    def is_filled(self) -> Column:
        """Check whether the key exists and has a non-null value."""
        return self._cast("string").isNotNull()

    def is_object(self) -> Column:
        """Check whether the value is a JSON object."""
        return self._cast("struct<>").isNotNull()

    def entries(self) -> Column:
        """Return the array elements, or null if the value is not an array."""
        return self._cast("array<variant>")

    def _value(self) -> Column:
        return self.variant if self.path == "$" else self._cast("variant")

    def _cast(self, column_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, column_type)
