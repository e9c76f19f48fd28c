"""Strict parsing of JSON documents and ISO dates."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Use a random key so that input cannot spoof the sentinel or reopen the JSON wrapper.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse exactly one JSON object matching ``fields_ddl`` into a struct; otherwise return null.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    input. Wrapping the input in an array with a trailing sentinel detects both cases: the sentinel
    is the second element only if nothing follows the object.
    """
    wrapper = F.from_json(
        F.concat(
            F.lit(f'{{"{_END_SENTINEL}": ['),
            text,
            F.lit(f', {{"{_END_SENTINEL}": true}}]}}'),
        ),
        f"{_END_SENTINEL} array<struct<{fields_ddl}, {_END_SENTINEL} boolean>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed[_END_SENTINEL]
        is_valid = parsed["broken"].isNull() & F.get(items, 1)[_END_SENTINEL]
        return F.when(is_valid, items[0].dropFields(_END_SENTINEL))

    # Bind the wrapper to a lambda argument so it is evaluated once despite multiple references.
    return F.transform(F.array(wrapper), unwrap_if_valid)[0]


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one JSON object, regardless of its fields."""
    return parse_json_object(text, f"no_{_END_SENTINEL} boolean").isNotNull()


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
