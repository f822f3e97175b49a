"""String cleaning, and safe encodings for delimited fields and partition directory names."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfshift.codes import OTHER, OTHER_VARIANT

NULL_FIELD = "\\N"

# Escape sequences for TSV fields. The backslash itself is escaped in octal, so every backslash in a
# field starts an escape sequence. The BOM is escaped because line readers strip a leading one.
_FIELD_ESCAPES = (
    ("\\", "\\134"),
    ("\t", "\\t"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\ufeff", "\\ufeff"),
)

_SAFE_FOLDER_PATTERN = "[0-9a-z][0-9a-z_-]{0,200}"
_MAX_FOLDER_BYTES = 100
DIGEST_MARKER = "~~"


def replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def repair_nul(text: Column) -> Column:
    """Work around a bug in the order feed, which sends NUL in place of the letter 's'."""
    return replace(text, "\0", "s")


def clean_attribute_value(value: Column) -> Column:
    """Extract 'value' from 'group#$value/more' and normalize the spelling of "other"."""
    return F.substring_index(
        F.substring_index(replace(value, OTHER_VARIANT, OTHER), "#$", -1), "/", 1
    )


def plain_number(text: Column) -> Column:
    """Parse a plain ASCII decimal as a double. Return null otherwise, including for signs, exponents or units."""
    return F.regexp_extract(F.trim(text), r"\A[0-9]+(?:\.[0-9]+)?\z", 0).try_cast(
        "double"
    )


def sanitize_field(text: Column) -> Column:
    """Prepare an unquoted TSV field by replacing separators with spaces and null with an empty string."""
    for separator in "\t\n\r":
        text = replace(text, separator, " ")
    return F.coalesce(text, F.lit(""))


def escape_field(text: Column) -> Column:
    """Escape a TSV field so that any string or null round-trips through ``unescape_field``."""
    for character, escape in _FIELD_ESCAPES:
        text = replace(text, character, escape)
    return F.coalesce(text, F.lit(NULL_FIELD))


def unescape_field(field: Column) -> Column:
    text = F.nullif(field, F.lit(NULL_FIELD))
    for character, escape in reversed(_FIELD_ESCAPES):
        text = replace(text, escape, character)
    return text


def folder_key(text: Column) -> Column:
    """Encode a string as a unique partition value that is valid on any file system.

    Safe codes are left unchanged. Other strings, including the empty string that Spark would convert to
    null, become '~' plus their hex bytes. Strings too long for a file name become '~~' plus their SHA-256.
    """
    data = F.encode(text, "utf-8")
    return (
        F.when(text.rlike(rf"\A{_SAFE_FOLDER_PATTERN}\z"), text)
        .when(
            F.octet_length(text) <= _MAX_FOLDER_BYTES, F.concat(F.lit("~"), F.hex(data))
        )
        .otherwise(F.concat(F.lit(DIGEST_MARKER), F.sha2(data, 256)))
    )


def folder_name(text: str) -> str:
    """Apply the ``folder_key`` encoding to a Python string."""
    if re.fullmatch(_SAFE_FOLDER_PATTERN, text):
        return text
    data = text.encode()
    return (
        f"~{data.hex().upper()}"
        if len(data) <= _MAX_FOLDER_BYTES
        else DIGEST_MARKER + sha256(data).hexdigest()
    )


def folder_text(key: Column, digested: Column | None = None) -> Column:
    """Decode a ``folder_key``. Hashed keys are irreversible, so ``digested`` must supply their original text."""
    lookup_error = F.raise_error(
        F.concat(F.lit("no text is on record for the partition "), key)
    )
    return (
        F.when(~key.startswith("~"), key)
        .when(
            ~key.startswith(DIGEST_MARKER),
            F.decode(F.unhex(F.substr(key, F.lit(2))), "utf-8"),
        )
        .otherwise(
            lookup_error if digested is None else F.coalesce(digested, lookup_error)
        )
    )
