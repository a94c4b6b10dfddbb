"""UUID text: recognise the accepted spellings and rewrite them canonically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NIL_UUID = "00000000-0000-0000-0000-000000000000"

_H = "[0-9a-fA-F]"
_HYPHENATED = f"{_H}{{8}}-{_H}{{4}}-{_H}{{4}}-{_H}{{4}}-{_H}{{12}}"
# Accepted spellings: hyphenated or 32 bare hex digits, alone, in braces or after urn:uuid:, in any case.
_DIGITS = f"(?:{_H}{{32}}|{_HYPHENATED})"
_URN = "[uU][rR][nN]:[uU][uU][iI][dD]:"
UUID_PATTERN = rf"^(?:{_DIGITS}|\{{{_DIGITS}\}}|{_URN}{_DIGITS})\z"


def is_uuid(text: Column) -> Column:
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(text: Column) -> Column:
    """Canonical lower-case hyphenated form, or NULL when ``text`` is no UUID."""
    hex32 = F.lower(F.regexp_replace(F.regexp_replace(text, f"^{_URN}", ""), "[{}-]", ""))
    canonical = F.regexp_replace(hex32, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(is_uuid(text), canonical)


def uuid_or_nil(text: Column) -> Column:
    """Lenient form used by the consumer: anything that is not a UUID becomes nil."""
    return F.coalesce(canonical_uuid(text), F.lit(NIL_UUID))
