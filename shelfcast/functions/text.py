"""String expressions for keys, series ids and raw input lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    conv,
    lit,
    lower,
    md5,
    regexp_replace,
    split,
    substring,
)


def state_of_store(store_id: Column | str) -> Column:
    """Extract the state from a store id by stripping its numeric suffix, e.g. ``KE_13`` becomes ``KE``."""
    return regexp_replace(store_id, r"_[0-9]+\z", "")


def id_tokens(series_id: Column | str) -> Column:
    """Split a series id on underscores, dropping empty tokens."""
    return array_remove(split(series_id, "_"), "")


def token_digest(token: Column | str) -> Column:
    """Return a deterministic, case-insensitive 32-bit hash of a token."""
    return conv(substring(md5(lower(token)), 1, 8), 16, 10).cast("bigint")


def token_code(digest: Column, n_codes: int) -> Column:
    """Map a token digest to a code from 1 to ``n_codes - 1``. A null digest maps to the padding code 0."""
    return coalesce(digest % (n_codes - 1) + 1, lit(0))


def split_csv_line(line: Column | str) -> Column:
    """Split an unquoted CSV line into fields, trimming surrounding spaces and carriage returns.

    The regex matches a run of whitespace only from its first character, so runtime is linear in the line length.
    """
    return split(btrim(line, lit(" \r")), r"(?:(?<![ \r])[ \r]++)?,[ \r]*+")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")
