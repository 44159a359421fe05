"""String concatenation, quoting and generation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_null_as_empty(*parts: Column | str) -> Column:
    """Concatenate values as strings, treating null as empty. `str` arguments are literals."""
    return F.concat_ws("", *(F.lit(part).cast("string") for part in parts))


def concat_or_null(*parts: Column | str) -> Column:
    """Concatenate values as strings, propagating nulls. `str` arguments are literals."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of `old`."""
    return F.replace(text, F.lit(old), F.lit(new))


def bracket_quote(name: Column) -> Column:
    """Quote an identifier in square brackets, escaping closing brackets by doubling them."""
    return concat_or_null("[", replace_text(name, "]", "]]"), "]")


def equals_ignoring_case(text: Column, expected: str) -> Column:
    """Return whether the entire string matches `expected`, ignoring case."""
    return text.rlike(rf"(?iu)\A{re.escape(expected)}\z")


def alphabet_sequence(start: Column, length: Column) -> Column:
    """Return `length` consecutive lowercase letters from `start` (1-based), wrapping after z."""
    repeats = ((start + length) / len(ascii_lowercase)).cast("int") + 1
    letters = F.repeat(F.lit(ascii_lowercase), repeats)
    return F.substring(letters, start.cast("int"), length.cast("int"))


def cycle_labels(row_number: Column, labels: Sequence[str]) -> Column:
    """Assign labels round-robin by 1-based row number."""
    return F.get(
        F.lit(list(labels)), F.pmod(row_number - 1, F.lit(len(labels))).cast("int")
    )


def map_labels(
    text: Column, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map strings to labels, returning `default` for null and unmapped values."""
    branches = (F.when(text == key, label) for key, label in labels.items())
    return F.coalesce(*branches, F.lit(default).cast("string"))
