"""Expressions that cast spreadsheet cells to their target column types.

These functions return SQL strings rather than Column objects. A sheet needs dozens of such
expressions, and Spark parses SQL much faster than they can be built through the Column API.
"""

from __future__ import annotations

from collections.abc import Mapping

from tillhouse.schema import DATE, ID, INT, MONEY, TEXT

# Accepted cell formats, ignoring leading and trailing spaces.
INTEGER_PATTERN = r"-?[0-9]+(\.0)?"
MONEY_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_SERIAL_PATTERN = r"[0-9]{5}"
# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

_NUMBER_PATTERNS = {ID: INTEGER_PATTERN, INT: INTEGER_PATTERN, MONEY: MONEY_PATTERN}


def cast_cell_sql(
    cell: str, data_type: str, max_length: int | str | None = None
) -> str:
    """Return SQL that casts ``cell`` to ``data_type``, or null if it is invalid or doesn't fit.

    Text is left unchanged. Money is rounded to cents, with halves away from zero.
    """
    if data_type == TEXT:
        return (
            f"if(length({cell}) > {max_length}, NULL, {cell})" if max_length else cell
        )
    if data_type == DATE:
        return (
            f"CASE WHEN {_matches_pattern_sql(cell, ISO_DATE_PATTERN)} THEN try_cast({cell} AS date)"
            f" WHEN {_matches_pattern_sql(cell, DATE_SERIAL_PATTERN)}"
            f" THEN date_add(DATE '{SERIAL_EPOCH}', try_cast({cell} AS int)) END"
        )
    number_sql = cell if data_type == MONEY else f"substring_index({cell}, '.', 1)"
    return f"if({_matches_pattern_sql(cell, _NUMBER_PATTERNS[data_type])}, try_cast({number_sql} AS {data_type}), NULL)"


def cast_error_sql(cell: str, data_type: str) -> str:
    """Return SQL for the error code of a failed cast: 'too_long', 'overflow' or 'unparsable'."""
    if data_type in _NUMBER_PATTERNS:
        return f"if({_matches_pattern_sql(cell, _NUMBER_PATTERNS[data_type])}, 'overflow', 'unparsable')"
    return "'too_long'" if data_type == TEXT else "'unparsable'"


def case_when_sql(expr: str, results_by_value: Mapping[str, str]) -> str:
    """Return a SQL CASE that looks up ``expr`` in ``results_by_value``; null if no key matches."""
    branches = " ".join(
        f"WHEN '{value}' THEN {result}" for value, result in results_by_value.items()
    )
    return f"CASE {expr} {branches} END"


def _matches_pattern_sql(cell: str, pattern: str) -> str:
    return rf"{cell} RLIKE r'\A *{pattern} *\z'"
