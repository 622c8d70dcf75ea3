"""SQL expressions that convert an input value to its storage type, or to null if it is invalid.

Casts alone are too lenient: they accept zone offsets, bare dates, signs and padding. Strings must
therefore fully match the expected pattern before being cast. Trailing spaces are always ignored.
"""

from __future__ import annotations

from pitwall.schema import Field

_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,7})?"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]" + _TIME_PATTERN
_SETTING_PATTERN = r"0*[0-9]{1,3}"


def from_value_sql(field: Field, source: str) -> str:
    """Return SQL that enforces the field's width or bounds on a value of a compatible type."""
    if field.width:
        return f"if(length(rtrim({source})) <= {field.width}, rtrim({source}), NULL)"
    if field.bounds:
        low, high = field.bounds
        return f"if({source} BETWEEN {low} AND {high}, try_cast({source} AS {field.type}), NULL)"
    return source


def from_text_sql(field: Field, source: str) -> str:
    """Return SQL that parses a lap feed value. All feed values except ids arrive as strings."""
    if field.parent or field.type == "string":
        return from_value_sql(field, source)
    text = f"rtrim({source})"
    if field.type == "timestamp_ntz":
        return _if_matches_sql(
            text, _TIMESTAMP_PATTERN, f"try_cast({text} AS TIMESTAMP_NTZ)"
        )
    if field.type == "smallint":
        return _if_matches_sql(
            text, _SETTING_PATTERN, from_value_sql(field, f"try_cast({text} AS INT)")
        )
    if field.type == "boolean":
        return _if_matches_sql(
            text, "(?i:0|1|true|false)", f"try_cast({text} AS BOOLEAN)"
        )
    return _if_matches_sql(text, _TIME_PATTERN, _duration_millis(text))


def _if_matches_sql(text: str, pattern: str, value: str) -> str:
    return rf"if({text} RLIKE r'\A{pattern}\z', {value}, NULL)"


def _duration_millis(text: str) -> str:
    """Return SQL that converts `HH:mm:ss[.fraction]` to milliseconds, truncating extra digits."""
    parts = {
        3_600_000: f"substr({text}, 1, 2)",
        60_000: f"substr({text}, 4, 2)",
        1000: f"substr({text}, 7, 2)",
        1: f"rpad(substr({text}, 10, 3), 3, '0')",
    }
    return " + ".join(
        f"{unit_ms} * try_cast({digits} AS BIGINT)" for unit_ms, digits in parts.items()
    )
