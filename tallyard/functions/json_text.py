"""Helpers for JSON that standard parsers mishandle: very deep nesting and very long numbers."""

import json
import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = re.compile(rf'{_STRING_PATTERN}|[^"\[\]{{}}]+|.', re.DOTALL)
# Spark decimals have a maximum precision of 38 digits.
_LONG_NUMBER_PATTERN = "[0-9]{39}"


def _parse_flattened(tokens: list[str], children: list) -> object:
    """Parse one nesting level, replacing ``NaN`` placeholders with the parsed ``children``."""
    children.reverse()
    try:
        return json.loads("".join(tokens), parse_constant=lambda _: children.pop())
    except IndexError:
        raise ValueError("JSON has no NaN or Infinity") from None


def load_nested(text: str) -> object:
    """Parse JSON of any depth without recursion, innermost arrays and objects first."""
    stack = [([], [])]
    for token in _TOKEN_PATTERN.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            value = _parse_flattened(*stack.pop())
            tokens, children = stack[-1]
            tokens.append(" NaN ")
            children.append(value)
    if len(stack) > 1:
        raise ValueError("The JSON text ends inside a list or an object")
    return _parse_flattened(*stack[0])


def find_array_end(text: str, key: str) -> int | None:
    """Return the index of the closing bracket of the array under ``key`` in a valid JSON object.

    If the key is duplicated, the last occurrence is used, as it is when the text is parsed.
    """
    depth, last_string, end = 0, None, None
    for token in _TOKEN_PATTERN.finditer(text):
        depth += (token[0] in ("[", "{")) - (token[0] in ("]", "}"))
        if depth == 1 and token[0].startswith('"'):
            last_string = json.loads(token[0])
        elif depth == 1 and token[0] == "]" and last_string == key:
            end = token.start()
    return end


def quote_long_numbers(text: Column) -> Column:
    """Quote integers that would overflow a Spark decimal, preserving their digits as strings."""
    skip_pattern = rf'{_STRING_PATTERN}|[^"0-9-]++|(?!-?{_LONG_NUMBER_PATTERN}[0-9]*+[^.eE])[-+.eE0-9]++'
    quoted = regexp_replace(text, rf"\G((?:{skip_pattern})*+)(-?[0-9]++)", '$1"$2"')
    return when(text.rlike(_LONG_NUMBER_PATTERN), quoted).otherwise(text)
