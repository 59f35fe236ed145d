"""Translate user-supplied Python regexes and shell globs to Java regex syntax."""

from __future__ import annotations

import fnmatch
import re

_TOKEN = re.compile(
    r"""
      \\.                                   # an escape
    | \[ \^? \]? (?:\\.|[^\]\\])* \]        # a character class
    | \(\?P<\w+> | \(\?P=\w+\)              # a named group, or a use of one
    | \(\?\#[^)]*\)                         # a comment
    | \{ (?:\d+|\d*,\d*) \} | [{}]          # a repeat count, or a plain brace
    """,
    re.VERBOSE | re.DOTALL,
)
_JAVA_TOKEN_MAP = {r"\Z": r"\z", r"\v": r"\x0B", "{": r"\{", "}": r"\}"}
_TEMPLATE_TOKEN = re.compile(
    r"\\g<(\w+)>|\\([1-9][0-9]?)|\\0[0-7]{0,2}|\\.|.", re.DOTALL
)


def to_java_pattern(pattern: str) -> str:
    """Translate a Python regex to Java syntax for Spark. Raises ``re.error`` if it is invalid.

    As in Python, only a line feed ends a line, and ``\\d``, ``\\w`` and ``\\s`` are Unicode-aware.
    """
    group_indices = re.compile(pattern).groupindex

    def translate_token(match: re.Match) -> str:
        token = match.group()
        if token.startswith("["):
            return _to_java_char_class(token)
        if token.startswith("(?P<"):
            return "("
        if token.startswith("(?P="):
            return rf"(?:\{group_indices[token[4:-1]]})"
        if token.startswith("(?#"):
            return ""
        if token.startswith("{,"):
            return "{0" + token[1:]
        return _JAVA_TOKEN_MAP.get(token, token)

    return "(?dU)" + _TOKEN.sub(translate_token, pattern)


def _to_java_char_class(character_class: str) -> str:
    # In a Java character class, brackets nest and && intersects; Python treats both as literals.
    members = re.findall(r"\\.|.", character_class[1:-1], flags=re.DOTALL)
    return "[" + "".join("\\" + m if m in ("[", "]", "&") else m for m in members) + "]"


def to_java_replacement(pattern: str, template: str) -> str:
    """Translate a Python replacement template to Java syntax.

    ``\\1`` and ``\\g<name>`` are backreferences and ``$`` is a literal. Raises ``re.error`` if the
    template references a group that the pattern does not define.
    """
    compiled = re.compile(pattern)
    try:
        compiled.sub(template, "")
    except IndexError as error:
        raise re.error(str(error)) from error

    def translate_token(match: re.Match) -> str:
        group = match.group(1) or match.group(2)
        if group:
            return f"${compiled.groupindex.get(group, group)}"
        # Digits are escaped too, or Java would read them as part of a preceding group number.
        return re.sub(r"[\\$0-9]", r"\\\g<0>", re.sub("", match.group(), ""))

    return _TEMPLATE_TOKEN.sub(translate_token, template)


def glob_to_regex(glob: str) -> str:
    """Convert a case-sensitive shell glob to a Java regex that matches the entire name."""
    return to_java_pattern(r"\A" + fnmatch.translate(glob))
