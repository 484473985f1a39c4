"""Character classes, keyword lists and text helpers as native Spark columns.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.  Java's ``\\w`` and ``\\s`` are ASCII-only, so the
Unicode-aware classes below spell out what a word or white-space character is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character: any Unicode letter, any Unicode number character, or '_'.
WORD_CHARS = r"\p{L}\p{N}_"
# A white-space character: Unicode space separators, tab, line feed, vertical
# tab, form feed, carriage return, U+001C-U+001F and U+0085.
SPACE_CHARS = r"\p{Zs}\t\n\x0B\f\r\x1C-\x1F\x85"

# Words whose presence in a lower-cased path marks it as suspicious.
SUSPICIOUS_PATH_WORDS = ("eval", "exec", "system", "shell", "cmd", "bash", "php", "sql")
# SQL words counted in the lower-cased path and, separately, the query.
SQL_WORDS = ("union", "select", "drop", "insert", "update", "delete", "or", "--")
# Attack tools recognised in a lower-cased User-Agent value.
ATTACK_TOOLS = ("curl", "wget", "python", "sqlmap", "nikto", "nmap")
# The serving feature extractor only knows the first four tools.
SERVING_ATTACK_TOOLS = ("curl", "wget", "python", "sqlmap")
# Markers of server-side code in a lower-cased request body.
BODY_CODE_MARKERS = ("<?php", "shell_exec", "base64")

# Signature word lists that name the attack type of an attack-labelled
# request, searched in lower-cased path + query + body.
SQL_INJECTION_WORDS = ("union", "select", "--", "/*", "drop", "insert", "update", "delete",
                       "xp_", "sp_", "cast(", "convert(", "substring(")
SCRIPT_INJECTION_WORDS = ("<script", "javascript:", "onerror=", "onclick=", "onload=", "eval(",
                          "src=", "<iframe", "<img", "svg", "alert(")
PATH_TRAVERSAL_WORDS = ("../", "..\\", "%2e%2e", "..%2f", "..%5c", "....", "/etc/", "/proc/")
COMMAND_INJECTION_WORDS = ("shell_exec", "system(", "exec(", "|cat", "; ls", "; rm", "backtick", "`")

# Endpoint signatures of the access-log dataset: case-insensitive substrings.
ENDPOINT_SQL_WORDS = ("select", "union", "drop", "insert", "or 1=1")
ENDPOINT_SCRIPT_WORDS = ("<script>", "%3cscript")
ENDPOINT_TRAVERSAL_WORDS = ("../",)

# HTTP methods in the order that gives their encoded value (0-based).
HTTP_METHODS = ("GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS")


def count_matches(col: Column, char_class: str) -> Column:
    """Number of characters of ``col`` that fall in a regex character class."""
    return F.regexp_count(col, F.lit(char_class)).cast("int")


def count_char(col: Column, ch: str) -> Column:
    """Occurrences of one literal character, without a regex."""
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("int")


def contains_flag(col: Column, needle: str) -> Column:
    return F.when(col.contains(needle), 1).otherwise(0)


def words_present(col: Column, words: Iterable[str]) -> Column:
    """How many of the words occur in ``col`` (each counted once)."""
    total = None
    for word in words:
        flag = contains_flag(col, word)
        total = flag if total is None else total + flag
    return total.cast("int")


def any_word(col: Column, words: Iterable[str]) -> Column:
    cond = None
    for word in words:
        c = col.contains(word)
        cond = c if cond is None else (cond | c)
    return cond


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(col, F.lit(f"^[{SPACE_CHARS}]+|[{SPACE_CHARS}]+$"), F.lit(""))


def null_as_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))
