"""Parsing of container log lines: ``yyyy-MM-dd HH:mm:ss,SSS LEVEL logger message``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading timestamp, one space, then the level word, the logger word and the message.
_PREFIX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} "
LEVEL_WORD = _PREFIX + r"(\S+)"
LOGGER_WORD = _PREFIX + r"\S+ (\S+)"
MESSAGE_TEXT = r"(?s)" + _PREFIX + r"\S+ \S+ (.*)$"

# An exception line: a dotted name ending in Error or Exception, then ": ".
EXCEPTION_LINE = r"^((?:[A-Za-z_][A-Za-z0-9_.]*)?(?:Error|Exception)): "


def level(line: Column) -> Column:
    """The level word after the timestamp prefix; NULL for access, traceback and blank lines."""
    return F.nullif(F.regexp_extract(line, LEVEL_WORD, 1), F.lit(""))


def logger(line: Column) -> Column:
    return F.nullif(F.regexp_extract(line, LOGGER_WORD, 1), F.lit(""))


def message(line: Column) -> Column:
    return F.when(line.rlike(_PREFIX + r"\S+ \S+ "), F.regexp_extract(line, MESSAGE_TEXT, 1))


def exception_name(line: Column) -> Column:
    """The exception named by a traceback line, or NULL."""
    return F.nullif(F.regexp_extract(line, EXCEPTION_LINE, 1), F.lit(""))
