"""Column expressions that split a raw error-log line into time, level and content.

A line such as ``[Tue Jan 02 03:04:05 2024] [error] [client 192.0.2.9] denied`` holds an
event. The pattern is searched for anywhere in the line, so text before the first bracket is
dropped; both bracket groups are lazy, so a third bracket such as ``[client ...]`` stays in the
content. Nothing is trimmed and empty fields are valid. Spark evaluates these patterns with
``java.util.regex``, whose ``.`` stops at ``\\n``, ``\\r``, U+0085, U+2028 and U+2029, which is
exactly the line-break rule the jobs use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event layout: `[time] [level] content`, searched for (not anchored) in the raw line.
EVENT_PATTERN = r"\[(.*?)\] \[(.*?)\] (.*)"

# Every match of EVENT_PATTERN holds this literal text, so lines without it can skip the
# regex engine; the pattern would otherwise backtrack over long lines full of '['.
EVENT_MARKER = "] ["

# Client address inside the content: `[client 192.0.2.9]` or `[client 192.0.2.9:4711]`.
CLIENT_PATTERN = r"\[client ([^\] ]+)\]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_parsed(line: Column | str) -> Column:
    """True when the event pattern matches somewhere in ``line`` (never null)."""
    line = _col(line)
    return F.coalesce(line.contains(EVENT_MARKER) & line.rlike(EVENT_PATTERN), F.lit(False))


def event_field(line: Column | str, group: int, parsed: Column | None = None) -> Column:
    """Group ``group`` (1 time, 2 level, 3 content) of the event pattern; null when unparsed.

    ``regexp_extract`` returns '' both for no match and for an empty group, so the parsed
    flag, not the extracted text, decides between null and ''.
    """
    line = _col(line)
    parsed = is_parsed(line) if parsed is None else parsed
    return F.when(parsed, F.regexp_extract(line, EVENT_PATTERN, group))


def event_text(line: Column | str = "line") -> Column:
    """The part of a line from its first bracket on that the event pattern matches; '' for none.

    Give it to :func:`event_parts` as a column of its own, so that the pattern runs once per line.
    """
    line = _col(line)
    return F.when(line.contains(EVENT_MARKER), F.regexp_extract(line, EVENT_PATTERN, 0)).otherwise("")


def event_parts(event: Column | str) -> dict[str, Column]:
    """``time_text``, ``level`` and ``content``, cut from a non-empty :func:`event_text`.

    The pattern's first two groups are as short as possible, so they end where the first bracket
    and space follow that can end them.
    """
    event = _col(event)
    middle = F.instr(event, EVENT_MARKER)
    rest = F.substring(event, middle + len(EVENT_MARKER), F.length(event))
    end = F.instr(rest, "] ")
    return {
        "time_text": F.substring(event, F.lit(2), middle - 2),
        "level": F.substring(rest, F.lit(1), end - 1),
        "content": F.substring(rest, end + 2, F.length(event)),
    }


def event_columns(line: Column | str = "line") -> dict[str, Column]:
    """``parsed``, ``time_text``, ``level`` and ``content`` of a raw line, as named columns."""
    line = _col(line)
    parsed = is_parsed(line)
    return {
        "parsed": parsed,
        "time_text": event_field(line, 1, parsed),
        "level": event_field(line, 2, parsed),
        "content": event_field(line, 3, parsed),
    }


def client_address(content: Column | str) -> Column:
    """Client text of the first ``[client X]`` in the content, port kept; null without one."""
    content = _col(content)
    return F.when(
        content.contains("[client ") & content.rlike(CLIENT_PATTERN),
        F.regexp_extract(content, CLIENT_PATTERN, 1),
    )


# Characters that count as white space for blank-line detection: space, \t, \n, \v, \f, \r.
BLANK_LINE_PATTERN = r"\A[ \t\n\x0B\f\r]*\z"


def is_blank(line: Column | str) -> Column:
    """True for empty lines and lines made only of ASCII white space."""
    return _col(line).rlike(BLANK_LINE_PATTERN)
