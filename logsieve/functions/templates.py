"""The message template catalog and the column expressions that classify contents with it.

A catalog row is ``(priority, template_id, template)``. In the template text each ``<*>``
stands for one non-empty run of characters other than space, ``\\t``, ``\\n``, ``\\v``, ``\\f``
and ``\\r``; everything else is literal and case-sensitive, regex metacharacters included. A
content matches a template only when the whole content matches, and the winning template is
the matching row with the lowest priority number; no match gives ``OTHER``.

The catalog is a small, fixed-size dimension (tens of rows). It is read once, compiled to one
anchored Java regex per row and inlined into a ``CASE WHEN`` chain that stops at the first hit,
so classification is a projection: no join, no shuffle, no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WILDCARD = "<*>"
OTHER = "OTHER"

# What one <*> matches: a non-empty run without space, \t, \n, \v, \f or \r.
WILDCARD_REGEX = r"[^ \t\n\x0B\f\r]+"

# Characters escaped with a backslash to make literal template text a Java regex.
_REGEX_META = re.compile(r"([\\.\[\]{}()*+?^$|])")


# Catalogs of up to so many templates are compiled into one generated expression. Longer ones are
# interpreted: the results are the same, and each line takes a few times as long.
COMPILED_TEMPLATES = 200


def template_regex(template: str) -> str:
    """Anchored Java regex matching exactly the contents the template describes."""
    pieces = template.split(WILDCARD)
    body = WILDCARD_REGEX.join(_REGEX_META.sub(r"\\\1", piece) for piece in pieces)
    return r"\A" + body + r"\z"


def regex_of(template: Column) -> Column:
    """:func:`template_regex` of a column of templates."""
    literal = F.regexp_replace(template, _REGEX_META.pattern, r"\\$1")
    return F.concat(F.lit(r"\A"), F.replace(literal, F.lit(r"<\*>"), F.lit(WILDCARD_REGEX)), F.lit(r"\z"))


def capture_regex(template: str) -> str:
    """Like :func:`template_regex`, with one group per ``<*>``.

    The runs are greedy, so where several splits fit, the first ``<*>`` takes as much as it can,
    then the second, and so on.
    """
    pieces = template.split(WILDCARD)
    body = f"({WILDCARD_REGEX})".join(_REGEX_META.sub(r"\\\1", piece) for piece in pieces)
    return r"\A" + body + r"\z"


def escaped_template(template: str) -> str:
    """Template text with each regex metacharacter preceded by a backslash.

    This is how the original structured text layout prints a template.
    """
    return _REGEX_META.sub(r"\\\1", template)


# Pieces of a content are split on space, \t, \n, \v, \f and \r; a piece holding an ASCII digit
# becomes a wildcard in the message shape.
SHAPE_SEPARATORS = "[ \t\n\x0B\f\r]+"


def message_shape(content: Column) -> Column:
    """Content with every piece that holds a digit replaced by ``<*>``, pieces joined by one
    space."""
    pieces = F.filter(F.split(content, SHAPE_SEPARATORS), lambda p: p != F.lit(""))
    masked = F.transform(pieces, lambda p: F.when(p.rlike("[0-9]"), F.lit("<*>")).otherwise(p))
    return F.array_join(masked, " ")


def template_of(content: Column) -> Column:
    """The content as a template: every piece that holds a digit becomes ``<*>``, all else stays."""
    return F.regexp_replace(content, r"[^ \t\n\x0B\f\r]*[0-9][^ \t\n\x0B\f\r]*", "<*>")


@dataclass(frozen=True)
class Template:
    priority: int
    template_id: str
    template: str

    @property
    def regex(self) -> str:
        return template_regex(self.template)

    def matches(self, content: Column) -> Column:
        """Whether the whole content matches. A template without wildcards is an equality
        test; otherwise its literal head and tail are checked before the regex runs, so most
        contents are rejected without it."""
        pieces = self.template.split(WILDCARD)
        if len(pieces) == 1:
            return content == F.lit(self.template)
        test = content.rlike(self.regex)
        if pieces[-1]:
            test = content.endswith(pieces[-1]) & test
        if pieces[0]:
            test = content.startswith(pieces[0]) & test
        return test


@dataclass(frozen=True)
class Catalog:
    """Templates in priority order, compiled into column expressions."""

    templates: tuple[Template, ...]

    @classmethod
    def from_rows(cls, rows) -> "Catalog":
        items = sorted(
            (Template(int(r[0]), str(r[1]), str(r[2])) for r in rows), key=lambda t: t.priority
        )
        return cls(tuple(items))

    @classmethod
    def from_frame(cls, templates: DataFrame) -> "Catalog":
        """Read a ``(priority, template_id, template)`` frame."""
        return cls.from_rows(templates.select("priority", "template_id", "template").collect())

    def __len__(self) -> int:
        return len(self.templates)

    def _first_match(self, content: Column, value) -> Column | None:
        chain = None
        for t in self.templates:
            test = t.matches(content)
            chain = F.when(test, value(t)) if chain is None else chain.when(test, value(t))
        return chain

    def _choose(self, content: Column, choice) -> Column:
        """Apply ``choice`` to the content. Long chains run inside a lambda, which Spark
        interprets: as generated code they would exceed the compiler's limits."""
        if len(self.templates) <= COMPILED_TEMPLATES:
            return choice(content)
        return F.get(F.transform(F.array(content), choice), F.lit(0))

    def template_id(self, content: Column | str) -> Column:
        """Id of the first matching template, ``OTHER`` when none matches, null for null."""
        content = F.col(content) if isinstance(content, str) else content
        if not self.templates:
            return F.when(content.isNotNull(), F.lit(OTHER))

        def choice(text: Column) -> Column:
            return self._first_match(text, lambda t: F.lit(t.template_id)).otherwise(F.lit(OTHER))

        return F.when(content.isNotNull(), self._choose(content, choice))

    def priority(self, content: Column | str) -> Column:
        """Priority of the first matching template; null when none matches."""
        content = F.col(content) if isinstance(content, str) else content
        if not self.templates:
            return F.lit(None).cast("int")
        return self._choose(
            content, lambda text: self._first_match(text, lambda t: F.lit(t.priority))
        )

    def parameters(self, content: Column | str) -> Column:
        """The first matching template's priority and the texts its wildcards stand for, as lines.

        Null when no template matches, or one without wildcards. A single replacement lists all
        groups; wildcards never stand for a line feed, so each value is one line.
        """
        content = F.col(content) if isinstance(content, str) else content

        def listed(t: Template, text: Column) -> Column:
            count = t.template.count(WILDCARD)
            if not count:
                return F.lit(None).cast("string")
            groups = "\n".join(f"${i}" for i in range(1, count + 1))
            values = F.regexp_replace(text, capture_regex(t.template), groups)
            return F.concat(F.lit(f"{t.priority}\n"), values)

        if not self.templates:
            return F.lit(None).cast("string")
        return self._choose(content, lambda text: self._first_match(text, lambda t: listed(t, text)))

    def lookup(self, priority: Column, field: str) -> Column:
        """``template_id``, ``template`` or ``pattern`` (the escaped text the original layout
        prints, ``.*`` for OTHER) of a winning priority; an integer CASE, no regex."""
        def value(t: Template) -> str:
            if field == "template_id":
                return t.template_id
            if field == "template":
                return t.template
            return escaped_template(t.template)

        missing = {"template_id": F.lit(OTHER), "template": F.lit(None).cast("string"),
                   "pattern": F.lit(".*")}[field]
        chain = None
        for t in self.templates:
            test = priority == F.lit(t.priority)
            chain = F.when(test, F.lit(value(t))) if chain is None else chain.when(test, F.lit(value(t)))
        return missing if chain is None else chain.otherwise(missing)

    def all_matches(self, content: Column | str) -> Column:
        """Array of the priorities of every template matching the content, ascending."""
        content = F.col(content) if isinstance(content, str) else content
        if not self.templates:
            return F.array().cast("array<int>")
        missing = min(t.priority for t in self.templates) - 1

        def choice(text: Column) -> Column:
            found = [F.when(t.matches(text), t.priority).otherwise(missing) for t in self.templates]
            # A filter with a lambda would be interpreted, and all tests inside it too.
            return F.array_remove(F.array(*found), missing)

        return self._choose(content, choice)

    def frame(self, spark) -> DataFrame:
        """The catalog as a small DataFrame."""
        return spark.createDataFrame(
            [(t.priority, t.template_id, t.template) for t in self.templates],
            "priority int, template_id string, template string",
        )
