"""Document fingerprints from spots in the text, for recognising copies with changed parts.

Articles such as "the" or "die" stand all over running text, but rarely in lists, menus or other
furniture of a page. Each one is an anchor; the two content words after it form a signature with it.
The set of all signatures is the fingerprint. It changes only where the text changes, and two
fingerprints are as similar as the share of signatures they have in common.

All steps are column functions, so that Spark runs them without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Articles of English, German, French and Spanish.
ANCHORS = (
    "the a an der die das den dem ein eine einen le la les un une du des el los las una"
).split()
#: Other common words of these languages. They are skipped: a chain holds content words alone.
COMMON_WORDS = (
    "and are as at be by for from in is it of on or that this to was were with "
    "auf auch bei für im ist mit nicht sich sie und von war zu "
    "au aux ce dans de en est et il ne par pas pour que qui sur "
    "al como con del es lo no para por se su y"
).split()
#: Fingerprints whose likeness can't reach this are not compared.
LEAST_LIKENESS = 0.1

_HEX_DIGITS = 8


def signatures(text: Column | str) -> Column:
    """Sorted set of the 32-bit signatures of a text, as hex strings.

    The start of a text counts as an anchor too, so every text with a content word has a signature.
    One without, such as a row of dots, has a signature of the whole text; null and empty ones have
    none. Case, punctuation and white space make no difference.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")
    words = F.regexp_replace(F.concat(F.lit(" "), F.trim(words)), f" (?:{'|'.join(COMMON_WORDS)})(?![^ ])", "")
    # An anchor is tied to the word before it: "in#the house" is "in", an anchor, and "house".
    tied = F.regexp_replace(words, f" ({'|'.join(ANCHORS)})(?![^ ])", "#$1")
    # The lambdas bind the words and the signatures, which would be computed anew at each use.
    found = F.transform(F.array(F.split(tied, " ")), _chains)
    whole = F.when(text != "", F.array(_digits(F.xxhash64(text)))).otherwise(F.array().cast("array<string>"))
    return F.transform(found, lambda x: F.when(F.size(x) > 0, x).otherwise(whole))[0]


def _chains(words: Column) -> Column:
    """Signatures of ``words``; the first one stands for the start of the text."""

    def chain(word: Column, place: Column) -> Column:
        follows = (place == 0) | word.contains("#")
        anchor = F.when(word.contains("#"), F.substring_index(word, "#", -1))
        first, second = (F.substring_index(F.get(words, place + k), "#", 1) for k in (1, 2))
        return F.when(follows & (first != ""), _digits(F.xxhash64(anchor, first, second)))

    return F.sort_array(F.array_distinct(F.array_compact(F.transform(words, chain))))


def _digits(value: Column) -> Column:
    return F.right(F.lpad(F.hex(value), 16, "0"), F.lit(_HEX_DIGITS))


def fingerprint(text: Column | str) -> Column:
    """The signatures of a text as one string, eight hex digits each."""
    return F.array_join(signatures(text), "")


def likeness(one: Column | str, other: Column | str, least: float = LEAST_LIKENESS) -> Column:
    """Jaccard similarity of two fingerprints, from 0 to 1.

    The sizes of the sets alone bound it: fingerprints fall into classes by length, each class up to
    ``1 / least`` times as long as the one before. If the classes are no neighbours, or the shorter
    set is less than ``least`` of the longer one, the likeness is below ``least``; such pairs get 0
    without a look at their signatures. Two empty fingerprints are alike.
    """
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    shorter, longer = F.least(F.length(one), F.length(other)), F.greatest(F.length(one), F.length(other))
    apart = F.abs(length_class(one, least) - length_class(other, least)) > 1
    sets = [F.regexp_extract_all(x, F.lit(f".{{{_HEX_DIGITS}}}"), F.lit(0)) for x in (one, other)]
    common = F.size(F.array_intersect(*sets))
    total = (F.length(one) + F.length(other)) / _HEX_DIGITS - common
    return (
        F.when(one == other, 1.0)
        .when(apart | (shorter < longer * least), 0.0)
        .otherwise(common / total)
    )


def length_class(mark: Column, least: float = LEAST_LIKENESS) -> Column:
    """Class of a fingerprint by its number of signatures; the empty one has class -1."""
    size = F.length(mark) / _HEX_DIGITS
    return F.when(size > 0, F.floor(F.log(size) / F.log(F.lit(1 / least)))).otherwise(-1)
