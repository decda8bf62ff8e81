"""Word tokenization. A word is a run of Unicode word characters (UTS #18) in lowercased text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace

_WORD = r"(?U)\w+"
# Splitting on separators yields a leading empty token if the text is empty or a separator precedes
# its first word. The second alternative matches exactly those cases.
_WORD_OR_LEADING_EMPTY = r"(?U)\w+|\A(?=\W++\w|\z)"


def _word_pattern(keep_empty: bool) -> str:
    return _WORD_OR_LEADING_EMPTY if keep_empty else _WORD


def words(text: Column, keep_empty: bool = False) -> Column:
    """Split ``text`` into lowercase words, preserving order and duplicates. Null stays null.

    Digits, combining marks and ``_`` are word characters; apostrophes are separators. No Unicode
    normalization is applied. With ``keep_empty``, ``"> A b!"`` returns ``["", "a", "b"]``, ``""``
    returns ``[""]`` and ``"?!"`` returns ``[]``.
    """
    return regexp_extract_all(lower(text), lit(_word_pattern(keep_empty)), 0)


def has_words(text: Column, keep_empty: bool = False) -> Column:
    """Check whether ``words`` would return at least one word, without extracting any."""
    return lower(text).rlike(_word_pattern(keep_empty))


def is_number(word: Column) -> Column:
    """Check whether the word consists only of the digits 0-9."""
    return word.rlike(r"\A[0-9]+\z")


def mask_numbers(text: Column, mask: str = "#") -> Column:
    """Replace every run of the digits 0-9 with ``mask``."""
    return regexp_replace(text, "[0-9]+", mask)
