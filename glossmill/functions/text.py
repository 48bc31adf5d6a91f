"""Column expressions for tokenizing text, counting characters and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    rint,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def tokens(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters, without normalization."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def char_count(word: Column | str) -> Column:
    """Count a word's code points, including articles and spaces."""
    return length(word)


def parse_finite_double(text: Column | str) -> Column:
    """Parse a decimal with optional sign, point and exponent; ``0,5`` and ``inf`` return null."""
    number = regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer in any decimal notation: ``7.0`` returns 7, ``7.5`` returns null."""
    number = parse_finite_double(text)
    return when(number == rint(number), number.try_cast("int"))
