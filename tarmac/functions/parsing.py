"""Reading landed text fields as integers.

A landed numeric field is text as the sender wrote it. It is read as an int
when, after trimming spaces, it is an optional sign, digits and an optional
dot with digits, with at least one digit (``0630``, ``+5``, ``12.``, ``.5``).
The fraction is truncated toward zero. Anything else, the missing-value token
``NA``, or a value outside int range gives null. The expressions use
``try_cast`` so they behave the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schema import MISSING_TOKEN

# Accepted integer text: sign, digits, optional dot and digits; one digit at least.
INTEGER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# The usual spelling, which always fits an int.
PLAIN_PATTERN = r"^-?[0-9]{1,9}\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def integer_text_ok(c) -> Column:
    """True when the text has the accepted integer shape (the range is not checked)."""
    c = _col(c)
    return (c != F.lit(MISSING_TOKEN)) & F.trim(c).rlike(INTEGER_PATTERN)


def _parse_any_int(c) -> Column:
    """Accepted text is cut at its dot: before it stand the sign and the whole number (none reads as 0, as in ``.5``)."""
    whole = F.substring_index(F.trim(c), ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(integer_text_ok(c), value)


def parse_int(c) -> Column:
    """Read landed text as an int; null when missing, malformed or out of range.

    Plain digits are cast at once. Other spellings are read within a lambda,
    which Spark keeps out of its generated code: with all of them in it, the
    code for a line's 24 fields is too long for the JVM to compile.
    """
    c = _col(c)
    other = F.transform(F.array(c), _parse_any_int)[0]
    plain = F.when(c.rlike(PLAIN_PATTERN), c.try_cast("int"))
    return F.when(c != F.lit(MISSING_TOKEN), F.coalesce(plain, other))


def fraction_truncated(c) -> Column:
    """True when accepted integer text carried a non-empty fraction that was dropped."""
    c = _col(c)
    return integer_text_ok(c) & F.trim(c).rlike(r"\.[0-9]+$")
