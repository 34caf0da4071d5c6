"""Text column expressions: lenient percent-decoding and whitespace tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-hex-digit escape is literal text.
_STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# Java's \s is ASCII whitespace: space, \t, \n, \x0B, \f, \r.
_ASCII_WHITESPACE = " \t\n\x0b\f\r"
_WHITESPACE_RUN = r"\s+"


def percent_decode(col: Column | str) -> Column:
    """Decode ``%XX`` escapes once, leniently.

    ``%`` followed by two hex digits (either case) becomes that byte; any other
    ``%`` is kept as is, and ``+`` stays ``+`` (it is not a space). The bytes are
    read back as UTF-8, so invalid sequences become U+FFFD. Null stays null.

    Spark's ``url_decode`` does the byte work inside the JVM; escaping stray
    percent signs and plus signs first makes it lenient and plus-preserving.
    """
    c = F.col(col) if isinstance(col, str) else col
    escaped = F.replace(F.regexp_replace(c, _STRAY_PERCENT, "%25"), F.lit("+"), F.lit("%2B"))
    # Text without '%' decodes to itself, so most lines skip the decoder.
    return F.when(c.contains("%"), F.url_decode(escaped)).otherwise(c)


def split_fields(col: Column | str) -> Column:
    """Split on runs of ASCII whitespace after dropping trailing whitespace.

    A leading empty field is kept (a line starting with a space has an empty
    first field) and trailing empty fields are dropped, as the JVM's
    ``String.split`` does. A no-break space does not separate fields. An empty
    string gives one empty field.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.rtrim(c, F.lit(_ASCII_WHITESPACE)), _WHITESPACE_RUN, -1)


def is_ascii_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[0-9]+\z")
