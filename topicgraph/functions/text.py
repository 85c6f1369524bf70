"""Column expressions for text, dates and output records.

Every function here returns a Spark ``Column`` built from ``pyspark.sql.functions``,
so it runs inside whole-stage code generation on the JVM with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that segmentation deletes: space, tab, line feed, vertical tab, form feed,
# carriage return and the ideographic space U+3000.  U+00A0 and the byte-order mark stay.
DELETED_WHITESPACE = "[ \\t\\n\\x0B\\f\\r\\u3000]"

# First character of a training text must be a CJK unified ideograph U+4E00..U+9FCC.
HAN_INITIAL = "^[\\x{4E00}-\\x{9FCC}]"

# Han runs used for segmentation and new-word search: U+4E00..U+9FFF.
HAN_CHAR_CLASS = "\\x{4E00}-\\x{9FFF}"
HAN_RUN = f"[{HAN_CHAR_CLASS}]+"

# Chunks of normalized text: Han runs, decimal digit runs (ASCII or full width),
# runs of other letters, and any other single character.
CHUNK_PATTERN = (
    f"(?s)[{HAN_CHAR_CLASS}]+"
    "|[0-9\\x{FF10}-\\x{FF19}]+"
    f"|[\\p{{L}}&&[^{HAN_CHAR_CLASS}]]+"
    "|."
)

# Characters up to U+0020, the set that Java's String.trim removes.
_JAVA_TRIM = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Delete ASCII whitespace and U+3000 (not replace): 'a b' becomes 'ab'."""
    return F.regexp_replace(col_(c), DELETED_WHITESPACE, "")


def normalize_for_segmentation(c: str | Column) -> Column:
    """Whitespace deleted, then lower-cased: the text that segmentation cuts."""
    return F.lower(strip_whitespace(c))


def starts_with_han(c: str | Column) -> Column:
    """True when the first character is in U+4E00..U+9FCC; false for empty text."""
    return F.coalesce(col_(c).rlike(HAN_INITIAL), F.lit(False))


def longer_than(c: str | Column, n: int = 5) -> Column:
    """Length in code points, before any whitespace removal, is above ``n``."""
    return F.coalesce(F.length(col_(c)) > F.lit(n), F.lit(False))


def java_trim(c: str | Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (U+3000 stays)."""
    return F.regexp_replace(col_(c), _JAVA_TRIM, "")


def tab_fields(c: str | Column, drop_trailing_empty: bool = True) -> Column:
    """Split on tab; optionally drop trailing empty fields first, as Java's split does.

    The fields are then trimmed of characters up to U+0020.
    """
    text = col_(c)
    if drop_trailing_empty:
        text = F.regexp_replace(text, "\\t+\\z", "")
    parts = F.split(text, "\\t", -1)
    return F.transform(parts, lambda p: java_trim(p))


def is_int32(c: str | Column) -> Column:
    """Whole 32-bit integer with optional sign, ASCII digits only."""
    v = col_(c)
    as_long = v.try_cast("bigint")
    return (
        v.rlike("^[+-]?[0-9]+$")
        & as_long.isNotNull()
        & as_long.between(-(2**31), 2**31 - 1)
    )


def topic_name(c: str | Column) -> Column:
    """Text before the first ASCII '#', untrimmed; '#a#' gives ''. '＃' is not a separator."""
    return F.substring_index(col_(c), "#", 1)


def day_of(c: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp, with no time-zone shift."""
    return F.to_date(col_(c))


def days_before(day: str | Column, n: int) -> Column:
    """Calendar-day subtraction: 2020-03-01 minus 1 is 2020-02-29."""
    d = F.to_date(F.lit(day)) if isinstance(day, str) else day
    return F.date_sub(d, n)


def csv_field(c: str | Column) -> Column:
    """Quote a field only when it holds ',', '"', LF or CR, doubling inner quotes."""
    v = col_(c).cast("string")
    return F.when(
        v.rlike('[,"\\r\\n]'),
        F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(v)


def edge_line(src_id, src, dst_id, dst, quoted: bool = True) -> Column:
    """One edge as a line of src_id,src,dst_id,dst; raw lines skip the quoting."""
    fields = [col_(src_id), col_(src), col_(dst_id), col_(dst)]
    if quoted:
        fields = [csv_field(f) for f in fields]
    else:
        fields = [f.cast("string") for f in fields]
    return F.concat_ws(",", *fields)


def topic_line(word, weight) -> Column:
    """'(' + word + ',' + weight + ')'; a whole weight has one decimal place, as (上海,18.0).

    Whole counts are written as digits plus '.0' at any size (a plain double-to-string
    cast would switch to exponent form from 10,000,000 on).
    """
    w = col_(weight).cast("double")
    text = F.when(w == F.floor(w), F.concat(F.floor(w).cast("bigint").cast("string"), F.lit(".0"))).otherwise(
        w.cast("string")
    )
    return F.concat(F.lit("("), col_(word), F.lit(","), text, F.lit(")"))


def words(tokens: str | Column) -> Column:
    """The words of an array of structs that have one, such as (word, tag)."""
    return F.transform(col_(tokens), lambda t: t["word"])
