"""Text column functions: byte decoding, blank tests, Java-style splitting, strict numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unread-plate placeholders written by checkpoint cameras, in the order the traffic
# system lists them. A plate that is a substring of the quoted, comma-joined list is
# treated as unread (so "1", "00", "X" and "," are unread too).
PLATE_PLACEHOLDERS = ["-", "?", "无牌", "00000000", "XXXXXXX", "11111111", "0", "车牌", "未知", "未识别", "无车牌"]
PLACEHOLDER_TEXT = ",".join(f"'{p}'" for p in PLATE_PLACEHOLDERS)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Bytes to text as UTF-8; each maximal invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def is_blank(c) -> Column:
    """True for empty text or text whose characters are all at or below U+0020."""
    return ~col_of(c).rlike("[^\\x00-\\x20]")


def is_unread_plate(c, match: str = "substring") -> Column:
    """True for null, empty or placeholder plates.

    ``match="substring"`` treats any substring of the placeholder list as unread;
    ``match="exact"`` only the placeholders themselves.
    """
    c = col_of(c)
    if match == "substring":
        hit = F.lit(PLACEHOLDER_TEXT).contains(c)
    elif match == "exact":
        hit = c.isin(*PLATE_PLACEHOLDERS)
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return c.isNull() | (c == "") | hit


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def java_split(c, sep: str = " ") -> Column:
    """Split at every occurrence of ``sep`` and drop trailing empty pieces.

    Empty text gives ``[""]``; text made only of separators gives ``[]``; null gives
    ``[]``. Inner empty pieces stay, so ``"a  b"`` gives ``["a", "", "b"]``.
    """
    c = col_of(c)
    q = _quote(sep)
    stripped = F.regexp_replace(c, f"(?:{q})+\\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(c.isNull(), empty)
            .when(c == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, q, -1)))


def is_ascii_digits(c) -> Column:
    """True for non-empty text made only of ASCII digits 0-9."""
    return col_of(c).rlike("\\A[0-9]+\\z")


def strict_long(c) -> Column:
    """A base-10 long (optional sign, digits only, in range), else null."""
    c = col_of(c)
    return F.when(c.rlike("\\A[+-]?[0-9]+\\z"), c.try_cast("bigint"))


def strict_int(c) -> Column:
    """A base-10 int (optional sign, digits only, in range), else null."""
    c = col_of(c)
    return F.when(c.rlike("\\A[+-]?[0-9]+\\z"), c.try_cast("int"))


def trim_control(c) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col_of(c), "\\A[\\x00-\\x20]+|[\\x00-\\x20]+\\z", "")


def long_list(c, sep: str = ",") -> Column:
    """Split ``sep``-separated ids, trim each piece and keep the base-10 longs in order."""
    pieces = F.split(F.coalesce(col_of(c), F.lit("")), _quote(sep), -1)
    parsed = F.transform(pieces, lambda p: strict_long(trim_control(p)))
    return F.filter(parsed, lambda x: x.isNotNull())


def normalize_text(c) -> Column:
    """Lower-cased and trimmed text."""
    return F.trim(F.lower(col_of(c)))


def format_list(c, sep: str = ",", prefix=None) -> Column:
    """Ordered ids joined by ``sep``, optionally after ``prefix + ":"`` (such as epoch millis)."""
    joined = F.array_join(col_of(c).cast("array<string>"), sep)
    return F.concat(col_of(prefix).cast("string"), F.lit(":"), joined) if prefix is not None else joined


def regex_fields(c, pattern: str, groups: dict[str, int]) -> list[Column]:
    """Capture groups of ``pattern`` as named columns (null when the text does not match)."""
    c = col_of(c)
    return [F.when(c.rlike(pattern), F.regexp_extract(c, pattern, i)).alias(name) for name, i in groups.items()]


def form_value(c, field: int = 1) -> Column:
    """URL-decode form text (``%XX`` as UTF-8, ``+`` as space) and take the ``field``-th
    ``=``-separated piece; undecodable text gives null."""
    return F.get(F.split(F.try_url_decode(col_of(c)), "=", -1), field)
