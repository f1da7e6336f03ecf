"""Column expressions used across the library.

Everything here is a composition of ``pyspark.sql.functions`` so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the catalog uses for a movie without genres.
NO_GENRES = "(no genres listed)"

# Runs of two or more word characters (Unicode letters, numbers, underscore):
# the tokenisation of term weights, encoders and text-pair scoring.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

_WHOLE = r"^[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_list(c) -> Column:
    """Split pipe-joined genres; trim pieces, drop blanks and the no-genre marker.

    Order and case are kept; a null value gives an empty list.
    """
    pieces = F.transform(F.split(F.coalesce(_c(c), F.lit("")), r"\|"), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: (x != F.lit("")) & (x != F.lit(NO_GENRES)))


def tconst_of(imdb_id) -> Column:
    """Film-database key: 'tt' + id left-padded with zeros to at least 7 digits."""
    s = _c(imdb_id)
    return F.concat(F.lit("tt"), F.lpad(s, F.greatest(F.lit(7), F.length(s)), "0"))


def parse_whole_text(c, to: str = "bigint") -> Column:
    """Whole number from trimmed text; null marker, blanks and other text give null."""
    t = F.trim(_c(c))
    return F.when(t.rlike(_WHOLE), t.try_cast(to))


def parse_decimal_text(c) -> Column:
    """Decimal number from trimmed text; anything else gives null."""
    t = F.trim(_c(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def hash_u32(*parts) -> Column:
    """First 8 hex digits of md5 of the ':'-free concatenation of ``parts``, unsigned."""
    s = F.concat(*[_c(p).cast("string") if not isinstance(p, str) else F.lit(p) for p in parts])
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def hash_unit(*parts) -> Column:
    """``hash_u32(parts) / 2^32``: a deterministic number in [0, 1)."""
    return hash_u32(*parts) / F.lit(4294967296.0)


def round6(c) -> Column:
    return F.round(_c(c), 6)


def dot(a, b) -> Column:
    """Inner product of two equally long numeric arrays."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def l2_norm(a) -> Column:
    return F.sqrt(F.aggregate(_c(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a, b) -> Column:
    """Cosine of two vectors; 0.0 when either is missing or has zero length."""
    num = dot(a, b)
    den = l2_norm(a) * l2_norm(b)
    return F.coalesce(F.when(den > 0, num / den), F.lit(0.0))


def word_tokens(c) -> Column:
    """Lower-cased runs of two or more word characters, in order."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(TOKEN_PATTERN), 0)
