"""Series id validation and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the White_Space property plus the separators that
# Python's str.isspace() also treats as space.
_SPACE = r"[\s\x1c-\x1f\x85]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"
_ONLY_SPACE = rf"(?U)^{_SPACE}+\z"
# After removing '_' and '-', an id is one or more Unicode letters or numbers.
_ID_CHARS = r"^[\p{L}\p{N}]+\z"

MAX_ID_LENGTH = 100

REJECT_REASONS = ("missing", "length", "blank", "characters")


def strip_space(col: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def reject_reason(raw: Column, trim: bool = False) -> Column:
    """First failing check for a raw id, or null when the id is valid.

    Checks in order: missing (null), length (1 to 100 code points), blank
    (only white space), characters (letters and numbers once '_' and '-' are
    removed).  With ``trim`` the id is stripped first and an id left empty
    is blank.
    """
    candidate = strip_space(raw) if trim else raw
    stripped = F.translate(candidate, "_-", "")
    reason = F.when(raw.isNull(), F.lit("missing"))
    if trim:
        reason = reason.when(F.length(candidate) == 0, F.lit("blank"))
    return (
        reason
        .when((F.length(candidate) < 1) | (F.length(candidate) > MAX_ID_LENGTH), F.lit("length"))
        .when(candidate.rlike(_ONLY_SPACE), F.lit("blank"))
        .when(~stripped.rlike(_ID_CHARS), F.lit("characters"))
    )


def normalized_id(raw: Column, trim: bool = False) -> Column:
    """Upper-cased (and optionally stripped) id of a valid request, else null."""
    candidate = strip_space(raw) if trim else raw
    return F.when(reject_reason(raw, trim).isNull(), F.upper(candidate))
