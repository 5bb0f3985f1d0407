"""Text helpers for keys, event kinds and data-quality profiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellkit.schemas import FLYER_EVENTS, NULL_TEXT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null_text(c, token: str = NULL_TEXT) -> Column:
    """Replace NULL by ``token``; the empty string and all other texts stay."""
    return F.coalesce(_col(c), F.lit(token))


def event_key(user_id="user_id", timestamp="timestamp") -> Column:
    """The store key of an event: user id, ``_`` and the raw timestamp text.

    Both inputs must already be null-filled; the key then never is NULL.
    """
    return F.concat(_col(user_id), F.lit("_"), _col(timestamp))


def packed_text(text) -> Column:
    """The text in fewer bytes, different for different texts; ``unpacked_text`` gives it back.

    User ids are mostly 64 hexadecimal digits, which fit into 32 bytes. Texts that begin otherwise stay as they are.
    """
    raw = _col(text).cast("binary")
    packed = F.concat(F.unhex(F.substring(_col(text), 1, 64)), F.substr(raw, F.lit(65)))
    return F.when(_col(text).rlike("^[0-9a-f]{64}"), F.concat(F.lit(b"\x01"), packed)).otherwise(F.concat(F.lit(b"\x00"), raw))


def unpacked_text(packed) -> Column:
    """The text that ``packed_text`` was given."""
    raw = _col(packed)
    digits = F.lower(F.hex(F.substring(raw, 2, 32)))
    return F.when(F.substring(raw, 1, 1) == F.lit(b"\x01"), F.concat(digits, F.substr(raw, F.lit(34)).cast("string"))).otherwise(
        F.substr(raw, F.lit(2)).cast("string"))


def is_flyer_event(event="event", kinds=FLYER_EVENTS) -> Column:
    """True only for the exact texts ``flyer_open`` and ``flyer_close``."""
    return F.coalesce(_col(event).isin(*kinds), F.lit(False))


def timestamp_shape(text="timestamp") -> Column:
    """The text with every ASCII digit replaced by ``9``; NULL stays NULL."""
    return F.translate(_col(text), "0123456789", "9999999999")


def is_well_formed_user_id(user_id="user_id") -> Column:
    """True for exactly 64 characters, each in 0-9 or a-f."""
    return F.coalesce(_col(user_id).rlike(r"^[0-9a-f]{64}\z"), F.lit(False))


# Every character with the Unicode property White_Space.
_WHITE_SPACE = r"[\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def _fold_letter(c: Column) -> Column:
    """Full case folding of one character: lower case by way of upper case, so that ``ß`` becomes ``ss``.

    Two exceptions: the dotless i folds to itself, and Cherokee folds to its upper case. The
    ``concat`` keeps the optimizer from reducing ``lower(upper(c))`` to ``lower(c)``.
    """
    return (
        F.when(c == "\u0131", c)
        .when(c.between("\u13a0", "\u13ff") | c.between("\uab70", "\uabbf"), F.upper(c))
        .otherwise(F.lower(F.concat(F.upper(c), F.lit(""))))
    )


def fold_user_id(user_id="user_id") -> Column:
    """Cut white space at both ends and fold case, alike in every language; keep all else."""
    trimmed = F.regexp_replace(_col(user_id), f"^{_WHITE_SPACE}+|{_WHITE_SPACE}+\\z", "")
    folded = F.array_join(F.transform(F.split(trimmed, ""), _fold_letter), "")
    return F.when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)).otherwise(folded)
