"""The keyed event store.

The log is append-only. Readers see a store with one row per event key, the
key being the user id, ``_`` and the raw timestamp text after NULLs became the
text ``null``. The write with the highest ``seq`` wins, so replays and any
arrival order give the same store. Rows repeated exactly (same ``seq``) count
once.

Resolution is one aggregation on the key: ``max_by(struct(...), seq)``
keeps the winning row. Spark sorts rows to aggregate texts, so the rows are dealt by key first: a task then
sorts one part of the keys, not all the rows of the file that it reads. Because the key holds the event
time, even a user with a third of all rows spreads over many keys and tasks. The key also holds the user
id and the time text, so these two are cut from it afterwards rather than sorted and shuffled beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.functions import event_key, event_time, fill_null_text, is_flyer_event, packed_text, unpacked_text
from dwellkit.schemas import EVENT_FIELDS, NULL_TEXT


def fill_event_nulls(df: DataFrame, fields=EVENT_FIELDS) -> DataFrame:
    """Replace NULL by the text ``null`` in the event text columns."""
    return df.withColumns({c: fill_null_text(c) for c in fields if c in df.columns})


def with_event_key(df: DataFrame) -> DataFrame:
    """Add ``key`` = user_id + '_' + timestamp (over null-filled texts)."""
    return df.withColumn("key", event_key("user_id", "timestamp"))


def keyed_writes(log: DataFrame) -> DataFrame:
    """The log with NULL texts filled and the store key added."""
    return with_event_key(fill_event_nulls(log))


def key_parts(key: str) -> dict[str, Column]:
    """The user id and the time text of an event key, as they were stored.

    The columns ``_id_chars`` and ``_has_time`` come from ``with_key_parts``.
    """
    after_id = F.coalesce("_id_chars", F.lit(len(NULL_TEXT))) + 2
    return {
        "user_id": F.substr(F.col(key), F.lit(1), F.col("_id_chars")),
        "timestamp": F.when(F.col("_has_time"), F.substr(F.col(key), after_id)),
    }


def with_key_parts(df: DataFrame) -> DataFrame:
    """Note where the user id ends in the event key, and which of the two texts are not NULL."""
    return df.withColumns({"_id_chars": F.char_length("user_id"), "_has_time": F.col("timestamp").isNotNull()})


def latest_per_key(df: DataFrame, key: str = "key", order: str = "seq", carry=None) -> DataFrame:
    """One row per ``key``: the row with the highest ``order`` value.

    ``key`` is the event key of the row's user id and time text.
    ``carry`` lists the columns kept from the winning row (default: all).
    Rows that tie on ``order`` must be identical, which holds for the log
    because equal ``seq`` means an exactly repeated row.
    """
    carry = [c for c in (carry or df.columns) if c not in (key, order)]
    parts = key_parts(key)
    held = ["_id_chars", "_has_time", *[c for c in carry if c not in parts]]
    win = F.max_by(F.struct(*held), order).alias("w")
    rows = with_key_parts(df).select(packed_text(key).alias(key), order, *held).repartition(key)
    out = rows.groupBy(key).agg(win, F.max(order).alias(order)).select(unpacked_text(key).alias(key), order, "w.*")
    return out.select(key, order, *[parts[c].alias(c) if c in parts else c for c in carry])


def current_store(log: DataFrame) -> DataFrame:
    """The keyed store readers see: the latest write for each event key."""
    return latest_per_key(keyed_writes(log))


def flyer_store(store: DataFrame) -> DataFrame:
    """Store rows whose event is exactly ``flyer_open`` or ``flyer_close``.

    It must run after key resolution: a later write of another kind that took
    a flyer event's key hides that flyer event.
    """
    return store.where(is_flyer_event("event"))


def with_event_time(df: DataFrame, text: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Add the parsed event-time instant (NULL when the text is unreadable)."""
    return df.withColumn(out, event_time(text))


def timed_flyer_events(log: DataFrame, columns=("merchant_id",)) -> DataFrame:
    """Resolved flyer events with their parsed time, ready for pairing.

    Columns: key, user_id, flyer_id, event, event_time, t (epoch seconds)
    plus ``columns``. Only the columns needed downstream are carried through
    the resolution shuffle.
    """
    texts = ["timestamp", "user_id", "event", "flyer_id"]
    texts += [c for c in columns if c not in texts]
    store = current_store(log.select("seq", *texts))
    out = with_event_time(flyer_store(store))
    return out.select(
        "key", "user_id", "flyer_id", "event", "event_time",
        F.unix_seconds("event_time").alias("t"), *columns,
    )


def prefilter_flyer_events(log: DataFrame) -> DataFrame:
    """Drop non-flyer events before they are stored (the optional ingest filter).

    This changes results: a flyer event later overwritten by another kind
    survives, because the overwrite never reaches the store.
    """
    return log.where(is_flyer_event("event"))
