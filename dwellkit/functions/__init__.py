"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` and stays inside whole-stage codegen; no
Python runs per row.
"""

from dwellkit.functions.text import (
    event_key,
    fill_null_text,
    fold_user_id,
    is_flyer_event,
    is_well_formed_user_id,
    packed_text,
    timestamp_shape,
    unpacked_text,
)
from dwellkit.functions.time import (
    epoch_seconds,
    event_time,
    hours_half_up,
    tick_start,
    utc_date,
)

__all__ = [
    "epoch_seconds",
    "event_key",
    "event_time",
    "fill_null_text",
    "fold_user_id",
    "hours_half_up",
    "is_flyer_event",
    "is_well_formed_user_id",
    "packed_text",
    "tick_start",
    "timestamp_shape",
    "unpacked_text",
    "utc_date",
]
