"""Column expressions used by the operators: text, parsing and time."""

from rillet.functions.text import (
    has_visible_char, split_fields, split_tokens, token_rows)
from rillet.functions.time import (
    epoch_millis_to_ts, epoch_seconds_to_ts, to_epoch_millis, window_bounds)

__all__ = [
    "has_visible_char", "split_fields", "split_tokens", "token_rows",
    "epoch_millis_to_ts", "epoch_seconds_to_ts", "to_epoch_millis", "window_bounds",
]
