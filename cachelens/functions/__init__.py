"""Column expressions shared by the operators."""

from cachelens.functions.columns import (
    ceil_at, floor_at, int_token, is_delete, is_get, is_set, is_update,
    round_at, str_match, has_error, is_hit,
)
from cachelens.functions.timeparse import wall_clock_to_epoch
