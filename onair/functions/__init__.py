"""Column expressions shared by the jobs (all built-in, JVM-side functions)."""

from onair.functions.text import fold, too_long, upper_name
from onair.functions.timecodes import (
    format_hms, read_date_text, read_flag, read_hms, read_money, read_play_time, read_salary,
)

__all__ = ["fold", "too_long", "upper_name", "format_hms", "read_date_text", "read_flag",
           "read_hms", "read_money", "read_play_time", "read_salary"]
