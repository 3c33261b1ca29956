"""Column expressions shared by the jobs.  All run inside the JVM."""

from partsflow.functions.money import money
from partsflow.functions.text import (
    decimal_number,
    file_extension,
    form_int,
    like_contains,
    trim_ws,
)
from partsflow.functions.times import (
    parse_local_time,
    report_day,
    seconds_text,
    wall_clock_instant,
)

__all__ = [
    "decimal_number", "file_extension", "form_int", "like_contains", "money",
    "parse_local_time", "report_day", "seconds_text", "trim_ws",
    "wall_clock_instant",
]
