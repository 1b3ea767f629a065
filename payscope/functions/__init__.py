"""Column expressions shared by the operators."""

from payscope.functions.columns import (
    day_of,
    day_of_week,
    epoch_micros,
    f1_from_counts,
    hour_of_day,
    nan_to_null,
    money,
    money_sum,
    ratio_or,
    seconds_between,
)
