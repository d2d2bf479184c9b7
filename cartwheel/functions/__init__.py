"""Column expressions used by the operators: time text, money, ranking."""

from cartwheel.functions.money import exact_sum, has_non_finite, merge_money, money_parts, to_units
from cartwheel.functions.times import event_date_from_text, feed_time_text, parse_event_time

__all__ = [
    "event_date_from_text",
    "exact_sum",
    "feed_time_text",
    "has_non_finite",
    "merge_money",
    "money_parts",
    "parse_event_time",
    "to_units",
]
