"""Column expressions: cleaning, casting, parsing and labelling."""

from carelake.functions.columns import (
    category_label,
    column_prefix,
    double_to_bigint,
    lower_key,
    normalize_name,
    parse_utc_timestamp,
    percent_text,
    percentage,
    strip_digits,
    to_bigint_code,
    to_double,
    to_money,
    to_whole_number,
    utc_day,
)
from carelake.functions.symptoms import (
    ITEM_PATTERN,
    TRACKED_SYMPTOMS,
    item_matches,
    item_name,
    item_pairs,
    item_value,
    pairs_max,
    row_symptom_max,
    score_as_number,
    split_items,
)

__all__ = [
    "ITEM_PATTERN",
    "TRACKED_SYMPTOMS",
    "category_label",
    "column_prefix",
    "double_to_bigint",
    "item_matches",
    "item_name",
    "item_pairs",
    "item_value",
    "lower_key",
    "normalize_name",
    "parse_utc_timestamp",
    "percent_text",
    "percentage",
    "pairs_max",
    "row_symptom_max",
    "score_as_number",
    "split_items",
    "strip_digits",
    "to_bigint_code",
    "to_double",
    "to_money",
    "to_whole_number",
    "utc_day",
]
