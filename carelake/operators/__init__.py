"""Table operators: projections, joins, reshaping, summaries, checks and graphs."""

from carelake.operators.cleaning import cast_codes, extract_pairs, lowercase_keys, parse_timestamps, strip_digits
from carelake.operators.frames import (
    all_at_least,
    drop_columns,
    filter_all_at_least,
    filter_equals,
    move_column,
    normalize_column_names,
    rename_columns,
    select_columns,
)
from carelake.operators.graph import connected_components
from carelake.operators.joins import left_merge, merge_many, padded_left_join, replace_from_lookup
from carelake.operators.summaries import (
    count_duplicate_rows,
    deduplicate_by,
    distinct_values,
    drop_duplicate_rows,
    duplicate_groups,
    grand_total,
    group_count,
    identity_counts,
    repeated_rows,
    share_of_total,
)

__all__ = [
    "cast_codes",
    "extract_pairs",
    "lowercase_keys",
    "parse_timestamps",
    "strip_digits",
    "all_at_least",
    "connected_components",
    "count_duplicate_rows",
    "deduplicate_by",
    "distinct_values",
    "drop_columns",
    "drop_duplicate_rows",
    "duplicate_groups",
    "filter_all_at_least",
    "filter_equals",
    "grand_total",
    "group_count",
    "identity_counts",
    "left_merge",
    "merge_many",
    "move_column",
    "normalize_column_names",
    "padded_left_join",
    "rename_columns",
    "repeated_rows",
    "replace_from_lookup",
    "select_columns",
    "share_of_total",
]
