"""Reusable DataFrame operators: interval join, calendar blocks, skew-safe joins, components, rates and tabulation."""

from pretrial_analytics.operators.blocks import blocks_of_day, blocks_of_span
from pretrial_analytics.operators.components import connected_components
from pretrial_analytics.operators.differences import table_differences
from pretrial_analytics.operators.intervals import interval_join
from pretrial_analytics.operators.joins import (
    hot_key_salts,
    salted_left_join,
    salted_semi_join,
)
from pretrial_analytics.operators.rates import rate_factors
from pretrial_analytics.operators.tabulate import (
    append_totals,
    average_rank,
    distinct_histogram,
    entity_means,
    profile_columns,
    group_total,
    sort_rows,
    top_n_with_ties,
)

__all__ = [
    "append_totals",
    "average_rank",
    "blocks_of_day",
    "blocks_of_span",
    "connected_components",
    "distinct_histogram",
    "entity_means",
    "hot_key_salts",
    "interval_join",
    "profile_columns",
    "rate_factors",
    "salted_left_join",
    "salted_semi_join",
    "group_total",
    "sort_rows",
    "table_differences",
    "top_n_with_ties",
]
