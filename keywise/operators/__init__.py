"""Reusable DataFrame-in, DataFrame-out operators."""
from keywise.operators.cogroup import cogroup, cogroup_reduce
from keywise.operators.graph import components
from keywise.operators.keyed import best_row_per_key, copartition, max_per_key
from keywise.operators.layout import save_bucketed
from keywise.operators.sketches import frequent_items, quantiles
from keywise.operators.text_stats import text_stats
from keywise.operators.topk import Order, number_within_groups, running_maximum, running_totals, smallest_distinct, top_k, top_k_per_group

__all__ = [
    "cogroup",
    "cogroup_reduce",
    "components",
    "best_row_per_key",
    "copartition",
    "max_per_key",
    "save_bucketed",
    "frequent_items",
    "quantiles",
    "text_stats",
    "Order",
    "number_within_groups",
    "running_maximum",
    "running_totals",
    "smallest_distinct",
    "top_k",
    "top_k_per_group",
]
