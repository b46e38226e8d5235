"""Reusable relational building blocks: aggregation, ranking, joins, dedup."""

from ledgerlens.operators.aggregate import count_by, labelled_total, mean_by, sum_by
from ledgerlens.operators.dedup import distinct_by
from ledgerlens.operators.joins import (
    bounded_broadcast,
    contract_counts,
    contract_transactions,
    has_at_most,
    hot_key_join,
    hot_keys,
    mark_members,
    route_by_cohort,
    salted_join,
)
from ledgerlens.operators.rank import top_k_ranked
from ledgerlens.operators.quantiles import nearest_rank_percentiles

__all__ = [
    "bounded_broadcast",
    "contract_counts",
    "contract_transactions",
    "count_by",
    "distinct_by",
    "has_at_most",
    "hot_key_join",
    "hot_keys",
    "labelled_total",
    "mark_members",
    "mean_by",
    "nearest_rank_percentiles",
    "route_by_cohort",
    "salted_join",
    "sum_by",
    "top_k_ranked",
]
