"""Reusable plan shapes: stack-and-aggregate, ordered ranks and company totals at scale."""

from haulkpi.operators.stack import stack_aggregate, blank_measures_on_null_keys, union_all
from haulkpi.operators.ordering import ordered_rank, rank_measures, top_k
from haulkpi.operators.scalars import with_totals
from haulkpi.operators.storage import ensure_checkpoint_dir, fresh_path, materialize, output_root

__all__ = ["union_all", "stack_aggregate", "blank_measures_on_null_keys", "ordered_rank", "rank_measures", "top_k", "with_totals",
           "ensure_checkpoint_dir", "fresh_path", "materialize", "output_root"]
