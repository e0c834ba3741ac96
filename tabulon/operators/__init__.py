"""Operators that are more than one DataFrame call: top-k, latest version, graph rounds."""

from tabulon.operators.graph import connected_components, shortest_hops, weighted_rank
from tabulon.operators.latest import latest_per_key, merge_latest
from tabulon.operators.lineage import checkpoint_root, cut_lineage, job_folder
from tabulon.operators.ranking import preview, top_per_group, top_rows
from tabulon.operators.sets import common_rows, has_common_rows

__all__ = [
    "checkpoint_root",
    "common_rows",
    "connected_components",
    "cut_lineage",
    "has_common_rows",
    "job_folder",
    "latest_per_key",
    "merge_latest",
    "preview",
    "shortest_hops",
    "top_per_group",
    "top_rows",
    "weighted_rank",
]
