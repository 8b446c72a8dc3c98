"""Column expressions: labels, signs, tags, text splitting and formatting."""

from biograph.functions.labels import edge_sign, edge_tag, graph_label, null_as_empty
from biograph.functions.text import (
    fixed_width,
    join_names,
    split_tab_fields,
    split_tsv_fields,
    strip_one_cr,
)

__all__ = [
    "edge_sign",
    "edge_tag",
    "fixed_width",
    "graph_label",
    "join_names",
    "null_as_empty",
    "split_tab_fields",
    "split_tsv_fields",
    "strip_one_cr",
]
