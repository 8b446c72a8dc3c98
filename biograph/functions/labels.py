"""Label, sign and tag expressions over node kinds and edge codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from biograph.schema import (
    ANATOMY_DOWN,
    ANATOMY_UP,
    COMPOUND_DOWN,
    COMPOUND_UP,
    DRUG_CODES,
    GENE_HIT_CODES,
    KNOWN_LABELS,
    OTHER_LABEL,
)


def graph_label(kind: Column, known: tuple[str, ...] = KNOWN_LABELS) -> Column:
    """The graph label of a node kind: the kind itself when it is one of the
    known kinds, compared exactly, else ``Other`` (null kinds included)."""
    return F.when(kind.isin(*known), kind).otherwise(F.lit(OTHER_LABEL))


def edge_sign(metaedge: Column) -> Column:
    """+1 for up-regulation codes, -1 for down-regulation codes, else null."""
    return (
        F.when(metaedge.isin(ANATOMY_UP, COMPOUND_UP), F.lit(1))
        .when(metaedge.isin(ANATOMY_DOWN, COMPOUND_DOWN), F.lit(-1))
        .cast("int")
    )


def edge_tag(metaedge: Column) -> Column:
    """'G' for a compound-gene code, 'D' for a compound-disease code, else null."""
    return F.when(metaedge.isin(*GENE_HIT_CODES), F.lit("G")).when(
        metaedge.isin(*DRUG_CODES), F.lit("D")
    )


def null_as_empty(c: Column) -> Column:
    """Replace null by the empty string."""
    return F.coalesce(c, F.lit(""))
