"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from biograph.session import checkpoint_root


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet to a new folder that all executors share, and
    read from there: computed once, and safe from the loss of an executor."""
    path = f"{checkpoint_root(rows.sparkSession)}/corpus-{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
