"""The stored disease profiles: built by a distributed join and aggregate,
replaced as a whole on every build, and read by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.operators.profiles import disease_profiles, lookup_profile
from biograph.sources.store import VersionedTable


def _write_sorted(df: DataFrame, path: str) -> None:
    # Range partitions and sorted files: an id lookup reads one file's footer
    # statistics and skips every other row group.
    (df.repartitionByRange("disease_id").sortWithinPartitions("disease_id")
     .write.mode("errorifexists").parquet(path))


class ProfileStore:
    """Versioned profile table; each build replaces all previous profiles,
    an empty build included, and a failed build leaves the last one readable."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)

    def build(self, nodes: DataFrame, edges: DataFrame, inputs: list[str] | None = None) -> str:
        return self.table.write(disease_profiles(nodes, edges), _write_sorted, inputs)

    def write(self, profiles: DataFrame) -> str:
        return self.table.write(profiles, writer=_write_sorted)

    def profiles(self) -> DataFrame | None:
        return self.table.read()

    def lookup(self, disease_id: str | None) -> DataFrame:
        profiles = self.profiles()
        if profiles is None:
            raise LookupError("no profiles have been built in this store")
        return lookup_profile(profiles, disease_id)
