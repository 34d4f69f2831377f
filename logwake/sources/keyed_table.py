"""A Parquet table with one row per key, for jobs that update their results incrementally."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwake.options import OptionError
from logwake.sources.folders import list_matching_names, partition_values, write_bytes
from logwake.sources.tables import is_catalog_table

# Readers have two generations to finish before their files are overwritten.
_RETAINED_GENERATIONS = 3

# A slot is committed once it contains an empty marker file named with this prefix and the version.
_VERSION_MARKER_PREFIX = "_version_"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table on plain Parquet, where upserts write only the changed rows.

    Each upsert writes to the next ``generation=G/slot=S`` folder in a fixed-size ring buffer, so old versions do
    not accumulate. A key's current row is the one with the highest version. Current rows are never modified in
    place, so a failed upsert leaves the table intact and a retry only overwrites its own slot. The first version
    of each generation is a full snapshot, which limits the number of versions a read must merge.
    """

    folder: str
    keys: tuple[str, ...]
    versions_per_generation: int = 50

    def __post_init__(self) -> None:
        if is_catalog_table(self.folder):
            raise OptionError(
                f"this table must be a folder, such as ./{self.folder}, and not a catalog name"
            )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether at least one upsert has been committed."""
        return self._newest_version(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        version = self._newest_version(spark)
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        return self.merged(self._history(spark, version))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or replace the rows in ``changes``, one per key. Versions must be consecutive, starting at 0."""
        if version > 0 and version % self.versions_per_generation == 0:
            history = self._history(changes.sparkSession, version - 1)
            changes = self.merged(
                history.unionByName(changes.withColumn("version", F.lit(version)))
            )
        slot_path = self._folder_of(version)
        changes.withColumn("version", F.lit(version).cast("bigint")).write.mode(
            "overwrite"
        ).parquet(slot_path)
        write_bytes(
            changes.sparkSession, f"{slot_path}/{_VERSION_MARKER_PREFIX}{version}", b""
        )

    def before(self, version: int, like: DataFrame) -> DataFrame:
        """Return the snapshot before ``version``. For version 0, this is empty and has the schema of ``like``."""
        return (
            self.merged(self._history(like.sparkSession, version - 1))
            if version
            else like.limit(0)
        )

    def merged(self, history: DataFrame) -> DataFrame:
        """Deduplicate ``history`` by key, keeping the row with the highest version."""
        latest_row = F.max_by(
            F.struct(*history.drop("version").columns), F.col("version").cast("bigint")
        )
        return history.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")

    def _newest_version(self, spark: SparkSession) -> int | None:
        if not partition_values(spark, self.folder, "generation"):
            return None
        markers = list_matching_names(
            spark, f"{self.folder}/generation=*/slot=*/{_VERSION_MARKER_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_VERSION_MARKER_PREFIX)) for name in markers),
            default=None,
        )

    def _folder_of(self, version: int) -> str:
        generation, slot = divmod(version, self.versions_per_generation)
        return (
            f"{self.folder}/generation={generation % _RETAINED_GENERATIONS}/slot={slot}"
        )

    def _history(self, spark: SparkSession, version: int) -> DataFrame:
        snapshot_version = version - version % self.versions_per_generation
        return spark.read.parquet(
            *map(self._folder_of, range(snapshot_version, version + 1))
        )
