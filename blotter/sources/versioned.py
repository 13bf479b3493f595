"""A versioned Parquet table that stays readable while being rewritten from its own data."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from blotter.operators.joins import join_lookup
from blotter.sources.storage import glob_paths, read_text_file, write_text_file
from blotter.sources.tables import write_parquet

_COMMIT_MANIFEST = "_COMMIT"


class VersionedTable:
    """A table of numbered Parquet directories whose latest commit manifest lists the active files.

    An interrupted write leaves a directory without a manifest, which readers ignore and the next
    commit overwrites. The manifest also lists the applied changes, so they are committed atomically
    with the data. Concurrent writers are not supported. Earlier versions are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> int:
        """Return the current version, or 0 before the first commit."""
        manifest_paths = glob_paths(self.spark, f"{self.path}/v*/{_COMMIT_MANIFEST}")
        return max((int(path.split("/")[-2][1:]) for path in manifest_paths), default=0)

    def applied_changes(self) -> list[str]:
        """Return the committed change IDs, oldest first."""
        return self._note()["changes"] if self.version() else []

    def files(self) -> list[str]:
        """List the active data files, relative to the table root. Other data files are obsolete."""
        return self._note()["files"]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, unaffected by later commits."""
        return self._read(self.files())

    def read_or_create(self, build_initial_df: Callable[[], DataFrame]) -> DataFrame:
        """Read the current version, first committing the initial data if the table is new."""
        return self.read() if self.version() else self.commit(build_initial_df())

    def commit(self, df: DataFrame, change_id: str | None = None) -> DataFrame:
        """Commit `df` as the next version and return the new snapshot."""
        return self._commit(df, [change_id] if change_id else [], kept_files=[])

    def rewrite(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the rows of files containing any of `keys` (copy-on-write).

        Finding those files scans only the key columns. Other files are retained as is, and any
        added columns are null for their rows. Commits the result and returns the full new snapshot.
        """
        file_col = substring_index("_metadata.file_path", "/", -2).alias("_file")
        matched_df = join_lookup(
            self.read().select(*keys.columns, file_col), keys, keys.columns, "semi"
        )
        touched_files = {
            name for (name,) in matched_df.select("_file").distinct().collect()
        }
        kept_files = [name for name in self.files() if name not in touched_files]
        return self._commit(
            transform(self._read(sorted(touched_files))), [], kept_files
        )

    def _commit(
        self, df: DataFrame, change_ids: list[str], kept_files: list[str]
    ) -> DataFrame:
        version_dir = self._folder(self.version() + 1)
        written_df = write_parquet(df, version_dir)
        manifest = {
            "changes": self.applied_changes() + change_ids,
            "schema": written_df.schema.jsonValue(),
            "files": kept_files
            + ["/".join(path.split("/")[-2:]) for path in written_df.inputFiles()],
        }
        write_text_file(
            self.spark, f"{version_dir}/{_COMMIT_MANIFEST}", json.dumps(manifest)
        )
        return self.read()

    def _read(self, files: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._note()["schema"]))
        return reader.parquet(*(f"{self.path}/{name}" for name in files))

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _note(self) -> dict:
        if not (version := self.version()):
            raise FileNotFoundError(f"No version has been committed in {self.path}")
        return json.loads(
            read_text_file(self.spark, f"{self._folder(version)}/{_COMMIT_MANIFEST}")
        )
