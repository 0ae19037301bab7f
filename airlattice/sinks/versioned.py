"""A versioned Parquet table with atomic, idempotent commits."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from airlattice import storage
from airlattice.session import SKEW_JOIN_SETTINGS, unless_set
from airlattice.sinks.tables import append_table, rebalance
from airlattice.sources.tables import empty_frame
from airlattice.workspace import broadcast_if_small, collect_bounded, locate

_SLICE_COLUMN = "slice"


@dataclass
class VersionedTable:
    """A copy-on-write table with one partition (slice) per combination of the integer or date `slice_by` columns.

    A commit writes the affected partitions to a new folder, then publishes a small manifest that records
    the commit id and the current path of every partition. A job that fails before publishing leaves the table
    unchanged, and a commit whose id is already recorded is skipped. Only one job may write at a time.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    slice_by: Sequence[str]

    def __post_init__(self) -> None:
        self.folder = locate(self.spark, self.folder)

    def read(self) -> DataFrame:
        return self._read(self._current().values())

    def has(self, commit_id: str) -> bool:
        return any(
            name.partition("-")[2] == self._version_suffix(commit_id)
            for name in self._versions()
        )

    def replace(self, df: DataFrame, commit_id: str) -> None:
        """Overwrite the entire table with `df`."""
        if not self.has(commit_id):
            self._commit(df, {}, commit_id)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        commit_id: str,
    ) -> None:
        """Rewrite the partitions present in `affected_df` by applying `transform` to their existing rows."""
        if self.has(commit_id):
            return
        unchanged_paths = self._current()
        partitions = list(unchanged_paths)
        if partitions and self.slice_by:
            partitions_df = (
                affected_df.select(self._slice())
                .where(col(_SLICE_COLUMN).isin(partitions))
                .distinct()
            )
            partitions = [
                name
                for (name,) in collect_bounded(
                    partitions_df, "table slices", len(partitions)
                )
            ]
        stale_paths = [unchanged_paths.pop(name) for name in partitions]
        self._commit(transform(self._read(stale_paths)), unchanged_paths, commit_id)

    def upsert(self, source_df: DataFrame, key: Sequence[str], commit_id: str) -> None:
        """Replace all existing rows that match `source_df` on a non-null `key`, and insert the unmatched source rows."""
        self.merge(source_df, key, lambda _matched_df: source_df, commit_id)

    def merge(
        self,
        source_df: DataFrame,
        key: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        commit_id: str,
    ) -> None:
        """Like `upsert`, but pass the matched existing rows to `resolve` and write its result in their place."""
        if self.has(commit_id):
            return
        key, keys_df, affected_df = (
            list(key),
            source_df.select(*key),
            source_df.select(*self.slice_by),
        )
        if not set(self.slice_by) <= set(key):
            # The merge key does not determine the partition, so a matching row could be in any of them.
            keys_df = broadcast_if_small(keys_df)
            affected_df = (
                self.read()
                .join(keys_df, key, "left_semi")
                .select(*self.slice_by)
                .unionByName(affected_df)
            )

        def apply_merge(target_df: DataFrame) -> DataFrame:
            return target_df.join(keys_df, key, "left_anti").unionByName(
                resolve(target_df.join(keys_df, key, "left_semi"))
            )

        self.rewrite(affected_df, apply_merge, commit_id)

    def superseded(self) -> list[str]:
        """List folders unreferenced by the current version. They are safe to delete once no reader or writer is active."""
        active_paths = set(self._current().values())
        path_maps = (
            self._slices_in(f"data/{entry.base_name}")
            for entry in storage.entries(f"{self.folder}/data")
        )
        return sorted(
            f"{self.folder}/{path}"
            for paths in path_maps
            for path in paths.values()
            if path not in active_paths
        )

    def _slice(self) -> Column:
        values = (
            coalesce(col(name).cast("string"), lit("null")) for name in self.slice_by
        )
        return (concat_ws("_", *values) if self.slice_by else lit("all")).alias(
            _SLICE_COLUMN
        )

    def _slices_in(self, data: str) -> dict[str, str]:
        folders = (
            entry.base_name for entry in storage.entries(f"{self.folder}/{data}")
        )
        return {
            name.partition("=")[2]: f"{data}/{name}"
            for name in folders
            if name.startswith(f"{_SLICE_COLUMN}=")
        }

    @staticmethod
    def _version_suffix(commit_id: str) -> str:
        return commit_id.replace("%", "%25").replace("/", "%2F") + ".json"

    def _versions(self) -> list[str]:
        files = storage.entries(f"{self.folder}/versions")
        return sorted(file.base_name for file in files if file.extension == "json")

    def _current(self) -> dict[str, str]:
        versions = self._versions()
        if not versions:
            return {}
        with storage.open_file(f"{self.folder}/versions/{versions[-1]}") as manifest:
            return json.load(manifest)

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.folder}/{path}" for path in paths))

    def _commit(
        self, df: DataFrame, unchanged_paths: dict[str, str], commit_id: str
    ) -> None:
        data = f"data/{uuid.uuid4().hex}"
        output_df = df.select(*self.schema.names, self._slice())
        with unless_set(self.spark, SKEW_JOIN_SETTINGS):
            append_table(
                rebalance(output_df, [_SLICE_COLUMN]),
                f"{self.folder}/{data}",
                [_SLICE_COLUMN],
            )
        if not storage.exists(f"{self.folder}/{data}"):
            raise storage.StorageError(
                f"Spark has written {self.folder}/{data}, but it cannot be seen from here."
            )
        written_paths = self._slices_in(data)
        if undeclared_partitions := sorted(
            written_paths.keys() & unchanged_paths.keys()
        ):
            raise ValueError(
                f"Change {commit_id} has rows for slices that it did not declare: {undeclared_partitions}"
            )
        manifest_name = (
            f"{len(self._versions()):010d}-{self._version_suffix(commit_id)}"
        )
        with storage.AtomicFileWriter(
            f"{self.folder}/versions"
        ) as writer, writer.create(manifest_name) as manifest:
            manifest.write(
                json.dumps(
                    unchanged_paths | written_paths, indent=1, sort_keys=True
                ).encode()
            )
