"""Crash-safe Parquet overwrites: after an interrupted write, readers see either all old or all new data.

New rows are fully staged before any old file is deleted. Only the commit, or *swap*, takes several steps, so it
is journaled in a manifest (``note.json``) under ``_swaps`` next to the table. While a swap is open, readers get
the new rows from staging, and the next writer completes the swap. At all other times a table is plain Parquet.

A writer deletes its own manifest and staged data. Those of a crashed run are marked as closed and left in place.
"""

import json
import uuid
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hazeline.sources import folders
from hazeline.sources.folders import list_names

_NOTE = "note.json"
_CLOSED = "_closed"
_DAMAGED = "_damaged"
_DYNAMIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@dataclass(frozen=True)
class TableFolder:
    """The storage location of a table. Assumes a single writer at a time."""

    spark: SparkSession
    path: str

    def is_written(self) -> bool:
        return bool(self._entries(self.path) or self.content())

    def content(self) -> dict[str, str]:
        """Map the table's file or partition names to their locations, accounting for interrupted swaps."""
        entries = self._entries(self.path)
        for swap_path, manifest in self._open_swaps().items():
            if self._is_damaged(swap_path):
                raise RuntimeError(
                    f"the file system refused to move partitions of {self.path}; replace the table"
                )
            if "files" not in manifest:
                return self._entries(f"{swap_path}/rows")
            staged, obsolete = self._outstanding(manifest) or ({}, ())
            entries = {
                name: location
                for name, location in entries.items()
                if name not in obsolete
            } | staged
        return entries

    def locations(self) -> list[str]:
        """Return the paths to scan to read the whole table."""
        return list(self.content().values()) if self._open_swaps() else [self.path]

    def overwrite(
        self,
        df: DataFrame,
        apply_layout: Callable[[DataFrame], DataFrame] = lambda staged_df: staged_df,
    ) -> None:
        """Overwrite an unpartitioned table from a fully staged copy of ``df``, which ``apply_layout`` may reorder."""
        self.finish_swaps(df.limit(0))
        swap_path = self._new_swap()
        try:
            df.write.parquet(f"{swap_path}/rows")
        except Exception:
            self._discard(swap_path)
            raise
        if not folders.move_if_absent(self.spark, f"{swap_path}/rows", self.path):
            folders.write_file(self.spark, f"{swap_path}/{_NOTE}", b"{}")
            staged_df = self.spark.read.schema(df.schema).parquet(f"{swap_path}/rows")
            apply_layout(staged_df).write.parquet(self.path, mode="overwrite")
        self._discard(swap_path)

    def overwrite_partitions(
        self,
        writer: DataFrameWriter,
        partitions: Collection[str] | None,
        empty_df: DataFrame,
    ) -> None:
        """Dynamically overwrite the given partitions, or all if ``None``. ``empty_df`` supplies the schema."""
        self.finish_swaps(empty_df)
        damaged_swaps = self._open_swaps()
        existing = self._entries(self.path)
        files = {
            name: sorted(self._entries(existing[name]))
            for name in existing
            if partitions is None or name in partitions
        }
        swap_path = self._new_swap()
        manifest = {"names": sorted(existing), "files": files}
        folders.write_file(
            self.spark, f"{swap_path}/{_NOTE}", json.dumps(manifest).encode()
        )
        try:
            writer.options(**_DYNAMIC_OVERWRITE_OPTIONS).parquet(
                self.path, mode="overwrite"
            )
        except Exception:
            if (outstanding := self._outstanding(manifest)) is None:
                self._discard(swap_path)
            elif not outstanding[0]:
                # Spark began the swap, failed, and deleted the partitions that were still staged.
                folders.write_file(self.spark, f"{swap_path}/{_DAMAGED}")
            raise
        self._complete(manifest, empty_df, began=True)
        self._discard(swap_path)
        for damaged_path in damaged_swaps if partitions is None else ():
            folders.write_file(self.spark, f"{damaged_path}/{_CLOSED}")

    def finish_swaps(self, empty_df: DataFrame) -> None:
        """Complete the swaps left open by a crashed writer. Safe to interrupt and retry."""
        for swap_path, manifest in self._open_swaps().items():
            if self._is_damaged(swap_path):
                continue
            if "files" in manifest:
                self._complete(manifest, empty_df)
            else:
                self.spark.read.parquet(f"{swap_path}/rows").write.parquet(
                    self.path, mode="overwrite"
                )
            for folder in dict.fromkeys([*self._stagings(), swap_path]):
                folders.write_file(self.spark, f"{folder}/{_CLOSED}")

    def _complete(
        self, manifest: dict, empty_df: DataFrame, began: bool = False
    ) -> None:
        """Commit the staged partitions, and truncate those that Spark skipped because they received no rows."""
        staged, obsolete = self._outstanding(manifest, began) or ({}, ())
        for name in {*staged, *obsolete}:
            partition_df = (
                self.spark.read.parquet(staged[name]) if name in staged else empty_df
            )
            partition_df.write.parquet(f"{self.path}/{name}", mode="overwrite")

    def _outstanding(
        self, manifest: dict, began: bool = False
    ) -> tuple[dict[str, str], list[str]] | None:
        """Return the new partitions in Spark's staging folder, and the partitions that still have old files.

        Return ``None`` if there is no sign that the swap began, in which case the old table remains valid.
        """
        staged = {
            name: location
            for staging_path in self._stagings()
            for name, location in self._entries(staging_path).items()
        }
        added = self._entries(self.path).keys() - manifest["names"]
        current_files = {
            name: sorted(self._entries(f"{self.path}/{name}"))
            for name in manifest["files"]
        }
        if not (began or staged or added or current_files != manifest["files"]):
            return None
        return staged, [
            name
            for name, old_files in manifest["files"].items()
            if not set(old_files).isdisjoint(current_files[name])
        ]

    def _stagings(self) -> list[str]:
        """List Spark's dynamic overwrite staging folders that are fully written but not marked as closed."""
        staging_paths = (
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path, ".spark-staging*")
        )
        return [
            folder
            for folder in staging_paths
            if list_names(self.spark, folder) & {"_SUCCESS", _CLOSED} == {"_SUCCESS"}
        ]

    def _open_swaps(self) -> dict[str, dict]:
        """Map open swap folders to manifests. An external overwrite has none, so its staging folder is used instead."""
        manifests = {}
        for swap_path in (
            f"{self._journal}/{name}" for name in list_names(self.spark, self._journal)
        ):
            if list_names(self.spark, swap_path) & {_NOTE, _CLOSED} == {_NOTE}:
                # A truncated manifest means that the swap never began.
                with suppress(json.JSONDecodeError):
                    manifests[swap_path] = json.loads(
                        folders.read_file(self.spark, f"{swap_path}/{_NOTE}")
                    )
        return manifests or {
            staging_path: {"names": [], "files": {}}
            for staging_path in self._stagings()[:1]
        }

    def _is_damaged(self, swap_path: str) -> bool:
        return _DAMAGED in list_names(self.spark, swap_path)

    def _new_swap(self) -> str:
        return f"{self._journal}/{uuid.uuid4().hex}"

    def _discard(self, swap_path: str) -> None:
        """Delete a folder from ``_new_swap``, manifest first so that readers never use a partial copy."""
        folders.remove_temp_path(self.spark, f"{swap_path}/{_NOTE}")
        folders.remove_temp_path(self.spark, swap_path)

    def _entries(self, folder: str) -> dict[str, str]:
        """Map a folder's file and partition names to paths, excluding marker files and unfinished writes."""
        return {
            name: f"{folder}/{name}"
            for name in list_names(self.spark, folder)
            if not name.startswith((".", "_"))
        }

    @property
    def _journal(self) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_swaps/{name}"
