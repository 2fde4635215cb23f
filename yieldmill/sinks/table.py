"""Parquet tables with atomic commits, for clusters without a transactional table format.

Every write goes to a new folder under `data/` and becomes visible only once a manifest under `versions/` references
it. A job that fails partway therefore leaves the previous version intact. A manifest lists the segments of each
partition, so write cost scales with the size of the change, not the table. Concurrent writers are not supported.
Folders that the latest manifest does not reference are `superseded`; cleaning them up is left to the operator.
"""

import json
import logging
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType

from yieldmill.operators.latest import latest_per_key
from yieldmill.plans import files
from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.joins import fits_broadcast, null_safe_join, estimate_plan_bytes
from yieldmill.plans.lineage import union_all

logger = logging.getLogger(__name__)

# Above this count, a partition's newest segments are compacted into one. Compaction changes the layout, never the data.
MAX_SEGMENTS = 16

_VERSION = "_version"
_IS_LIVE = "_is_live"
_PARTITION = "_partition"
_BYTES_PER_STORED_KEY = 8

RowFilter = Callable[[DataFrame], DataFrame]

# Maps each partition subfolder ('' if unpartitioned) to its segments, oldest first. A segment is its folder under
# `data/` and the number of writes compacted into it.
Layout = dict[str, list[tuple[str, int]]]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class StoredTable:
    """A versioned table in `folder` with `keys` as its primary key; append-only if there are no keys.

    When two rows share a key, the one with greater values in the `precedence` columns is kept, with ties going to
    the later write. `partition_by` is a SQL expression, over the keys if there are any, that evaluates to an integer
    in a small range. All three are stored in the manifest, so a reader needs only the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        precedence: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = files.validate_folder(folder)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() is not None

    def note(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit, such as a source's high-water mark."""
        manifest = self._newest()
        return manifest["note"] if manifest else {}

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that `rows` would be written to."""
        return {
            partition_id
            for (partition_id,) in rows.selectExpr(self.partition_by)
            .distinct()
            .collect()
        }

    def read(
        self,
        key_filter: RowFilter = _identity,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or some of its partitions. `key_filter` is applied before changes are merged."""
        manifest = self._newest()
        if manifest is None:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        layout = manifest["layout"]
        if partitions is not None:
            layout = {
                name: segments
                for name, segments in layout.items()
                if int(name.partition("=")[2]) in partitions
            }
        return _filter_live_rows(self._resolve(manifest, layout, key_filter))

    def superseded(self) -> list[str]:
        """List unreferenced data folders from old versions and aborted writes. Only in-flight readers may need them."""
        manifest = self._newest()
        if manifest is None:
            return []
        referenced = {
            name for segments in manifest["layout"].values() for name, _ in segments
        }
        # A folder with a higher version number may belong to a write in progress.
        return [
            f"{self.folder}/data/{name}"
            for name in files.list_names(self.spark, f"{self.folder}/data")
            if name not in referenced
            and int(name.partition("-")[0]) <= manifest["number"]
        ]

    def replace(
        self,
        rows: DataFrame,
        before_commit: Callable[[DataFrame], None] | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. `before_commit` receives the staged rows and can abort by raising."""
        previous_manifest = self._newest()
        version = previous_manifest["number"] + 1 if previous_manifest else 1
        name, partitions = self._write(rows, version)
        layout = {partition: [(name, 1)] for partition in partitions}
        manifest = {
            "number": version,
            "schema": rows.schema.toNullable().jsonValue(),
            **self._rules(),
            "layout": layout,
        }
        if before_commit:
            before_commit(_filter_live_rows(self._resolve(manifest, layout)))
        self._commit(manifest, note)

    def merge(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically delete the keys in `delete` and then upsert `rows`, which must be unique by key."""
        if delete is not None and (self.precedence or not self.keys):
            raise ValueError("only a table with keys and without precedence can delete")
        manifest = self._newest()
        if manifest is None:
            self.replace(rows, note=note)
            return
        if (
            stored_rules := {rule: manifest[rule] for rule in self._rules()}
        ) != self._rules():
            raise ValueError(
                f"the table in {self.folder} has the keys and rules {stored_rules}, not {self._rules()}"
            )
        changes_df = rows.to(StructType.fromJson(manifest["schema"])).withColumn(
            _IS_LIVE, lit(True)
        )
        if delete is not None:
            changes_df = union_all(
                [changes_df, delete.select(*self.keys, lit(False).alias(_IS_LIVE))]
            )
        manifest["number"] += 1
        name, partitions = self._write(
            changes_df.withColumn(_VERSION, lit(manifest["number"])), manifest["number"]
        )
        for partition in partitions:
            manifest["layout"].setdefault(partition, []).append((name, 1))
        self._fold(manifest)
        self._commit(manifest, note)

    def _fold(self, manifest: dict) -> None:
        """Compact the newest segments of each partition that exceeds `MAX_SEGMENTS`.

        Compaction starts at the first segment with no more writes than all later ones combined, or else takes the
        last two. Segments thus double before they are rewritten, so write amplification is about log(writes).
        """
        to_compact: Layout = {}
        for partition, segments in manifest["layout"].items():
            if len(segments) > MAX_SEGMENTS:
                write_counts = [n_writes for _, n_writes in segments]
                start = next(
                    (
                        i
                        for i, count in enumerate(write_counts)
                        if count <= sum(write_counts[i + 1 :])
                    ),
                    -2,
                )
                to_compact[partition], segments[start:] = segments[start:], []
        if to_compact:
            name, partitions = self._write(
                self._resolve(manifest, to_compact), manifest["number"]
            )
            for partition in partitions:
                manifest["layout"][partition].append(
                    (name, sum(n_writes for _, n_writes in to_compact[partition]))
                )

    def _resolve(
        self, manifest: dict, layout: Layout, key_filter: RowFilter = _identity
    ) -> DataFrame:
        """Deduplicate the segments by key, keeping tombstones and avoiding a full shuffle of the base segments."""
        keys = manifest["keys"]
        precedence = manifest["precedence"]
        if not keys or all(len(segments) == 1 for segments in layout.values()):
            return key_filter(self._scan(manifest, layout, slice(None)))
        delta_df = self._scan(manifest, layout, slice(1, None))
        base_df = key_filter(self._scan(manifest, layout, slice(1)))
        changes_df = key_filter(delta_df)
        if precedence or not fits_broadcast(delta_df.select(*keys)):
            maybe_changed = bloom_might_contain(
                delta_df.select(*keys),
                estimate_plan_bytes(delta_df) // _BYTES_PER_STORED_KEY,
                *keys,
            )
            unchanged_df = base_df.filter(~maybe_changed)
            changes_df = changes_df.unionByName(base_df.filter(maybe_changed))
        else:
            unchanged_df = null_safe_join(
                base_df, broadcast(delta_df.select(*keys)), keys, "anti"
            )
        return unchanged_df.unionByName(
            latest_per_key(changes_df, keys, [*precedence, _VERSION, _IS_LIVE])
        )

    def _scan(self, manifest: dict, layout: Layout, segment_slice: slice) -> DataFrame:
        schema = (
            StructType.fromJson(manifest["schema"])
            .add(_VERSION, "integer")
            .add(_IS_LIVE, "boolean")
        )
        paths = (
            f"{self.folder}/data/{name}/{part}"
            for part in layout
            for name, _ in layout[part][segment_slice]
        )
        return self.spark.read.schema(schema).parquet(*map(files.literal, paths))

    def _write(self, rows: DataFrame, number: int) -> tuple[str, list[str]]:
        """Write `rows` to a new data folder and return its name and partition subfolders."""
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.folder}/data/{name}"
        if self.partition_by is None:
            rows.write.parquet(path)
            return name, [""]
        rebalanced_df = rows.withColumn(_PARTITION, expr(self.partition_by)).hint(
            "rebalance", _PARTITION
        )
        rebalanced_df.write.partitionBy(_PARTITION).parquet(path)
        return name, [
            entry
            for entry in files.list_names(self.spark, path)
            if entry.startswith(_PARTITION)
        ]

    def _rules(self) -> dict[str, Any]:
        return {
            "keys": self.keys,
            "precedence": self.precedence,
            "partition_by": self.partition_by,
        }

    def _commit(self, manifest: dict, note: Mapping[str, Any] | None) -> None:
        payload = json.dumps({**manifest, "note": dict(note or {})})
        versions_dir = f"{self.folder}/versions"
        temp_path = f"{versions_dir}/{uuid.uuid4().hex}.draft"
        files.write_text_atomically(
            self.spark,
            f"{versions_dir}/{manifest['number']:010d}.json",
            payload,
            temp_path,
        )
        logger.info("%s is now at version %d", self.folder, manifest["number"])

    def _newest(self) -> dict | None:
        path = files.find_last_match(self.spark, f"{self.folder}/versions", "*.json")
        return json.loads(files.read_text(self.spark, path)) if path else None


def _filter_live_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(f"{_IS_LIVE} IS NOT FALSE").drop(_VERSION, _IS_LIVE)
