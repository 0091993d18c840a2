"""A versioned Parquet table that supports upserts and deletes by primary key.

Plain Parquet has no ``MERGE``, so this table uses merge-on-read: each version writes only its changed
rows as a new layer, and readers select the latest row per key. Every eighth version compacts the last
eight into one layer, every 64th the last 64, and so on. This keeps read and write amplification low
however long a stream runs. The directory of a superseded layer is reused once its retention period
expires, so no cleanup job is needed.

A version is committed by its metadata file, which is written last. A failed write therefore leaves
the previous version readable, and rewriting the same version is idempotent. Concurrent writers are
not supported. A DataFrame read from the table stays valid for the retention period, however many
versions follow, and always for at least two more versions.
"""

from __future__ import annotations

import itertools
import json
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbline.operators.lookup import MAX_BROADCAST_ROWS, MAX_IN_LIST_VALUES
from curbline.operators.rules import any_of
from curbline.sources import files

# Cluster window tables by day so that lookups can skip files for other days.
BY_WINDOW_DAY = "unix_seconds(window_start) div 86400"

COMPACTION_FAN_IN = 8
RETENTION = timedelta(minutes=15)

# Maximum number of cluster ranges in a lookup filter, which Parquet evaluates against each row group.
MAX_RANGES = 32


@dataclass(frozen=True)
class VersionMetadata:
    """Commit metadata for a table version.

    Attributes:
        layers: Maps each layer's directory to the first version it contains.
        facts: A few values the writer persists for use in its next write.
        retired: Maps superseded layer directories that readers may still use to the time they were retired.
    """

    number: int
    layers: dict[str, int]
    schema: dict[str, Any]
    facts: dict[str, Any]
    retired: dict[str, float] = field(default_factory=dict)


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ``ranges`` into at most ``MAX_RANGES`` covering ranges, splitting at the widest gaps."""
    gaps = sorted(
        (low - prev[1], i)
        for i, (prev, (low, _)) in enumerate(zip(ranges, ranges[1:]), 1)
    )
    splits = [
        0,
        *sorted(i for gap, i in gaps[1 - MAX_RANGES :] if gap > 1),
        len(ranges),
    ]
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(splits, splits[1:])
        if ranges
    ]


class VersionedTable:
    """A versioned table stored at ``path``, with ``keys`` as its primary key.

    ``cluster_by`` is a SQL expression over the keys that yields a non-null integer. Files are sorted by it,
    so ``lookup`` reads only the Parquet row groups that can contain the requested values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        cluster_by: str = "0",
        fold: int = COMPACTION_FAN_IN,
        retention: timedelta = RETENTION,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.cluster_by = cluster_by
        self.fold = fold
        self.retention = retention

    def latest(self, before: int | None = None) -> VersionMetadata | None:
        """Return the metadata of the latest version (below ``before``, if given), or None if there is none."""
        paths = {
            version: path
            for version, path in self._notes().items()
            if before is None or version < before
        }
        return self._version(paths[max(paths)]) if paths else None

    def facts(self, before: int | None = None) -> dict[str, Any]:
        """Return the ``facts`` committed with ``latest(before)``, or an empty dict if there is no such version."""
        metadata = self.latest(before)
        return metadata.facts if metadata else {}

    def read(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot at ``latest(before)``, falling back to an empty DataFrame with the schema of ``like``."""
        metadata = self.latest(before)
        if metadata:
            return self._current(
                self._stored(metadata, list(metadata.layers)), metadata
            )
        if like is None:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return like.limit(0)

    def lookup(
        self,
        probe_df: DataFrame,
        join_keys: Sequence[str],
        before: int | None = None,
        extent: Row | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``probe_df`` on ``join_keys``, using a null-safe semi join.

        If no version exists, return an empty DataFrame with the schema of ``probe_df``. Callers that know
        the probe's distinct ``clusters`` and ``size`` can pass them as ``extent`` to avoid a Spark job.
        """
        metadata = self.latest(before)
        if metadata is None:
            return probe_df.limit(0)
        keys_df = probe_df.select(*join_keys).distinct()
        bounds, size = (
            self._spans(keys_df)
            if extent is None
            else (zip(extent.clusters, extent.clusters), extent.size)
        )
        ranges = _coalesce_ranges(sorted(bounds))
        stored_df = self._stored(metadata, list(metadata.layers))
        pruned_df = stored_df.filter(
            any_of([F.col("_cluster").between(low, high) for low, high in ranges])
        )
        conditions = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
            for name in join_keys
        ]
        keys_df = (
            F.broadcast(keys_df) if size <= MAX_BROADCAST_ROWS else keys_df
        ).alias("wanted")
        return self._current(
            pruned_df.alias("stored").join(keys_df, conditions, "left_semi"), metadata
        )

    def replace(
        self, version: int, df: DataFrame, facts: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``df`` and commit it as ``version``."""
        self._write(version, self._stamped(df, version, live=True), {}, 0, facts)

    def upsert(
        self,
        version: int,
        df: DataFrame,
        deletes: DataFrame | None = None,
        facts: Mapping[str, Any] | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then upsert ``df``, and commit the result as ``version``."""
        previous = self.latest(before=version)
        if previous is None:
            self.replace(version, df, facts)
            return
        changes = self._stamped(df, version, live=True)
        if deletes is not None:
            tombstones = self._stamped(deletes.select(*self.keys), version, live=False)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        num_versions = 1
        while (version + 1) % (num_versions * self.fold) == 0:
            num_versions *= self.fold
        min_version = version + 1 - num_versions
        retained = {
            folder: start
            for folder, start in previous.layers.items()
            if start < min_version
        }
        if to_compact := [
            folder for folder in previous.layers if folder not in retained
        ]:
            changes = self._newest(
                changes.unionByName(self._stored(previous, to_compact)),
                keep_deletes=bool(retained),
            )
        self._write(version, changes, retained, min_version, facts)

    def _spans(self, keys: DataFrame) -> tuple[list[tuple[int, int]], int]:
        """Return a bounded list of ranges covering the cluster values of ``keys``, and the key count."""
        cluster = F.expr(self.cluster_by).cast("long")
        for shift_bits in itertools.count(0, 6):
            buckets = keys.groupBy(F.shiftright(cluster, shift_bits)).agg(
                F.min(cluster), F.max(cluster), F.count("*")
            )
            stats = buckets.take(MAX_IN_LIST_VALUES + 1)
            if len(stats) <= MAX_IN_LIST_VALUES:
                return [(low, high) for _, low, high, _ in stats], sum(
                    size for *_, size in stats
                )

    def _notes(self) -> dict[int, str]:
        paths = files.expand_glob(self.spark, f"{self.path}/slot-*/_version-*.json")
        return {int(re.search(r"(\d+)\.json$", path)[1]): path for path in paths}

    def _version(self, metadata_path: str) -> VersionMetadata:
        return VersionMetadata(
            **json.loads(files.read_metadata_file(self.spark, metadata_path))
        )

    def _stamped(self, df: DataFrame, version: int, live: bool) -> DataFrame:
        # Within a version, an upsert takes precedence over a tombstone for the same key.
        stamp = F.lit(2 * version + live).cast("long")
        cluster = F.expr(self.cluster_by).cast("long")
        return df.withColumns(
            {"_stamp": stamp, "_live": F.lit(live), "_cluster": cluster}
        )

    def _stored(self, metadata: VersionMetadata, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata.schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _newest(self, df: DataFrame, keep_deletes: bool = False) -> DataFrame:
        agg_exprs = [
            F.max_by(name, "_stamp").alias(name)
            for name in df.columns
            if name not in self.keys
        ]
        latest_df = df.groupBy(*self.keys).agg(*agg_exprs).select(*df.columns)
        return latest_df if keep_deletes else latest_df.filter("_live")

    def _current(self, df: DataFrame, metadata: VersionMetadata) -> DataFrame:
        return (self._newest(df) if len(metadata.layers) > 1 else df).drop(
            "_stamp", "_live", "_cluster"
        )

    def _write(
        self,
        version: int,
        df: DataFrame,
        retained: Mapping[str, int],
        min_version: int,
        facts: Mapping[str, Any] | None,
    ) -> None:
        commit_paths = self._notes()
        if commit_paths and version not in (max(commit_paths), max(commit_paths) + 1):
            raise ValueError(
                f"{self.path} is at version {max(commit_paths)} and cannot take version {version}"
            )
        recent = [
            self._version(commit_paths[prev])
            for prev in (version - 2, version - 1)
            if prev in commit_paths
        ]
        now, retired = time.time(), dict(recent[-1].retired) if recent else {}
        retired = {
            folder: ts
            for folder, ts in retired.items()
            if now - ts < self.retention.total_seconds()
        }
        in_use = {
            *retired,
            *(folder for metadata in recent for folder in metadata.layers),
        }
        free_slots = (
            f"slot-{slot}" for slot in itertools.count() if f"slot-{slot}" not in in_use
        )
        folder = (
            commit_paths[version].split("/")[-2]
            if version in commit_paths
            else next(free_slots)
        )
        df.sortWithinPartitions("_cluster").write.mode("overwrite").parquet(
            f"{self.path}/{folder}"
        )
        retired |= dict.fromkeys(
            recent[-1].layers.keys() - retained.keys() if recent else (), time.time()
        )
        commit = VersionMetadata(
            version,
            {**retained, folder: min_version},
            df.schema.jsonValue(),
            dict(facts or {}),
            retired,
        )
        files.write_metadata_file(
            self.spark,
            f"{self.path}/{folder}/_version-{version}.json",
            json.dumps(asdict(commit)),
        )
