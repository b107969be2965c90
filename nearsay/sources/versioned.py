"""Versioned tables backed by immutable files.

Version n is written to a new subdirectory and committed by the empty marker file ``_commits/<n>/<subdir>.<first>``.
It covers versions ``first`` through n: only itself for an append, and all versions for a replace. A run that fails
before writing its marker leaves the table unchanged. Writes whose label is already committed are skipped, so retries
are idempotent. Markers are looked up by version, without listing the commit log. Concurrent writers are not supported.
"""

import hashlib
import logging
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from nearsay.sources.folders import Folder
from nearsay.sources.sinks import read_result, write_result

_log = logging.getLogger(__name__)


class VersionedTable:
    """A table made up of the latest ``replace`` and all later appends. ``schema`` is required only when it is empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        """Return the number of committed versions."""
        bound = 1
        while self._marker(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound),
            True,
            bound // 2,
            bound - 1,
            key=lambda version: not self._marker(version),
        )

    def live_folders(self) -> list[str]:
        """Return the directories in the current snapshot. The table's owner may delete other version directories."""
        return [path for path, _ in self._live()]

    def read(self) -> DataFrame:
        """Return the current snapshot, which is unaffected by later commits."""
        paths = self.live_folders()
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return read_result(self._spark, paths, self._schema)

    def append(
        self, df: DataFrame, label: str | None = None, checksum: int = 0
    ) -> None:
        """Append ``df``. If ``label`` is already committed, skip the write, or raise if its ``checksum`` differs."""
        self._commit(df, len(self), label, checksum)

    def replace(
        self, df: DataFrame, label: str | None = None, checksum: int = 0
    ) -> None:
        """Replace the table's contents with ``df``, with the same idempotency rules as :meth:`append`."""
        self._commit(df, 0, label, checksum)

    def compact(self, *sort_columns: str, fan_in: int = 8) -> None:
        """Compact the latest directories into one, sorted by ``sort_columns``, once ``fan_in`` are of similar size.

        Calling this after every append keeps both the live directory count and write amplification logarithmic.
        """
        live_dirs = self._live()
        spans = [len(versions) for _, versions in live_dirs]
        eligible_counts = [
            n
            for n in range(fan_in, len(live_dirs) + 1)
            if sum(spans[:n]) >= fan_in * spans[n - 1]
        ]
        if eligible_counts:
            to_compact = live_dirs[: eligible_counts[-1]]
            df = read_result(
                self._spark, [path for path, _ in to_compact], self._schema
            )
            self._commit(df.orderBy(*sort_columns), to_compact[-1][1].start)

    def _marker(self, version: int) -> str | None:
        return next(iter(self._folder.names(f"_commits/{version}/*")), None)

    def _live(self) -> list[tuple[str, range]]:
        """Return each live directory with the version range it covers, newest first."""
        live_dirs, end_version = [], len(self)
        while end_version:
            version_dir, first_version = self._marker(end_version - 1).split(".")
            live_dirs.append(
                (f"{self._path}/{version_dir}", range(int(first_version), end_version))
            )
            end_version = int(first_version)
        return live_dirs

    def _commit(
        self,
        df: DataFrame,
        first_version: int,
        label: str | None = None,
        checksum: int = 0,
    ) -> None:
        version = len(self)
        version_dir = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        attempts_dir = (
            f"_labels/{hashlib.sha256((label or version_dir).encode()).hexdigest()}"
        )
        for attempt in self._folder.names(f"{attempts_dir}/*"):
            prev_version, prev_dir, prev_checksum = attempt.split(".")
            if (self._marker(int(prev_version)) or "").startswith(prev_dir):
                if int(prev_checksum) != checksum:
                    raise ValueError(
                        f"{self._path} has taken in other rows as {label!r}; give these a new name"
                    )
                _log.warning(
                    "%s has taken in %r before, and skips it", self._path, label
                )
                return
        write_result(df, f"{self._path}/{version_dir}")
        if label:
            self._folder.touch(f"{attempts_dir}/{version}.{version_dir}.{checksum}")
        self._folder.touch(f"_commits/{version}/{version_dir}.{first_version}")


class KeyedTable(ABC):
    """A merge-on-read table with one row per key. Null is a valid key.

    A merge writes only the changed keys as a delta, which readers combine with the stored rows.
    Once ``fold_after`` deltas are pending, the next merge writes the compacted table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 16,
    ):
        self._table = VersionedTable(
            spark, path, StructType([*schema, StructField("_version", IntegerType())])
        )
        self._keys = list(keys)
        self._fold_after = fold_after

    @abstractmethod
    def _combine(self, column: str) -> str:
        """Return the SQL aggregate expression that combines ``column`` across the versions of a key."""

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        df = self._table.read()
        return (self._fold(df) if len(self._table) > 1 else df).drop("_version")

    def merge(
        self, changes: DataFrame, label: str | None = None, checksum: int = 0
    ) -> None:
        """Upsert ``changes``, which must have one row per key. The write is skipped if ``label`` is already committed."""
        changes = changes.withColumn("_version", F.lit(len(self._table)))
        if len(self._table.live_folders()) < self._fold_after:
            self._table.append(changes, label, checksum)
        else:
            self._table.replace(
                self._fold(self._table.read().unionByName(changes)), label, checksum
            )

    def _fold(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in {*self._keys, "_version"}
        ]
        agg_exprs = [
            F.expr(f"{self._combine(name)} AS {name}") for name in value_columns
        ]
        return df.groupBy(*self._keys).agg(
            *agg_exprs, F.max("_version").alias("_version")
        )


class TotalsTable(KeyedTable):
    """A keyed table that adds incoming values to the stored totals."""

    def _combine(self, column: str) -> str:
        return f"sum({column})"


class UpsertTable(KeyedTable):
    """A keyed table that keeps the latest values for each key."""

    def _combine(self, column: str) -> str:
        return f"max_by({column}, _version)"
