"""Versioned tables with one atomically committed version per delivery or micro-batch."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwatch import files, settings
from tillwatch.operators.lookup import join_null_safe, lookup_join
from tillwatch.operators.ranking import first_per_key
from tillwatch.operators.staging import StagedDataFrame, stage
from tillwatch.sources.sinks import PARQUET_OPTIONS, SUCCESS_MARKER

VERSION_COLUMN = "version_no"


class Versions:
    """A Parquet table with one ``version_no=<n>`` directory per version.

    A version is committed once Spark writes its success marker, so readers never see partial
    writes. Committed versions are never rewritten, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._numbered = StructType(
            [StructField(VERSION_COLUMN, LongType()), *self._schema]
        )
        self._written_here: set[int] = set()

    def numbers(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        markers = files.glob_paths(
            self._spark, f"{self._path}/{VERSION_COLUMN}=*/{SUCCESS_MARKER}"
        )
        versions = (
            int(re.search(rf"=(\d+)/{SUCCESS_MARKER}$", marker)[1])
            for marker in markers
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def newest(self, before: int | None = None) -> int:
        """Return the latest version in ``numbers(before)``, or raise ``LookupError`` if empty."""
        versions = self.numbers(before)
        if not versions:
            raise LookupError(f"{self._path} has no complete version")
        return versions[-1]

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return files.exists(self._spark, f"{self._folder(version)}/{SUCCESS_MARKER}")

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version, overwriting any partial attempt. No-op if it is already committed."""
        if self.has(version):
            return
        writer = df.to(self._schema).write.options(**PARQUET_OPTIONS)
        writer.parquet(self._folder(version), mode="overwrite")
        self._written_here.add(version)

    def supersede(self, version: int, df: DataFrame) -> None:
        """Write a state snapshot and expire older ones, retaining the previous one for replay."""
        self.write(version, df)
        self.retire(before=version - 1)

    def retire(self, before: int) -> None:
        """Delete versions below ``before``, but only those written by this instance."""
        for version in sorted(v for v in self._written_here if v < before):
            files.remove(self._spark, self._folder(version))
            self._written_here.remove(version)

    def read_numbered(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed ones, including the ``version_no`` column."""
        paths = [
            self._folder(v) for v in (self.numbers() if versions is None else versions)
        ]
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._numbered
            )
            return self._spark.range(1).select(*nulls).limit(0)
        reader = self._spark.read.schema(self._numbered).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._numbered.names)

    def read(self, version: int) -> DataFrame:
        """Read a single version, or raise ``LookupError`` if it is not committed."""
        if not self.has(version):
            raise LookupError(f"{self._path} has no complete version {version}")
        return self.read_numbered([version]).drop(VERSION_COLUMN)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of committed versions, for append-only tables."""
        return self.read_numbered(self.numbers(before)).drop(VERSION_COLUMN)

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, for tables where each version is a full snapshot."""
        has_previous = before is not None and self.has(before - 1)
        versions = [before - 1] if has_previous else self.numbers(before)[-1:]
        return self.read_numbered(versions).drop(VERSION_COLUMN)

    def _folder(self, version: int) -> str:
        return f"{self._path}/{VERSION_COLUMN}={version}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each version stores only changed rows.

    Every ``full_every``-th version is a full snapshot, which limits the versions merged on read.
    """

    def __init__(self, table: Versions, key: str, full_every: int = 20):
        self._versions = table
        self._key = key
        self._full_every = full_every

    def upsert(self, version: int, updates_df: DataFrame) -> None:
        """Upsert new or changed rows. Version numbers must be consecutive, starting at 0."""
        if version and version % self._full_every == 0:
            versioned_df = updates_df.withColumn(VERSION_COLUMN, F.lit(version))
            updates_df = self._newest(
                self._stored(before=version).unionByName(versioned_df)
            )
        self._versions.write(version, updates_df)
        self._versions.retire(before=self._last_full(before=version))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(
            self._stored(before=max(self._versions.numbers(), default=-1) + 1)
        )

    def rows_of(self, keys: DataFrame | StagedDataFrame, before: int) -> DataFrame:
        """Return the latest row for each of ``keys`` among the versions below ``before``."""
        df = self._stored(before)
        staged_keys = stage(keys)
        if staged_keys.row_count <= settings.get_max_rows_per_task(df.sparkSession):
            return self._newest(lookup_join(df, staged_keys, [self._key], "semi"))
        # Broadcasting would collect too many keys in one process. Each key has at most one row per
        # version, so the shuffle is balanced without salting.
        return self._newest(
            join_null_safe(df, staged_keys.rows.hint("merge"), [self._key], "semi")
        )

    def _last_full(self, before: int) -> int:
        return max(0, before - 1) // self._full_every * self._full_every

    def _stored(self, before: int) -> DataFrame:
        return self._versions.read_numbered(range(self._last_full(before), before))

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, [self._key], [F.desc(VERSION_COLUMN)]).drop(
            VERSION_COLUMN
        )
