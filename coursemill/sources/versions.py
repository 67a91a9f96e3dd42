"""Version directories of a stored table. A version is committed once Spark writes its `_SUCCESS` marker.

00000001-snapshot.8-by-user_id    a full snapshot, here with eight buckets
00000002-changes-batch7           the tagged change set from one micro-batch or merge
00000018-folded-2                 the change sets from version 2 onward, compacted into one
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from coursemill.sources import files
from coursemill.sources.buckets import BucketSpec

SNAPSHOT = "snapshot"
CHANGES = "changes"
FOLDED = "folded"
_VERSION_DIR_PATTERN = re.compile(
    rf"(\d{{8}})-({SNAPSHOT}|{CHANGES}|{FOLDED})-?([^.]*)(?:\.(\d+)-by-(.+))?"
)


class Version(NamedTuple):
    folder: str
    number: int
    kind: str
    tag: str
    buckets: BucketSpec | None

    @property
    def since(self) -> int:
        """The earliest version number that this version covers."""
        return (
            int(self.tag)
            if self.kind == FOLDED
            else 0 if self.kind == SNAPSHOT else self.number
        )


@dataclass(frozen=True)
class VersionLog:
    """The version history of the table at `path`. Versions are always listed newest first."""

    spark: SparkSession
    path: str

    def current(self, before_tag: str | None = None) -> list[Version]:
        """Return the active versions, either now or just before the change set tagged `before_tag`."""
        active = []
        upper_bound = self.tagged(before_tag).number if before_tag else None
        for version in self._listed():
            if (
                upper_bound is None or version.number < upper_bound
            ) and self._is_complete(version):
                active.append(version)
                upper_bound = version.since
        return active

    def tagged(self, tag: str) -> Version | None:
        return next(
            (version for version in self.change_sets(tag) if version.tag == tag), None
        )

    def change_sets(self, prefix: str = "") -> Iterator[Version]:
        """Return the committed change sets whose tag starts with `prefix`, including those already compacted."""
        matches = (
            version
            for version in self._listed()
            if version.kind == CHANGES and version.tag.startswith(prefix)
        )
        return filter(self._is_complete, matches)

    def unfinished(self) -> list[str]:
        """Return the directory names of uncommitted versions left by interrupted writes."""
        return [
            version.folder.rpartition("/")[2]
            for version in self._listed()
            if not self._is_complete(version)
        ]

    def new(self, kind: str, tag: str, buckets: BucketSpec | None) -> Version:
        """Return the version to use for the next write."""
        number = max((version.number for version in self._listed()), default=0) + 1
        bucket_suffix = (
            f".{buckets.count}-by-{'-'.join(buckets.columns)}" if buckets else ""
        )
        name = "-".join(filter(None, [f"{number:08d}", kind, tag])) + bucket_suffix
        return Version(f"{self.path}/{name}", number, kind, tag, buckets)

    def _listed(self) -> Iterator[Version]:
        for match in filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                reversed(files.list_names(self.spark, self.path)),
            ),
        ):
            number, kind, tag, num_buckets, bucket_cols = match.groups()
            buckets = (
                BucketSpec(int(num_buckets), tuple(bucket_cols.split("-")))
                if num_buckets
                else None
            )
            yield Version(f"{self.path}/{match[0]}", int(number), kind, tag, buckets)

    def _is_complete(self, version: Version) -> bool:
        return files.exists(self.spark, f"{version.folder}/_SUCCESS")
