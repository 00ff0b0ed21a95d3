"""Datasets published as complete versions, without moving a data file.

Each publish writes a folder of its own, ``<root>/_versions/<version>``.  It becomes current
when an empty file ``<root>/_published/<number>.<version>`` is created after it: one request on
an object store, and a name that readers find whole or not at all.  A publish that stops
earlier leaves a folder that no reader looks at.  Earlier versions stay, so readers that
began before can finish, and :func:`go_back` only adds another such file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakezones import storage
from lakezones.sinks.files import write_partitioned


def published(spark: SparkSession, root: str) -> list[str]:
    """The versions that were current, in turn; the last one is now.

    Of two publishes at the same moment both are listed, and all readers agree on the order.
    """
    names = storage.names(spark, f"{root}/_published")
    return [name.split(".")[1] for name in sorted(names)]


def version_path(root: str, version: str) -> str:
    return f"{root}/_versions/{version}"


def current_path(spark: SparkSession, root: str) -> str:
    """The folder to read: the current version's, or ``root`` itself where none was published."""
    versions = published(spark, root)
    return version_path(root, versions[-1]) if versions else root


def _make_current(spark: SparkSession, root: str, version: str) -> None:
    number = len(published(spark, root)) + 1
    storage.write_text(spark, f"{root}/_published/{number:09d}.{version}", "")


def publish(df: DataFrame, root: str, keys: list[str], on_written: Callable[[str], None] | None = None,
            rows_per_file: int | None = None) -> tuple[str, int]:
    """Write ``df`` partitioned by ``keys`` as a new version and make it current: (version, rows).

    ``df`` may read the version that it replaces.  ``on_written`` is called with the new
    folder once the data is complete and before readers see it, to check or to refuse it.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    rows = write_partitioned(df, version_path(root, version), keys, rows_per_file=rows_per_file)
    if on_written:
        on_written(version_path(root, version))
    _make_current(spark, root, version)
    return version, rows


def go_back(spark: SparkSession, root: str) -> str:
    """Make the version current that the present one replaced when it was first published.

    Called again, it goes back further.
    """
    versions = published(spark, root)
    first = versions.index(versions[-1]) if versions else 0
    if not first:
        raise LookupError(f"no version before the current one in {root}")
    _make_current(spark, root, versions[first - 1])
    return versions[first - 1]
