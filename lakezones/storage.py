"""Lake layout, path qualification and the overlap guard.

Paths go through Hadoop's FileSystem API, so the same code runs on local disk,
HDFS and S3-compatible stores.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakezones.session import shared_dir


@dataclass(frozen=True)
class Lake:
    """A lake root with its three zones as sub-folders (or explicit zone roots)."""

    root: str
    raw_root: str | None = None
    silver_root: str | None = None
    gold_root: str | None = None

    def _zone(self, zone: str, override: str | None) -> str:
        return (override or f"{self.root.rstrip('/')}/{zone}").rstrip("/")

    def raw(self, dataset: str, batch: str | int | None = None) -> str:
        base = f"{self._zone('raw', self.raw_root)}/{dataset}"
        return base if batch is None else f"{base}/{batch}"

    def silver(self, dataset: str, batch: str | int | None = None) -> str:
        base = f"{self._zone('silver', self.silver_root)}/{dataset}"
        return base if batch is None else f"{base}/{batch}"

    def gold(self, dataset: str) -> str:
        return f"{self._zone('gold', self.gold_root)}/{dataset}"

    def state(self, name: str) -> str:
        """Bookkeeping (stage markers, audits, ledgers) beside the zones."""
        return f"{self.root.rstrip('/')}/_lake/{name}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme, authority, normalised segments)."""
    p = _jvm_path(spark, path)
    q = _fs(spark, path).makeQualified(p)
    uri = q.toUri()
    scheme = uri.getScheme() or ""
    authority = uri.getAuthority() or ""
    norm = posixpath.normpath(uri.getPath() or "/")
    return f"{scheme}://{authority}{norm}"


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder (a metadata operation on HDFS and local disk)."""
    fs = _fs(spark, src)
    parent = _jvm_path(spark, dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, such as a stage marker."""
    fs = _fs(spark, path)
    out = fs.create(_jvm_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs = _fs(spark, path)
    stream = fs.open(_jvm_path(spark, path))
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of one folder; none if it does not exist."""
    fs = _fs(spark, folder)
    if not fs.exists(_jvm_path(spark, folder)):
        return []
    return [status.getPath().getName() for status in fs.listStatus(_jvm_path(spark, folder))]


def list_files(spark: SparkSession, root: str, suffix: str = "") -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``root`` (recursive).

    A listing of file metadata, not of data; used to find newly landed files.  Files in
    hidden folders (names starting with ``_`` or ``.``) are left out.
    """
    fs = _fs(spark, root)
    if not fs.exists(_jvm_path(spark, root)):
        return []
    top = fs.makeQualified(_jvm_path(spark, root)).toString().rstrip("/") + "/"
    it = fs.listFiles(_jvm_path(spark, root), True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().toString()
        below = name.removeprefix(top).split("/")
        if any(p.startswith((".", "_")) for p in below) or not name.endswith(suffix):
            continue
        out.append((name, int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def files_matching(spark: SparkSession, root: str, folders: list[str]) -> set[str]:
    """Paths below ``root`` of the files in folders that match the patterns ``folders``."""
    fs = _fs(spark, root)
    top = fs.makeQualified(_jvm_path(spark, root)).toString().rstrip("/")
    literal = re.sub(r"([\\*?\[\]{}])", r"\\\1", top)
    found = set()
    for folder in folders:
        for status in fs.globStatus(_jvm_path(spark, f"{literal}/{folder}/*")) or []:
            found.add(status.getPath().toString().removeprefix(top + "/"))
    return found


def set_aside(spark: SparkSession, root: str, folders: set[str]) -> None:
    """Move folders of a dataset below its hidden folder ``_replaced``, which no reader lists."""
    run = uuid.uuid4().hex
    for folder in sorted(folders):
        rename(spark, f"{root}/{folder}", f"{root}/_replaced/{run}/{folder}")


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """``frame`` written once to a new folder in the cluster's shared folder and read back from there.

    The folder is deleted at the end, so use the table only within the ``with`` block.
    """
    spark = frame.sparkSession
    folder = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    try:
        frame.write.parquet(folder)
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        _fs(spark, folder).delete(_jvm_path(spark, folder), True)


class OverlapError(ValueError):
    """A write whose destination is, contains or lies inside one of its sources."""


def overlaps(a: str, b: str) -> bool:
    """True when qualified paths a and b are equal or one lies inside the other.

    ``s3``, ``s3a`` and ``s3n`` name the same store.
    """
    a, b = (re.sub(r"^s3[an]?:", "s3:", p.rstrip("/"), flags=re.IGNORECASE) for p in (a, b))
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def guard_overlap(spark: SparkSession, sources: list[str], destination: str) -> None:
    """Refuse, before anything is written, a destination overlapping any source."""
    dest = qualify(spark, destination)
    for src in sources:
        q = qualify(spark, src)
        if overlaps(q, dest):
            raise OverlapError(f"destination {destination} overlaps source {src} "
                               f"({dest} vs {q}); refusing to write")
