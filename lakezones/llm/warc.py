"""WARC archives of web pages: writing, normalising and reading.

Spark's text writer makes archives as many crawlers do, one gzip stream over a whole file.
Nothing in such a file can be read without inflating all before it, so the normaliser inflates
each file once and writes every record as a gzip member of its own, with an index table of
their offsets.  Readers then fetch single records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakezones.llm.scratch import Scratch, new_folder
from lakezones.llm.words import BATCH_BYTES
from lakezones.sources.tables import read_table
from lakezones.storage import qualify

MIN_REVISIT_BYTES = 1000
"""Equal payloads of at least this size are stored once; the other records refer to it."""

END = "\r\n\r\n"
CHUNK = 1 << 20
_LENGTH = re.compile(rb"^Content-Length:\s*(\d+)\s*$", re.I | re.M)
_PAGE = re.compile(r"<urn:page:(-?\d+)>")
_FIELD = re.compile(r"^([^:\r\n]+):[ \t]*(.*?)\s*$", re.M)


def _lines(*lines: Column | str) -> Column:
    """Lines that end in CRLF each; a null line is left out."""
    columns = [F.lit(line) if isinstance(line, str) else line for line in lines]
    return F.concat(*[F.coalesce(F.concat(c, F.lit("\r\n")), F.lit("")) for c in columns])


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write (page_id, url, html) as WARC records, one gzip stream a file.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that with the largest id is a
    response and the others revisit it, without a payload.  A null html is an empty payload; a null
    url leaves the field out.  Rows repeated with that largest id are responses each.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("string").alias("page"), F.col("page_id").cast("long").alias("id"),
                        F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn(
        "bytes", F.octet_length("payload"))
    with Scratch(pages.sparkSession, "warc") as scratch:
        copied = scratch.table(rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
            F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1 AND original IS NOT NULL").drop("n"))
        rows = rows.join(copied, "digest", "left").withColumn(
            "revisits", F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original")))
        http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                               F.concat(F.lit("Content-Length: "), F.col("bytes"))), F.lit("\r\n"))
        block = F.concat(http, F.when(F.col("revisits"), "").otherwise(F.col("payload")))
        head = _lines(
            "WARC/1.1", F.concat(F.lit("WARC-Type: "), F.when(F.col("revisits"), "revisit").otherwise("response")),
            F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce("page", F.lit("")), F.lit(">")),
            F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                         "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
            F.when(F.col("revisits"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
            F.when(F.col("revisits"),
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type: application/http; msgtype=response",
            F.concat(F.lit("Content-Length: "), F.octet_length("block")))
        # every record ends in two line ends, which is what the writer puts behind each row
        (rows.withColumn("block", block).select(F.concat(head, F.lit("\r\n"), F.col("block")))
         .write.option("lineSep", END).option("compression", "gzip").text(folder))


def store_settings(spark: SparkSession) -> dict[str, object]:
    """Spark's own settings of S3-compatible stores, in the words of pyarrow."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    endpoint = conf.get("fs.s3a.endpoint") or ""
    found = {
        "endpoint_override": endpoint.split("://")[-1],
        "scheme": "http" if endpoint.startswith("http://") or conf.get("fs.s3a.connection.ssl.enabled") == "false" else "",
        "access_key": conf.get("fs.s3a.access.key"), "secret_key": conf.get("fs.s3a.secret.key"),
        "session_token": conf.get("fs.s3a.session.token"), "region": conf.get("fs.s3a.endpoint.region")}
    return {name: value for name, value in found.items() if value}


def open_store(path: str, s3: dict[str, object]) -> tuple[fs.FileSystem, str]:
    """The store of a path with a scheme, as Spark qualifies it, and the path in that store."""
    scheme, _, rest = path.partition(":")
    if re.fullmatch("s3[an]?", scheme):
        return fs.S3FileSystem(**s3), rest.lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class Inflated:
    """A gzip file's contents, inflated as they are read, over any number of members."""

    def __init__(self, source: BinaryIO) -> None:
        self.source, self.stream = source, zlib.decompressobj(31)
        self.held, self.at = b"", 0

    def _more(self) -> bool:
        while True:
            packed = self.stream.unconsumed_tail or self.stream.unused_data or self.source.read(CHUNK)
            if not packed:
                if self.stream.eof or self.at == len(self.held):
                    return False
                raise EOFError("the archive ends inside a gzip member")
            if self.stream.eof:
                self.stream = zlib.decompressobj(31)
            if data := self.stream.decompress(packed, CHUNK):
                self.held, self.at = self.held[self.at :] + data, 0
                return True

    def until(self, mark: bytes) -> bytes:
        """All up to and with ``mark``; nothing at the end of the file."""
        searched = 0
        while (end := self.held.find(mark, self.at + searched)) < 0:
            searched = max(0, len(self.held) - self.at - len(mark))
            if not self._more():
                if self.at < len(self.held):
                    raise EOFError("the archive ends inside a record")
                return b""
        begin, self.at = self.at, end + len(mark)
        return self.held[begin : self.at]

    def exactly(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if self.at == len(self.held) and not self._more():
                raise EOFError("the archive ends inside a record")
            out = self.held[self.at : self.at + size]
            self.at += len(out)
            size -= len(out)
            yield out


def _rewrite(folder: str, s3: dict[str, object]):
    """Rewrite whole archives, record by record, and tell where each record went."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                source, name = open_store(path, s3)
                # a name of its own for each attempt: only a finished task's files get into the index
                archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                target, out_name = open_store(archive, s3)
                target.create_dir(out_name.rpartition("/")[0], recursive=True)
                places = []
                with source.open_input_stream(name, compression=None) as packed, \
                        target.open_output_stream(out_name, compression=None) as out:
                    records = Inflated(packed)
                    while head := records.until(END.encode()):
                        begin, member = out.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(member.compress(head))
                        for piece in records.exactly(int(_LENGTH.search(head)[1]) + len(END)):
                            out.write(member.compress(piece))
                        out.write(member.flush())
                        places.append((begin, out.tell() - begin))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([archive] * len(places), pa.string()), pa.array([p[0] for p in places], pa.int64()),
                     pa.array([p[1] for p in places], pa.int64())], names=["archive", "offset", "length"])
    return rewrite


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the gzipped WARC files of one folder with a gzip member for each record.

    New archives go to ``folder``/archives and their index, (archive, offset, length) for each record,
    to ``folder``/index.  Files are streamed, so neither a file nor a record need fit in memory.  A file
    that ends early fails the job.
    """
    folder = qualify(spark, folder)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(_rewrite(f"{folder}/archives", store_settings(spark)), "archive string, offset long, length long").write.parquet(
        f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def _read(s3: dict[str, object]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, archive, rows, size = None, None, [], 0
        for batch in batches:
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if path != archive:
                    store, name = open_store(path, s3)
                    held, archive = store.open_input_file(name), path
                rows.append(_record(zlib.decompress(held.read_at(length, offset), 31)))
                size += len(rows[-1][-1] or b"")
                if size > BATCH_BYTES or len(rows) == 10_000:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)
    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _RECORD, strict=True)],
                                      schema=_RECORD)


def _record(record: bytes) -> tuple:
    head, _, block = record.partition(END.encode())
    http, _, payload = block[: -len(END)].partition(END.encode())
    fields = dict(_FIELD.findall(head.decode()))
    page, original = (_PAGE.match(fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    return (int(page[1]) if page else None, int(_LENGTH.search(http)[1]) if revisit else len(payload),
            fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
            fields["WARC-Type"], int(original[1]) if original else None, fields.get("WARC-Target-URI"),
            None if revisit else payload)


def read_archives(index: DataFrame) -> DataFrame:
    """Each record of an index: its page, the size and SHA-1 of its full payload, and the payload itself.

    A revisit has no payload of its own; its size and digest are those it was stored with.
    """
    return index.mapInArrow(_read(store_settings(index.sparkSession)), "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, url string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, normalised, and read back record by record."""
    folder = new_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/streams")
    return read_archives(normalise_archives(spark, f"{folder}/streams", folder)).drop("url", "payload")
