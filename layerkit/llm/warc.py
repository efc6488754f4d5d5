"""Write pages as WARC archives in sorted, size-limited files, and read them back.

Every record is a gzip member of its own. Records are sorted by page, and a new
file begins wherever their total compressed size passes a multiple of the size
limit, so files and their contents depend on the rows alone. Spark's text writer
stores them: it works with every file system that Spark knows, and gives files
their final names only when the job is complete. The manifest, written last, says
which files there are and how long each is.

A text writer ends every row with a separator. Here it is the zero byte that a
gzip member ends with, the highest byte of its length.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.operators.joins import join_per_key
from layerkit.workspace import finished, new_work_dir, numbered, written

# Equal payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 64 << 20
RECORD_DATE = "2000-01-01T00:00:00Z"

# Records are sorted by these; "row" only tells repeated rows apart.
_ORDER = ["page", "digest", "row"]
# Follows a record of 16 MB or more, whose own last byte is not zero.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _record(page: int | None, url: str, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip-compressed WARC record; a revisit carries no payload."""
    name = f"urn:page:{'' if page is None else page}"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    if refers_to is None:
        block += html
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>", f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
    return record if record[-1] == 0 else record + _EMPTY_MEMBER


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            records = [_record(p, u or "", (h or "").encode(), d, r) for p, u, h, d, r in zip(
                *(part.column(c).to_pylist() for c in ("page", "url", "html", "digest", "refers_to")))]
            yield pa.RecordBatch.from_arrays([part.column("page"), part.column("digest"), pa.array(map(len, records), pa.int64()),
                                              pa.array(records, pa.binary())], ["page", "digest", "size", "record"])


def _running_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``before``, the bytes of all records that precede one in its task."""
    total = 0
    for batch in batches:
        end = pc.add(pc.cumulative_sum(batch.column("size")), total)
        yield batch.append_column("before", pc.subtract(end, batch.column("size")))
        total = end[-1].as_py() if len(end) else total


def _files(records: DataFrame, max_bytes: int) -> DataFrame:
    """The files that sorted ``records`` fill: a new one begins wherever their total size passes a multiple of ``max_bytes``.

    Tasks sum up the sizes of their own ranges; only one total per task is added up in a single place.
    """
    parts = written(records.select(*_ORDER, "size").repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
                    .mapInArrow(_running_size, "page long, digest string, row long, size long, before long")
                    .withColumn("part", F.spark_partition_id()), "warc-sizes")
    totals = parts.groupBy("part").agg(F.sum("size").alias("n"))
    earlier = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    return (parts.join(earlier, "part").groupBy(F.floor((F.col("earlier") + F.col("before")) / max_bytes).alias("file"))
            .agg(F.min(F.struct(*_ORDER)).alias("first"), F.max("page").alias("last_page"),
                 F.count(F.lit(1)).alias("n_records"), F.sum("size").alias("n_bytes")))


def _key(page: int | None, digest: str, row: int) -> tuple[bool, int, str, int]:
    """Sorts as Spark does: records without a page come first."""
    return page is not None, page or 0, digest, row


def _assign(firsts: list[tuple], files: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(_key, *(batch.column(c).to_pylist() for c in _ORDER))
            yield batch.append_column("file", pa.array([files[bisect_right(firsts, k) - 1] for k in keys], pa.int64()))

    return assign


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Write a WARC record per row under ``folder``, any path that Spark accepts, and return the manifest.

    Of rows with equal payloads of at least 100 bytes, the smallest id is a
    response and other ids are revisits of it. A null text is an empty payload,
    a null URL an empty one; rows without an id are always responses. Repeated
    rows each get a record. Records are sorted by id and digest over all files;
    a file ends with the record that reaches ``max_file_bytes``.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def repeats() -> DataFrame:
        digests = written(rows.select("page", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("n")), "warc-digests")
        large = digests.where(f"page is not null and n >= {MIN_REVISIT_BYTES}").select("page", "digest")
        shared = (large.groupBy("digest").agg(F.min("page").alias("refers_to"), F.max("page").alias("last"))
                  .where("refers_to != last").select("digest", "refers_to"))
        return join_per_key(large, shared, ["digest"]).where("page != refers_to").distinct()

    # Work tables with a row per page are deleted before the records are written twice more.
    revisits = finished(pages.sparkSession, repeats, "warc-revisits")
    records = (rows.withColumn("digest", F.sha2("html", 256)).join(revisits, ["page", "digest"], "left")
               .select("page", "url", "html", "digest", "refers_to")
               .mapInArrow(_encode, "page long, digest string, size long, record binary"))
    records = numbered(records, "warc-records").withColumnRenamed("_row", "row")
    files = finished(pages.sparkSession, lambda: _files(records, max_file_bytes), "warc-files")
    # Every task needs the first key of each file: some hundred bytes for each file of 64 MB.
    bounds = files.select("first.*", "file").orderBy("file").collect()
    assign = _assign([_key(b.page, b.digest, b.row) for b in bounds], [b.file for b in bounds])
    # The text writer ends each record with the zero byte that is cut off here.
    (records.select(*_ORDER, "record").mapInArrow(assign, "page long, digest string, row long, record binary, file long")
     .repartition("file").sortWithinPartitions("file", *_ORDER)
     .select("file", F.expr("cast(substring(record, 1, octet_length(record) - 1) as string)").alias("value"))
     .write.partitionBy("file").option("lineSep", "\0").text(f"{folder}/archives"))
    files.select("file", F.col("first.page").alias("first_page"), "last_page", "n_records", "n_bytes").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines if b": " in line)


def _until_blank(stream) -> Iterator[bytes]:
    while (line := stream.readline()) not in (b"\r\n", b""):
        yield line


def _page(name: str) -> int | None:
    number = name.strip("<>").rpartition(":")[2]
    return int(number) if number else None


_SPARK_FOUND = "page long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_FOUND = pa.schema([("page", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, content in ((f, c) for batch in batches for f, c in zip(batch.column("file"), batch.column("content"))):
        found = []
        with gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as stream:
            while stream.readline():
                head = _headers(_until_blank(stream))
                block = stream.read(int(head["Content-Length"]))
                stream.read(4)
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(_headers(iter(http.split(b"\r\n")))["Content-Length"])
                digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                response = head["WARC-Type"] == "response"
                if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in file {file}")
                found.append({"page": _page(head["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
                              "record_type": head["WARC-Type"],
                              "refers_to": None if response else _page(head["WARC-Refers-To"])})
                if len(found) == 10_000:
                    yield pa.RecordBatch.from_pylist(found, _FOUND)
                    found = []
        yield pa.RecordBatch.from_pylist(found, _FOUND)


def read_archives(spark: SparkSession, folder: str, id_col: str = "page_id") -> DataFrame:
    """A row per record of the files in the manifest, with payload digests verified.

    Fails when a file is missing or its size is not the manifest's.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "n_bytes")
    if manifest.isEmpty():
        return spark.createDataFrame([], _SPARK_FOUND).withColumnRenamed("page", id_col)
    files = spark.read.format("binaryFile").load(f"{folder}/archives")
    sizes = files.groupBy("file").agg(F.sum("length").alias("length"))
    if not manifest.join(sizes, "file", "left").where("length is null or length != n_bytes").isEmpty():
        raise ValueError(f"files under {folder} do not match the manifest")
    return (files.join(manifest, "file", "left_semi").select("file", "content")
            .mapInArrow(_read, _SPARK_FOUND).withColumnRenamed("page", id_col))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and return what the archives hold."""
    folder = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
