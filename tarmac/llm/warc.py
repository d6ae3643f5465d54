"""Web archives in WARC format: writing pages, and a Spark data source that reads them back.

Spark's text writer makes the files, so its commit protocol covers them. The
data source ``warc`` plans one partition for a few files, takes filters on
header columns, and reads a record's headers first: what no filter or column
asks for is skipped, not decoded.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from tarmac.sources import storage

_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Bytes",
}
_END = b"\r\n\r\n"
_PARTITION_BYTES = 64 << 20
_BATCH_BYTES = 16 << 20


def write_warc(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 100) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to gzipped WARC files in ``path``.

    The payload is the html in UTF-8; a null one is empty. Of equal payloads of
    ``least_bytes`` or more, the row with the smallest page_id becomes a response
    and the others revisit it, without a payload; smaller payloads are always
    responses. Rows without a page_id never stand for others. Other columns are
    ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), html.alias("html"))
    digest, size = F.sha2(F.col("html").cast("binary"), 256), F.octet_length("html")
    firsts = (
        pages.where(size >= least_bytes)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select("digest", "first")
    )
    rows = pages.withColumns({"digest": digest, "size": size}).join(storage.written(firsts, "first-pages"), "digest", "left")
    revisit = (F.col("size") >= least_bytes) & F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, "").otherwise(F.concat(http, "html"))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri("page_id"),
        F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit(f"\r\nWARC-Date: {date}"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            uri("first"),
        )).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.lit("\r\nX-Payload-Bytes: "), "size",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality filters on header columns; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in _HEADERS and column != "payload_bytes":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = [f for f in files.get_file_info(fs.FileSelector(root, recursive=True)) if f.base_name.endswith((".gz", ".warc"))]
        planned, size = [[]], 0
        for f in sorted(found, key=lambda f: f.path):
            if planned[-1] and size + f.size > _PARTITION_BYTES:
                planned.append([])
                size = 0
            planned[-1].append(f.path)
            size += f.size
        return [_Files(p) for p in planned]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for path in partition.paths:
            opened = gzip.open if path.endswith(".gz") else io.BufferedReader
            with files.open_input_file(path) as raw, opened(raw) as stream:
                for row in self._records(stream):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 500
                    if held > _BATCH_BYTES:
                        yield self._batch(rows)
                        rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _records(self, stream) -> Iterator[dict]:
        """Records one after the other, with any number of blank lines between them; other lines there are an error."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {line[:80]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.partition(b":")
                headers[name.decode("utf-8", "replace").lower()] = value.strip().decode("utf-8", "replace")
            row = {c: headers.get(h.lower()) for c, h in _HEADERS.items()}
            size = int(headers["content-length"])
            if all(row[c] in values for c, values in self.wanted.items()):
                if "payload" in self.columns:
                    block, size = stream.read(size), 0
                    usual = "application/http" if row["record_type"] in ("request", "response") else ""
                    is_http = headers.get("content-type", usual).lower().startswith("application/http")
                    row["payload"] = block.partition(_END)[2] if is_http else block
                row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
                yield row
            stream.seek(size, 1)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns], names=self.columns
        )


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; give a schema with fewer columns to leave payloads undecoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'string'}" for c in _HEADERS) + ", payload binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)


def read_warc(spark: SparkSession, path: str, columns: str | None = None) -> DataFrame:
    """The records of all archives in ``path``; ``columns`` (a schema) names those to read, all by default.

    The payload of an HTTP record is its body, that of any other the whole
    block. Turns on the session's filter pushdown for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc")
    return (reader.schema(columns) if columns else reader).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return each page's record."""
    path = storage.fresh_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda c: F.expr(f"try_cast(substring({c}, 11, length({c}) - 11) as bigint)")
    responses = read_warc(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    )
    headers = "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes long"
    revisits = read_warc(spark, path, headers).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
    return responses.unionByName(revisits)
