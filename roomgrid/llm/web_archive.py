"""Write pages to WARC archives and read them back through a two-level capture index.

Archives are files of separately compressed records. The index sorts captures
by address, host names reversed, into compressed blocks of lines; a sparse
directory holds each block's first key. A lookup searches the directory, then
one block, and reads just the captured records' ranges from the archives.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomgrid.llm.storage import shared_folder, stored
from roomgrid.llm.text import slices

#: Lines in a block of the index.
BLOCK_LINES = 2000
#: Captures with equal payloads of at least so many bytes are written once.
LEAST_BYTES = 0
CAPTURED_AT = "1970-01-01T00:00:00Z"
LOCATION = "key string, page_id long, file string, offset long, length long"


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder that Spark names by address or path."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (pyarrow.fs.LocalFileSystem(), folder) if folder.startswith("/") else pyarrow.fs.FileSystem.from_uri(folder)


def _new_file(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """A file of its own for this attempt at a task; what a lost attempt leaves is never listed."""
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{ending}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def capture_key(url: Column, page_id: Column) -> Column:
    """The host's labels from last to first, the rest of the address, and the page's number."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.concat_ws(" ", F.concat(F.coalesce(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit("")), F.lit(")"),
                                     F.regexp_replace(F.coalesce(rest, F.lit("")), r"\s", "%20")), page_id.cast("string"))


def _record(page_id: int | None, url: str, html: bytes, refers_to: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    fields = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Date: {CAPTURED_AT}", "WARC-Target-URI: " + "".join(url.splitlines()), f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += html
    else:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _parsed(packed: bytes) -> dict:
    """A record's page_id, payload_bytes, payload_digest, record_type, refers_to and payload."""
    head, _, block = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: None if (n := fields[name][10:-1]) == "None" else int(n)
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"damaged record of {fields['WARC-Target-URI']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To") if revisit else None,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder`` and return where each one is.

    Among equal payloads, the smallest page_id gets the full response and the
    others a revisit that refers to it.
    """
    html = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")).where(
        F.col("bytes") >= LEAST_BYTES)
    firsts = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"))
    revisits = stored(digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in batches:
            for part in slices(batch, "html"):
                if out is None:
                    name, out = _new_file(folder, "warc.gz")
                rows = []
                for row in part.to_pylist():
                    packed = _record(row["page_id"], row["url"] or "", (row["html"] or "").encode(), row["refers_to"])
                    out.write(packed)
                    rows.append((row["key"], row["page_id"], name, at, len(packed)))
                    at += len(packed)
                yield pa.RecordBatch.from_pylist([dict(zip(("key", "page_id", "file", "offset", "length"), r)) for r in rows],
                                                 schema=batch_schema)
        if out is not None:
            out.close()

    batch_schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                              ("length", pa.int64())])
    rows = pages.select("page_id", "url", "html", capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return stored(rows.join(revisits, "page_id", "left").mapInArrow(write, LOCATION))


def write_index(captures: DataFrame, folder: str) -> str:
    """Write the sorted, compressed blocks below ``folder`` and return the path of their directory, a Parquet table."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, lines, first = None, 0, [], None

        def block() -> pa.RecordBatch:
            nonlocal at, lines
            packed = zlib.compress("\n".join(lines).encode())
            out.write(packed)
            entry = {"first": [first], "blocks": [name], "offset": [at], "length": [len(packed)]}
            at, lines = at + len(packed), []
            return pa.RecordBatch.from_pydict(entry)

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, out = _new_file(folder, "index")
                if not lines:
                    first = row["key"]
                lines.append(f"{row['key']}\t{row['file']}\t{row['offset']}\t{row['length']}")
                if len(lines) == BLOCK_LINES:
                    yield block()
        if lines:
            yield block()
        if out is not None:
            out.close()

    path = shared_folder(captures.sparkSession)
    (captures.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(write, "first string, blocks string, offset long, length long").write.parquet(path))
    return path


class CaptureIndex:
    """Finds captures by key. Holds the directory, one row per block, and the last block read."""

    def __init__(self, folder: str, directory: str):
        system, path = _open(directory)
        files = [f.path for f in system.get_file_info(pyarrow.fs.FileSelector(path)) if f.path.endswith(".parquet")]
        rows = pa.concat_tables([pyarrow.parquet.read_table(f, filesystem=system) for f in files]).sort_by("first")
        self.firsts, self.blocks = rows["first"].to_pylist(), rows.drop(["first"]).to_pylist()
        self.system, self.folder = _open(folder)
        self.held, self.keys, self.lines = None, [], []

    def _read(self, number: int) -> None:
        if number != self.held:
            at = self.blocks[number]
            with self.system.open_input_file(f"{self.folder}/{at['blocks']}") as file:
                packed = file.read_at(at["length"], at["offset"])
            self.lines = [line.split("\t") for line in zlib.decompress(packed).decode().split("\n")]
            self.held, self.keys = number, [line[0] for line in self.lines]

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of each capture with this key; equal keys may go on into later blocks."""
        number = max(0, bisect_left(self.firsts, key) - 1)
        while number < len(self.firsts) and self.firsts[number] <= key:
            self._read(number)
            for k in range(bisect_left(self.keys, key), len(self.keys)):
                if self.keys[k] != key:
                    return
                yield self.lines[k][1], int(self.lines[k][2]), int(self.lines[k][3])
            number += 1


def read_captures(keys: DataFrame, folder: str, directory: str) -> DataFrame:
    """The archived records of all ``keys`` (key): page_id, payload_bytes, payload_digest, record_type, refers_to, payload."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or CaptureIndex(folder, directory)
            found = [hit for key in batch.column("key").to_pylist() for hit in index.find(key)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                              pa.array(columns[2], pa.int64())], names=["file", "offset", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, path), name, file = _open(folder), None, None
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                records = []
                for row in batch.slice(start, 200).to_pylist():
                    if row["file"] != name:
                        name, file = row["file"], system.open_input_file(f"{path}/{row['file']}")
                    records.append(_parsed(file.read_at(row["length"], row["offset"])))
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    places = keys.distinct().repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        find, "file string, offset long, length long")
    return stored(places).repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives with an index and read every record back through it.

    A null html is an empty payload and a null address an empty one. Repeated
    rows are captures of their own; none of them refers to its own page_id. An
    empty table gives an empty result; other columns are ignored. ``folder``
    must be one that all executors share, by default a new one below the
    checkpoint folder.
    """
    folder = folder or shared_folder(pages.sparkSession)
    captures = write_archives(pages, folder)
    if captures.isEmpty():
        return pages.sparkSession.createDataFrame(
            [], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
    return read_captures(captures.select("key"), folder, write_index(captures, folder))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page's archived record, without its payload."""
    return archived(spark.read.parquet(f"{root}/pages.parquet")).drop("payload")
