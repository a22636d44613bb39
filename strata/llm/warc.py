"""Write web pages to WARC archives and read archives back record by record.

Every record is a gzip member of its own, so a reader can start at any record
and needs no more memory than a piece of it. A page whose content was stored
before gets a revisit record, which names the response and has no content.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.files import locate, new_file
from strata.operators.joins import broadcast_if_small
from strata.sinks.scratch import Scratch

#: Contents of fewer bytes are always stored again.
LEAST_SHARED = 1000
PIECE = 1 << 18
#: Content digests that are sent to every executor at most; more are joined by a shuffle.
MOST_BROADCAST = 500_000
_PAGE = re.compile(r"<urn:page:(-?\d+)>")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A record's headers, the size and SHA-1 of its content, whether these agree with the headers, and where it begins."""

    headers: dict[str, str]
    payload_bytes: int
    payload_digest: str
    intact: bool
    offset: int


def record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a compressed record: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    if url:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _REVISIT}
        html = b""
    head["Content-Length"] = str(len(http) + len(html))
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + html + b"\r\n\r\n") + packer.flush()


class _Member:
    """One gzip member, unpacked as far as it is read."""

    def __init__(self, source: BinaryIO, packed: bytes):
        self.source, self.packed, self.inflate, self.ready, self.size = source, packed, zlib.decompressobj(31), b"", 0

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        packed = self.packed or self.source.read(PIECE)
        if not packed:
            raise EOFError("the archive ends inside a record")
        self.ready += self.inflate.decompress(packed, PIECE)
        self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        self.size += len(packed) - len(self.packed)
        return True

    def headers(self) -> dict[str, str]:
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record's headers don't end")
        lines, self.ready = self.ready[:end].decode("utf-8", "replace").split("\r\n"), self.ready[end + 4:]
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def pieces(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, or fewer if the record ends before."""
        while n and (self.ready or self.more()):
            piece, self.ready = self.ready[:n], self.ready[n:]
            n -= len(piece)
            yield piece


def read_records(source: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order. What isn't gzip or breaks off raises an error."""
    packed, offset = source.read(PIECE), 0
    while packed:
        member = _Member(source, packed)
        head = member.headers()
        before = int(head["content-length"])
        sha, size, told = hashlib.sha1(), 0, {}
        if head.get("content-type", "").startswith("application/http"):
            while b"\r\n\r\n" not in member.ready and member.more():
                pass
            http_size = member.ready.index(b"\r\n\r\n") + 4
            told = member.headers()
            before -= http_size
        for piece in member.pieces(before):
            sha.update(piece)
            size += len(piece)
        rest = b"".join(member.pieces(5))
        while member.more():
            pass
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
        framed = size == before and rest == b"\r\n\r\n" and not member.ready
        if head["warc-type"] == "revisit":
            yield Record(head, int(told.get("content-length", 0)), digest, framed, offset)
        else:
            yield Record(head, size, sha.hexdigest(), framed and digest in ("", sha.hexdigest()), offset)
        offset += member.size
        packed = member.packed or source.read(PIECE)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) and return the archives' ``uri``.

    A null html is an empty one. Of pages with equal content of at least
    ``LEAST_SHARED`` bytes, the one with the largest page_id is stored and the
    others refer to it; rows that repeat that id are stored too, and so is
    content that only rows without an id have. Store the result: each
    evaluation writes the archives anew.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    stored = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1 and stored is not null").select("digest", "stored"))
    rows = (rows.join(broadcast_if_small(stored, max_rows=MOST_BROADCAST), "digest", "left")
            .select("page_id", "url", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"), "html"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink = None
        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, digest, refers_to, html = (c[k] for c in batch.columns)
                if sink is None:
                    system, path = locate(uri := new_file(folder, ".warc.gz"))
                    sink = system.open_output_stream(path, compression=None)
                sink.write(record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest.as_py(), refers_to.as_py(), date))
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"uri": [uri]})

    return rows.mapInArrow(write, "uri string")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives in ``files`` (uri), with its place; an archive is read by one task."""
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "intact boolean, file string, offset long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                 ("refers_to", pa.int64()), ("intact", pa.bool_()), ("file", pa.string()), ("offset", pa.int64())]
        page = lambda name: int(m[1]) if (m := _PAGE.fullmatch(name or "")) else None
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = locate(uri)
                with system.open_input_stream(path, compression=None) as source:
                    rows = [(page(r.headers.get("warc-record-id")), r.payload_bytes, r.payload_digest, r.headers["warc-type"],
                             page(r.headers.get("warc-refers-to")), r.intact, uri, r.offset) for r in read_records(source)]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), kinds)], schema=pa.schema(kinds))

    return files.select("uri").repartition(max(1, files.count()), "uri").mapInArrow(read, schema)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and tell from the archives what each record holds."""
    scratch = Scratch(spark, "archives")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(scratch.save(write_archives(pages, f"{scratch.folder}/warc"), "files"))
