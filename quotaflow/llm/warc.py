"""Web archives with a two-level capture index.

Captures are written as compressed WARC records. The index lists them by URL
key, host reversed, in compressed blocks. A sparse directory holds each block's
first key, so a lookup searches the directory, reads the blocks that may hold
the key, and then only the captures' own byte ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.workspace import file_system, shared_folder, stored

#: Shorter payloads are stored again instead of referring to an earlier record.
LEAST_SHARED = 100
#: Index lines in a compressed block.
BLOCK_LINES = 3000
#: Bytes of an archive whose captures one task reads together.
SPAN = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top down, then path and query.
    Scheme, port, a leading www and the fragment are left out."""
    url = F.regexp_replace(F.coalesce(url, F.lit("")), r"#.*|[\x00-\x20]", "")
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?:]*)", 1)), r"^www\.", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?]*", ""))


def warc_record(page_id: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; ``payload`` is None for a revisit, which keeps the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record. The digest of a response is computed anew from
    its payload and must equal the stated one."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if name in fields and fields[name] != "<urn:page:None>" else None
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None}


@dataclass(frozen=True)
class CaptureIndex:
    """List of index files, each with its first and last key, and its
    directory beside it."""

    files: DataFrame


def write_archive(pages: DataFrame, date: str, folder: str | None = None) -> CaptureIndex:
    """Write a record per page and index them all.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest id is a response and the others revisit it; pages that
    share this id are all responses. A null payload is empty. A null URL has an
    empty host. Other columns are ignored. Files have names of their own, so a
    repeated task leaves the indexed ones whole.
    """
    folder = folder or shared_folder(pages.sparkSession, "archive")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", url_key(F.col("url")).alias("key"), F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    shared = pages.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(shared.filter("n > 1").select("digest", "first"), "first-captures")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            keys, offsets, sizes = [], [], []
            for page in batch.to_pylist():
                if out is None:
                    system, name = file_system(path)
                    system.create_dir(name.rpartition("/")[0])
                    out = system.open_output_stream(name, compression=None)
                again = page["first"] if page["first"] != page["page_id"] else None
                data = gzip.compress(warc_record(page["page_id"], page["url"], page["payload"] if again is None else None, len(page["payload"]), page["digest"], again, date), 4, mtime=0)
                out.write(data)
                keys.append(page["key"])
                offsets.append(at)
                sizes.append(len(data))
                at += len(data)
            yield pa.record_batch([keys, [path] * len(keys), pa.array(offsets, pa.int64()), pa.array(sizes, pa.int64())], schema=pa.schema({"key": pa.string(), "path": pa.string(), "offset": pa.int64(), "size": pa.int64()}))
        if out is not None:
            out.close()

    captures = stored(pages.join(first, "digest", "left").mapInArrow(write, "key string, path string, offset long, size long"), "captures")
    return CaptureIndex(stored(_write_index(captures, folder), "index-files"))


def _write_index(captures: DataFrame, folder: str) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at, lines, directory, last = f"{folder}/{uuid.uuid4().hex}.cdx.gz", None, 0, [], [], ""

        def block() -> None:
            nonlocal at, lines
            data = gzip.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), 6, mtime=0)
            directory.append((lines[0][0], at, len(data)))
            out.write(data)
            at, lines = at + len(data), []

        for batch in batches:
            for line in zip(*(batch[c].to_pylist() for c in ("key", "path", "offset", "size"))):
                if out is None:
                    system, name = file_system(path)
                    out = system.open_output_stream(name, compression=None)
                lines.append(line)
                last = line[0]
                if len(lines) == BLOCK_LINES:
                    block()
        if out is not None:
            if lines:
                block()
            out.close()
            table = pa.table(dict(zip(("key", "offset", "size"), map(list, zip(*directory)))))
            with system.open_output_stream(f"{name}.directory", compression=None) as sink, pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
            yield pa.record_batch([[path], [directory[0][0]], [last]], ["path", "first", "last"])

    order = ["key", "path", "offset"]
    return captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "path string, first string, last string")


def _range(path: str, offset: int, size: int) -> bytes:
    system, name = file_system(path)
    with system.open_input_file(name) as file:
        return file.read_at(size, offset)


def look_up(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """All captures of the URLs in column ``url``, each once, with their
    payloads; revisits have none. URLs without captures give no row."""
    files = urls.sparkSession.sparkContext.broadcast(sorted(tuple(r) for r in index.files.select("first", "last", "path").collect()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, directories = [f[0] for f in files.value], {}
        lasts = [f[1] for f in files.value]
        for batch in batches:
            found = []
            for key in batch["key"].to_pylist():
                for _, _, path in files.value[bisect_left(lasts, key) : bisect_right(firsts, key)]:
                    if path not in directories:
                        system, name = file_system(f"{path}.directory")
                        directories = {path: pa.ipc.open_file(system.open_input_file(name)).read_all().to_pydict()}
                    keys, offsets, sizes = directories[path].values()
                    for i in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
                        found.append((key, path, offsets[i], sizes[i]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 4, (pa.string(), pa.string(), pa.int64(), pa.int64()))], ["key", "path", "offset", "size"])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, lines = None, {}
        for batch in batches:
            found = []
            for key, *place in zip(*(batch[c].to_pylist() for c in ("key", "path", "offset", "size"))):
                if place != at:
                    at, lines = place, {}
                    for line in zlib.decompress(_range(*place), 31).decode().split("\n"):
                        name, path, offset, size = line.split("\t")
                        lines.setdefault(name, []).append((path, int(offset), int(size)))
                found += lines.get(key, [])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))], ["path", "offset", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()})
        for batch in batches:
            rows, size = [], 0
            for name, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "size"))):
                if name != path:
                    system, place = file_system(name)
                    path, file = name, system.open_input_file(place)
                rows.append(parse_record(zlib.decompress(file.read_at(length, offset), 31)))
                size += rows[-1]["payload_bytes"]
                if size > SPAN:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    wanted = keys.sortWithinPartitions("key").mapInArrow(blocks, "key string, path string, offset long, size long")
    wanted = wanted.repartition("path", "offset").sortWithinPartitions("path", "offset")
    wanted = wanted.mapInArrow(captures, "path string, offset long, size long")
    wanted = wanted.repartition("path", F.floor(F.col("offset") / SPAN)).sortWithinPartitions("path", "offset")
    return wanted.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
