"""WARC archives whose records can be read one by one.

Crawlers often leave an archive as a single gzip stream, which can only be read from its
start.  The normaliser inflates such a file once, as a stream, writes every record again
as a gzip member of its own, and puts an index of the members' places beside the archive.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchscope.llm.storage import new_folder, random_access, read_stream, written_file

_GZIP = 31  # zlib's window setting for gzip streams
_CHUNK = 1 << 18
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One response record, or a revisit record without payload if ``original`` names the page it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{page}'}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if original is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{original}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """The named fields of a record's or response's head, names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file in chunks; a file of several members counts as one stream."""
    stream = zlib.decompressobj(_GZIP)
    while data := source.read(_CHUNK):
        while data:
            yield stream.decompress(data, 4 * _CHUNK)
            data = stream.unconsumed_tail or stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(_GZIP)
    yield stream.flush()


def records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records of a WARC stream, one in memory at a time."""
    held = bytearray()
    need = None
    for chunk in chunks:
        held += chunk
        while True:
            if need is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(headers(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError("the archive ends within a record")


def normalise(source_uri: str, target_uri: str, level: int = 1) -> int:
    """Rewrite an archive with one gzip member per record and an index of them; returns the number of records.

    Each line of ``<target>.idx`` has a record's offset, length in the file, type and id.
    """
    offset, lines = 0, []
    with read_stream(source_uri) as source, written_file(target_uri) as out:
        for raw in records(inflated(source)):
            packer = zlib.compressobj(level, wbits=_GZIP)
            member = packer.compress(raw) + packer.flush()
            out.write(member)
            fields = headers(raw[:raw.index(b"\r\n\r\n")])
            lines.append(f"{offset} {len(member)} {fields['warc-type']} {fields['warc-record-id']}\n")
            offset += len(member)
    with written_file(target_uri + ".idx") as out:
        out.write("".join(lines).encode())
    return len(lines)


def mark_revisits(pages: DataFrame, least: int) -> DataFrame:
    """Add ``shared`` and ``original``: whether other rows have the same payload, and the smallest page_id among them.

    Only ids and digests are grouped; the pages themselves are shuffled once, to bring rows
    with the same id and payload together.
    """
    pages = (pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", F.unhex(F.sha1("html")))
             # Without nulls, so that the join below finds the pages dealt out as it needs them.
             .withColumn("name", F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    ids = pages.where(F.octet_length("html") >= least).select("page_id", "name", "digest")
    groups = ids.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("rows")).where("rows > 1")
    marks = (ids.join(groups, "digest").groupBy("name", "digest").agg(F.min("original").alias("original"))
             .withColumn("shared", F.lit(True)))
    return (pages.repartition("name", "digest").join(marks, ["name", "digest"], "left")
            .sortWithinPartitions("page_id", "digest").select("page_id", "url", "html", "digest", "shared", "original"))


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z", level: int = 1) -> DataFrame:
    """Write pages as archives of one gzip stream each; returns their paths.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest id
    becomes a response and the others revisits of it.  A repeated row revisits its first
    copy.  Null texts have an empty payload; a null id is written as ``none``.
    """
    def write(batches):
        path = f"{folder}/crawl-{TaskContext.get().partitionId():06d}.warc.gz"
        packer, last, copies = zlib.compressobj(level, wbits=_GZIP), None, 0
        with written_file(path) as out:
            for batch in batches:
                for page_id, url, html, digest, shared, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    copies = copies + 1 if (page_id, digest) == last else 0
                    last = page_id, digest
                    name = "none" if page_id is None else str(page_id)
                    repeats = shared and (page_id != original or copies)
                    first = None if not repeats else "none" if original is None else str(original)
                    out.write(packer.compress(record(f"{name}:{copies}" if copies else name, url, html.encode(), first, date)))
            out.write(packer.flush())
        if last is not None:
            yield pa.RecordBatch.from_pydict({"path": [path]})

    mark_revisits(pages, least).mapInArrow(write, "path string").write.parquet(f"{folder}/crawled")
    return pages.sparkSession.read.parquet(f"{folder}/crawled")


def _spread(paths: DataFrame) -> DataFrame:
    """About one file per task."""
    return paths.repartition(max(1, paths.count()))


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive into ``folder``; returns the new paths."""
    def rewrite(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                target = f"{folder}/{path.rpartition('/')[2]}"
                yield pa.RecordBatch.from_pydict({"path": [target], "records": [normalise(path, target)]})

    _spread(paths).mapInArrow(rewrite, "path string, records long").write.parquet(f"{folder}/normalised")
    return paths.sparkSession.read.parquet(f"{folder}/normalised").select("path")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record, each read by its place in the index.

    Length and digest of a response are those of the payload read; if its headers say
    otherwise, the archive is damaged and a ValueError names the record.  A revisit has no
    payload, so its headers speak for it.
    """
    def page(urn: str | None) -> int | None:
        name = (urn or "<urn:page:none>")[10:-1].split(":")[0]
        return None if name == "none" else int(name)

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with read_stream(path + ".idx") as index:
                    lines = index.read().decode().splitlines()
                with random_access(path) as archive:
                    for at in range(0, len(lines), 1000):
                        rows = []
                        for line in lines[at:at + 1000]:
                            offset, length, kind, name = line.split(" ")
                            archive.seek(int(offset))
                            raw = zlib.decompress(archive.read(int(length)), _GZIP)
                            head, _, block = raw.partition(b"\r\n\r\n")
                            fields, (http, _, payload) = headers(head), block.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
                            stated = int(headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                            if kind == "response" and stated != (len(payload), payload_digest(payload)):
                                raise ValueError(f"the payload of {name} in {path} is not the one that was written")
                            rows.append({"page_id": page(name), "payload_bytes": stated[0], "payload_digest": stated[1],
                                         "record_type": kind, "refers_to": page(fields.get("warc-refers-to"))})
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return _spread(paths).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, normalise them and read every record back by the index."""
    folder = new_folder(spark, "warc")
    crawled = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder + "/crawl")
    return read_archives(normalise_archives(crawled, folder + "/archive"))
