"""WARC archives with a Zstandard dictionary per file.

Each task writes a ``.warc.zst`` file. It trains a dictionary on its first records,
stores it in a skippable frame at the start of the file, and compresses every record as
a frame of its own with that dictionary, so a record can be read alone by its offset.

Pages with equal payloads of at least ``min_revisit_bytes`` are stored once: the one with
the largest ``page_id`` as a response, the others as revisits that name it and keep only
their HTTP header. Null payloads are empty; null urls leave the target out. Repeated
rows with the largest id are responses too. Rows with a null ``page_id`` are archived
without a number and never referred to while another row has one.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import attach_groups, send_small_batches, stored
from murmur.llm.files import new_file, open_folder
from murmur.session import fresh_dir, ship_package
from murmur.sources.tables import read_table

#: Magic number of the skippable frame that holds a WARC file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: Bytes of records that a dictionary is trained on.
TRAINING_BYTES = 2 * 1024 * 1024
#: A dictionary is learned from this many records at least, unless they exceed ``HELD_BYTES``,
#: and from this many slices of each at most.
LEAST_RECORDS, HELD_BYTES, SLICE_BYTES, MOST_SLICES = 32, 64 << 20, 16 << 10, 8
READ_BYTES = 64 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000

RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit when ``refers_to`` names the page with the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _page_uri(refers_to) if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return _record("revisit" if revisit else "response", fields, http if revisit else http + payload)


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records to a binary stream as one archive; returns how many."""
    import zstandard

    held, sample, size = [], [], 0
    for record in records:
        held.append(record)
        # Long records are sampled in slices, so that the first one is never the whole sample.
        sample += [record[i : i + SLICE_BYTES] for i in range(0, min(len(record), MOST_SLICES * SLICE_BYTES), SLICE_BYTES)]
        size += len(record)
        if size >= TRAINING_BYTES and len(held) >= LEAST_RECORDS or size >= HELD_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    except zstandard.ZstdError:  # too few or too short records to learn from
        compressor = zstandard.ZstdCompressor()
    count = 0
    for count, record in enumerate(itertools.chain(held, records), 1):
        out.write(compressor.compress(record))
    return count


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if ": " in line)


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The (header fields, block) of each record of an archive."""
    import zstandard

    start = stream.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    if magic == DICTIONARY_FRAME:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    else:
        stream.seek(0)
        decompressor = zstandard.ZstdDecompressor()
    rest = stream.read(READ_BYTES)
    while rest:
        frame, record = decompressor.decompressobj(), b""
        while not frame.eof:
            if not rest:
                raise EOFError("the archive ends within a record")
            record += frame.decompress(rest)
            rest = b"" if frame.eof else stream.read(READ_BYTES)
        rest = frame.unused_data or stream.read(READ_BYTES)
        head, body = record.split(b"\r\n\r\n", 1)
        fields = _fields(head)
        yield fields, body[: int(fields["Content-Length"])]


def _page_id(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_pages(pages: DataFrame, uri: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive (``page_id``, ``url``, ``html``) rows into the folder ``uri``; returns the file names."""
    ship_package(pages.sparkSession)
    send_small_batches(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        rows = (r for batch in itertools.chain([first], batches) for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        name, out = new_file(uri, ".warc.zst")
        with out:
            count = write_archive(out, (page_record(*row, date) for row in rows))
        yield pa.RecordBatch.from_pydict({"name": [name], "records": pa.array([count], pa.int64())})

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    copies = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    copies = copies.agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    owned = attach_groups(rows, stored(copies, "page-copies"), "digest", "n", "page_id")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner"))
    written = owned.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(write, "name string, records long")
    return stored(written, "archives")


def read_pages(archives: DataFrame, uri: str) -> DataFrame:
    """The page records of the archives named by ``archives``, in ``RECORDS`` columns.

    Digest and length of a response come from its payload; those of a revisit, whose
    payload is stored elsewhere, from its headers.
    """
    ship_package(archives.sparkSession)
    names = [f.split(" ")[0] for f in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def page(fields: dict[str, str], block: bytes) -> tuple:
        http, payload = block.split(b"\r\n\r\n", 1)
        kind = fields["WARC-Type"]
        if kind == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            size = int(_fields(http)["Content-Length"])
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            payload = None
        owner = _page_id(fields.get("WARC-Refers-To"))
        return _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), payload, size, digest, kind, owner

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(uri)
        for name in (n.as_py() for batch in batches for n in batch["name"]):
            with store.open_input_file(f"{folder}/{name}") as f:
                rows = (page(*record) for record in read_archive(f))
                while part := list(itertools.islice(rows, 500)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)

    # One file per task.
    return archives.select("name").repartition(max(1, archives.count()), "name").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and read every record back."""
    uri = fresh_dir(spark, "archives")
    archives = write_pages(read_table(spark, tables_dir, "pages"), uri)
    return read_pages(archives, uri).drop("payload", "url")
