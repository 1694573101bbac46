"""Web archives (WARC) compressed record by record with a dictionary of their own.

Each archive begins with a skippable frame that holds a Zstandard dictionary
built from the archive's records. Every record follows as a frame of its own,
so that one record can be read without the others. A payload that many pages
share is stored once; the other pages' records point to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failure_analytics.llm.common import written

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame before the records
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "archive string, payload binary"
)


def plan_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """The payload, its digest and the page that a revisit refers to, for every page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` keeps the payload. Rows that repeat this id keep
    theirs too, and so do pages without an id if no equal page has one. A null
    ``html`` is an empty payload. Columns beside ``page_id``, ``url`` and
    ``html`` are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("n")
    )
    shared = shared.where("n > 1 and keeper is not null").drop("n")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}')}>"
    revisit = refers_to is not None
    block = HTTP_HEAD.format(len(payload)).encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]+", "%20", url) if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": name(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    fields = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{fields}\r\n".encode() + block + b"\r\n\r\n"


def _save(records: list[bytes], out, dictionary_bytes: int) -> None:
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, records, k=256, d=8, steps=1, split_point=1.0)
    except zstandard.ZstdError:  # too few or too small records for a dictionary
        trained = None
    if trained:
        content = trained.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
    for record in records:
        out.write(compressor.compress(record))


def write_archives(
    records: DataFrame, folder: str, date: str, archive_bytes: int = 16 << 20, dictionary_bytes: int = 64 << 10
) -> DataFrame:
    """Write planned records as ``*.warc.zst`` files and list them: ``archive``, ``records``.

    Each task closes an archive once it holds ``archive_bytes`` bytes before
    compression. ``folder`` is a URI that all executors reach. A task that runs
    again writes new files; only files of tasks that ended well are listed. No
    rows give no archives.
    """

    def convert(batches):
        fs, base = pa.fs.FileSystem.from_uri(folder)
        held: list[bytes] = []
        size = number = 0
        run = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"

        def close() -> pa.RecordBatch:
            name = f"{run}-{number:04d}.warc.zst"
            with fs.open_output_stream(f"{base}/{name}", compression=None) as out:
                _save(held, out, dictionary_bytes)
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(held)]})

        for batch in batches:
            for row in range(batch.num_rows):
                held.append(_record(*(batch.column(c)[row].as_py() for c in range(5)), date))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield close()
                    held, size, number = [], 0, number + 1
        if held:
            yield close()

    columns = records.select("page_id", "url", "payload", "digest", "refers_to")
    return written(columns.mapInArrow(convert, "archive string, records long"), "archives")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an open archive."""
    start = stream.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<II", start)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<II", start)[1]))
    else:
        stream.seek(0)
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True) as reader:
        text = b""
        while True:
            while (end := text.find(b"\r\n\r\n")) < 0:
                more = reader.read(1 << 20)
                if not more:
                    if text:
                        raise ValueError("the archive ends within a record")
                    return
                text += more
            fields = dict(line.split(": ", 1) for line in text[:end].decode().split("\r\n")[1:])
            stop = end + 4 + int(fields["Content-Length"])
            if len(text) < stop + 4:
                parts = [text]
                missing = stop + 4 - len(text)
                while missing > 0:
                    more = reader.read(max(missing, 1 << 20))
                    if not more:
                        raise ValueError("the archive ends within a record")
                    parts.append(more)
                    missing -= len(more)
                text = b"".join(parts)
            yield fields, text[end + 4 : stop]
            text = text[stop + 4 :]


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives; ``payload`` is null for revisits.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the
    full payload. A stored payload that does not match its digest is an error.
    """

    def convert(batches):
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                fs, path = pa.fs.FileSystem.from_uri(archive)
                rows: list[tuple] = []
                size = 0
                with fs.open_input_file(path) as stream:
                    for fields, block in records_of(stream):
                        head, payload = block.split(b"\r\n\r\n", 1)
                        revisit = fields["WARC-Type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
                        if not revisit and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, length):
                            raise ValueError(f"damaged payload in {archive}: {fields['WARC-Record-ID']}")
                        page, refers = (int(x) if x else None for x in map(fields.get, ("Page-ID", "Refers-To-Page-ID")))
                        rows.append((page, fields.get("WARC-Target-URI"), length, digest, fields["WARC-Type"], refers, archive, None if revisit else payload))
                        size += len(payload)
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.select("archive").repartition("archive").mapInArrow(convert, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [x.split() for x in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_pydict({n: pa.array(c, types[t]) for (n, t), c in zip(fields, zip(*rows))})
