"""Web archives (WARC): writing them, making them seekable, and reading them back.

Archives compressed as one gzip stream can only be read from the start. The normaliser
inflates such a file once, writes every record as a gzip member of its own and lists the
members in an index file beside the archive, so that later jobs read any record, or share
out one archive among many tasks, by offset.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.corpus import kept_apart
from stratus.plans.catalog import table
from stratus.session import scratch_path

# Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000

# An archive is read in ranges of about this many compressed bytes, and a task reads up to
# ``TASK_BYTES`` of them, fewer where there are idle cores.
RANGE_BYTES = 1_000_000
TASK_BYTES = 64_000_000

_CHUNK = 1 << 20
_DATE = "2000-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path within it; Spark writes local files as ``file:/...``."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _has_files(folder: str, suffix: str) -> bool:
    system, path = _located(folder)
    files = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return any(file.base_name.endswith(suffix) for file in files)


@contextmanager
def _finished_file(path: str) -> Iterator:
    """Write a file that appears under its name only when it is complete.

    A task that is lost leaves at most a file whose name starts with ``_``, which Spark
    ignores; the task that repeats it writes the whole file again.
    """
    system, path = _located(path)
    parent, _, name = path.rpartition("/")
    system.create_dir(parent)
    started = f"{parent}/_{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(started, compression=None) as out:
        yield out
    system.move(started, path)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its SHA-1 ``digest`` and ``refers_to``, the page that stores an equal payload.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the
    largest ``page_id`` stores it. A null html is an empty payload. Pages without an id, and
    rows that repeat the id of the storing page, store their own payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.sha1(payload)
    thin = pages.select("page_id", digest.alias("digest"), F.length(payload).alias("n")).where(
        F.col("n") >= LEAST_SHARED_BYTES
    )
    stored = thin.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = (
        thin.join(stored.where("least < refers_to"), "digest")
        .where("page_id < refers_to")
        .select(F.struct("page_id", "digest").alias("page"), "refers_to")
        .distinct()
    )
    page = F.struct("page_id", digest.alias("digest"))
    whole = pages.select(page.alias("page"), "url", payload.alias("payload"))
    return whole.join(revisits, "page", "left").select("page.*", "url", "payload", "refers_to")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _record(page: dict) -> bytes:
    """One response or revisit record. A revisit keeps the response's HTTP header, not its payload."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_uri(page["page_id"]),
        "WARC-Date": _DATE,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": _page_uri(page["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from batch.slice(at, 64).to_pylist()


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files, each one gzip stream.

    Every task writes one file. Equal payloads are stored once (see ``with_revisits``).
    Returns the number of records.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0
        with _finished_file(f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz") as out:
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream:
                for page in _rows(batches):
                    stream.write(_record(page))
                    count += 1
        yield pa.RecordBatch.from_pydict({"count": [count]})

    written = with_revisits(pages).mapInArrow(write, "count long")
    return written.agg(F.sum("count")).first()[0] or 0


def _copy_record(stream: io.BufferedIOBase, out) -> dict | None:
    """Copy the next record of an inflated archive as one gzip member; None at the end."""
    lines = [stream.readline()]
    while lines[-1] in (b"\r\n", b"\n"):
        lines = [stream.readline()]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    while lines[-1].strip():
        lines.append(stream.readline())
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(b":") for x in lines[1:-1])}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    left = int(fields[b"content-length"])
    size = out.write(packer.compress(b"".join(lines)))
    while left:
        piece = stream.read(min(left, _CHUNK))
        if not piece:
            raise ValueError("the archive ends inside a record")
        size += out.write(packer.compress(piece))
        left -= len(piece)
    size += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
    return {"length": size, "type": fields[b"warc-type"].decode(), "id": fields[b"warc-record-id"].decode()}


def _normalise(path: str, folder: str) -> int:
    name = path.rpartition("/")[2]
    system, source = _located(path)
    offset, count = 0, 0
    with (
        system.open_input_stream(source, compression=None) as packed,
        _finished_file(f"{folder}/{name}.index.json") as index,
        _finished_file(f"{folder}/{name}") as out,
        gzip.GzipFile(fileobj=packed) as inflated,
        io.BufferedReader(inflated, _CHUNK) as stream,
    ):
        try:
            while record := _copy_record(stream, out):
                index.write((json.dumps({"archive": name, "offset": offset} | record) + "\n").encode())
                offset += record["length"]
                count += 1
        except (ValueError, EOFError, zlib.error, KeyError) as error:
            raise ValueError(f"{path}, record {count + 1}: {error}") from error
    return count


def normalise_archives(spark: SparkSession, source: str, folder: str) -> int:
    """Rewrite the ``.warc.gz`` files of ``source`` in ``folder`` with one gzip member per record.

    Each archive is streamed through one task in small pieces, whatever its size or that of
    its records. Beside it lies ``<name>.index.json``, a line per record with ``archive``,
    ``offset``, ``length``, ``type`` and ``id``. A damaged archive fails the job, naming the
    file and record. Returns the number of records, 0 for a folder without archives.
    """
    if not _has_files(source, ".warc.gz"):
        return 0
    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(source).select("path")
    paths = kept_apart(paths)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield pa.RecordBatch.from_pydict({"count": [_normalise(row["path"], folder)]})

    dealt = paths.repartition(max(1, paths.count()), "path")
    return dealt.mapInArrow(rewrite, "count long").agg(F.sum("count")).first()[0] or 0


_READ = (
    "page_id long, record_type string, url string, refers_to long, payload_digest string,"
    " payload_bytes long, payload binary"
)


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def _parsed(member: bytes) -> dict:
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "url": fields.get("WARC-Target-URI"),
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_digest": digest,
        "payload_bytes": int(stated["Content-Length"]),
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page records of normalised archives by their index, many tasks to an archive.

    Returns ``page_id``, ``record_type`` (response or revisit), ``url``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits, whose digest and
    size are those of the page they refer to). Payloads are checked against their digests.
    A folder without archives has no records.
    """
    if not _has_files(folder, ".index.json"):
        return spark.createDataFrame([], _READ)
    index = spark.read.schema("archive string, offset long, length long").json(f"{folder}/*.index.json")
    ranges = index.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES))
    # The index is tiny, so the number of tasks must follow from the bytes that it points to.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(-(-size // TASK_BYTES), min(-(-size // RANGE_BYTES), 2 * spark.sparkContext.defaultParallelism), 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.int64())]
            + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        name, file, rows, size = None, None, [], 0
        for entry in _rows(batches):
            if entry["archive"] != name:
                name = entry["archive"]
                system, path = _located(f"{folder}/{name}")
                file = system.open_input_file(path)
            rows.append(_parsed(file.read_at(entry["length"], entry["offset"])))
            size += rows[-1]["payload_bytes"]
            if size > 8 * _CHUNK:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    dealt = ranges.repartition(tasks, "archive", "range").sortWithinPartitions("archive", "offset")
    return dealt.select("archive", "offset", "length").mapInArrow(read, _READ)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a corpus folder, normalise the archives, and report every record read back."""
    scratch = scratch_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), f"{scratch}/whole")
    normalise_archives(spark, f"{scratch}/whole", f"{scratch}/members")
    records = read_archives(spark, f"{scratch}/members")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
