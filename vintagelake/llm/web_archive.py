"""Web pages in WARC files, with a two-level index by address.

Pages are sorted by their address with the host's parts reversed, so that a
site's pages lie together, and written as WARC records, each compressed on its
own.  Index lines in the same order go into compressed blocks.  A sparse
directory, one row per block, tells which addresses a block covers and where
it lies.  A lookup binary-searches the directory and one block, then reads
only the bytes of the records it wants.

Files are read and written through pyarrow's file systems, so the folder may be
on any store that all executors reach.  A task that is run again writes new
files; the directory lists only those of the run that was committed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.tables import map_batches, sized, stored
from vintagelake.session import new_work_folder

BLOCK_LINES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIRECTORY = "first_key string, last_key string, n_lines int, archive string, index string, offset long, length long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def address_key(url: Column) -> Column:
    """The sorting key of an address: host parts in reverse order, then port,
    path and query, without scheme and fragment; "" for NULL."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/:?]*)", 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/:?]*", ""))


def _record(kind: str, page: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, not the payload."""
    name = lambda number: f"<urn:page:{number}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if kind == "response" else http
    fields = [("WARC-Type", kind), ("WARC-Record-ID", name(page)), ("WARC-Date", date),
              ("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if kind == "revisit":
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + body + b"\r\n\r\n"


def _parsed(record: bytes) -> dict:
    """The columns of RECORD from one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda field: None if field is None or field == "<urn:page:None>" else int(field[len("<urn:page:"):-1])
    response = fields["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload": payload if response else None,
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To"))}


def write_archive(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder`` and
    return the sparse directory of their index, one row per block.

    Of records with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest page_id is a response and the others are revisits of it.
    NULL html is an empty payload.  Of rows that tie in page_id and address
    too, one is the response.  An empty table gives an empty directory.
    """
    keyed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = keyed.withColumn("key", address_key(F.col("url"))).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    equal = (keyed.where(F.octet_length("html") >= revisit_from).groupBy("digest")
             .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("page_id", "key", "url")).alias("_kept")).where("_n > 1")
             .select("digest", F.col("_kept.page_id").alias("keep_id"), F.col("_kept.url").alias("keep_url"), F.lit(True).alias("shared")))
    marked = keyed.join(sized(stored(equal, "equal-payloads")), "digest", "left")
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = marked.repartitionByRange(parts, "key", "url", "page_id", "digest").sortWithinPartitions("key", "url", "page_id", "digest")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, archive, index, lines, done = f"{root}/{uuid.uuid4().hex}", None, None, [], None

        def block() -> pa.RecordBatch:
            packed, start = gzip.compress("\n".join(json.dumps(line) for line in lines).encode(), 6), index.tell()
            index.write(packed)
            row = (lines[0][0], lines[-1][0], len(lines), f"{name}.warc.gz", f"{name}.index.gz", start, len(packed))
            lines.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                              names=[c.split()[0] for c in DIRECTORY.split(", ")])

        for batch in batches:
            for row in (row for k in range(0, batch.num_rows, 500) for row in batch.slice(k, 500).to_pylist()):
                if archive is None:
                    archive, index = (store.open_output_stream(f"{name}.{end}", compression=None) for end in ("warc.gz", "index.gz"))
                same = (row["page_id"], row["url"], row["digest"])
                response = not row["shared"] or (same[:2] == (row["keep_id"], row["keep_url"]) and same != done)
                done = same
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                packed = gzip.compress(_record("response" if response else "revisit", row["page_id"], row["url"], row["html"].encode(), digest,
                                               None if response else row["keep_id"], date), 6)
                lines.append((row["key"], archive.tell(), len(packed)))
                archive.write(packed)
                if len(lines) == BLOCK_LINES:
                    yield block()
        if lines:
            yield block()
        if archive is not None:
            archive.close()
            index.close()

    return stored(map_batches(ordered, written, DIRECTORY), "archive-directory")


def _block_lines(store: fs.FileSystem, row: dict) -> list[tuple[str, int, int]]:
    """The lines (key, offset, length) of the block that a directory row names."""
    with store.open_input_file(row["index"]) as file:
        packed = file.read_at(row["length"], row["offset"])
    return [tuple(json.loads(line)) for line in gzip.decompress(packed).decode().split("\n")]


def _read(directory: DataFrame, folder: str, wanted: Sequence[str] | None) -> DataFrame:
    """Records of the blocks in ``directory``; of ``wanted`` keys only, if given."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        types = {"payload": pa.binary(), "page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}
        schema = pa.schema([(c.split()[0], types.get(c.split()[0], pa.string())) for c in RECORD.split(", ")])
        for row in (row for batch in batches for row in batch.to_pylist()):
            if wanted is not None and bisect_left(wanted, row["first_key"]) == bisect_right(wanted, row["last_key"]):
                continue
            lines = _block_lines(store, row)
            if wanted is not None:
                near = wanted[bisect_left(wanted, row["first_key"]):bisect_right(wanted, row["last_key"])]
                key = lambda line: line[0]
                lines = [line for w in near for line in lines[bisect_left(lines, w, key=key):bisect_right(lines, w, key=key)]]
            with store.open_input_file(row["archive"]) as file:
                for k in range(0, len(lines), 200):
                    found = [_parsed(gzip.decompress(file.read_at(length, offset))) for _, offset, length in lines[k:k + 200]]
                    yield pa.RecordBatch.from_pylist(found, schema)

    parts = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_batches(directory.repartition(parts, "index", "offset"), records, RECORD)


def read_archive(directory: DataFrame, folder: str) -> DataFrame:
    """All records of the archive that ``directory`` describes, read back block
    by block: page_id, url, payload (NULL for revisits), payload_bytes,
    payload_digest (base32 SHA-1), record_type and refers_to."""
    return _read(directory, folder, None)


def find_pages(directory: DataFrame, folder: str, urls: Sequence[str]) -> DataFrame:
    """The records captured from any of ``urls`` (a short list), as
    :func:`read_archive` gives them."""
    spark = directory.sparkSession
    keys = spark.createDataFrame([(u,) for u in urls], "url string").select(address_key(F.col("url")).alias("key"))
    return _read(directory, folder, sorted({r["key"] for r in keys.collect()}))


def archive_folder(pages: DataFrame) -> str:
    """A new folder for an archive on the cluster's shared storage, as an URI."""
    folder = new_work_folder(pages.sparkSession, "archive")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
