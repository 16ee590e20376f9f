"""Web archives (WARC 1.1): captured pages written and read back, with one index in the order of URL and time.

Every task writes archives of its own: gzip members of one record each, a
`response` with the page, or a `revisit` that refers to an earlier record with the
same payload. Of equal payloads the page with the smallest ID is the response.

The index is built by an external merge. Whoever reads an archive back notes its
captures and sorts them by URL key and time: a run. Spark deals the runs over
ranges of that order, small enough for a task's memory however many captures one URL
has, and each task merges its parts of all runs with a tree of losers: the run
with the least next capture stands at the top, and taking it replays only the
matches on its way up. Partitions follow each other in order, so all captures of a
URL stand together, oldest first.

A NULL page is an empty one, a NULL URL leaves out the record's target and has an
empty key, what no URL may hold is percent-encoded, a NULL time is written as the start of 1970. Rows that repeat a page ID
are records of their own. A record whose payload does not fit its digest stops the
reading.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F

from centinela.session import fresh_path

# An archive is closed at this size or number of records.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 1 << 28, 50_000
# Captures of one merging task.
RANGE_ROWS = 200_000
MOST_TASKS = 20_000
CHUNK = 1 << 20
END = b"\r\n\r\n"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("page_id string, url string, url_key string, captured timestamp, record_type string, payload_bytes bigint, "
            "payload_digest string, refers_to string, archive string, offset bigint, size bigint")
CAPTURE_SCHEMA = pa.schema([
    ("page_id", pa.string()), ("url", pa.string()), ("url_key", pa.string()), ("captured", pa.timestamp("us", "UTC")),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
    ("archive", pa.string()), ("offset", pa.int64()), ("size", pa.int64())])


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder or file that all executors reach, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return pa.fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels from the top down, then path and query, e.g. `com,example)/a?b`."""
    found = re.match(r"(?s)(?:[^/?#]*?://)?([^/?#]*)([^#]*)", url or "")
    host, rest = found.groups()
    return f"{','.join(reversed(host.lower().split('.')))}){rest or '/'}" if host else rest


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: object) -> str:
    return f"<urn:page:{'' if page is None else quote(str(page), safe='')}>"


def _page(record_id: str | None) -> str | None:
    return unquote(record_id.removeprefix("<urn:page:").removesuffix(">")) or None if record_id else None


def record(page: object, url: str | None, captured: datetime | None, html: str | None, refers_to: object = None) -> bytes:
    """One WARC record; a revisit without payload if it refers to another page."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}{END.decode()}".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page),
            "WARC-Date": (captured or UNKNOWN_TIME).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
            "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            "WARC-Refers-To": _record_id(refers_to) if revisit else None,
            "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + END


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """A record's capture; its payload is checked against the digest."""
    head, _, rest = data.partition(END)
    fields = _fields(head)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(END)
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(_fields(http)["Content-Length"])
    if fields["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not hold the payload it names")
    url = fields.get("WARC-Target-URI")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": url, "url_key": url_key(url),
            "captured": datetime.fromisoformat(fields["WARC-Date"]), "record_type": fields["WARC-Type"], "payload_bytes": size,
            "payload_digest": digest, "refers_to": _page(fields.get("WARC-Refers-To"))}


def members(file) -> Iterator[tuple[int, int, bytes]]:
    """(offset, size, content) of every gzip member of an open file, read in chunks."""
    offset, rest = 0, file.read(CHUNK)
    while rest:
        unpack, content, size = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            if not rest:
                raise EOFError("an archive ends within a record")
            content.append(unpack.decompress(rest))
            size += len(rest) - len(unpack.unused_data)
            rest = unpack.unused_data or file.read(CHUNK)
        yield offset, size, b"".join(content)
        offset += size


def with_first_copies(pages: DataFrame) -> DataFrame:
    """`pages` with `refers_to`: the smallest page_id of the same payload, NULL where that is the page itself."""
    spark = pages.sparkSession
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    path = fresh_path(spark, "repeated-payloads")
    pages.groupBy(digest.alias("_digest")).agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where(
        "_n > 1").drop("_n").write.parquet(path)
    # Read from a file, its size is known: Spark sends it to all tasks if it is small and shuffles both sides if not.
    joined = pages.withColumn("_digest", digest).join(spark.read.parquet(path), "_digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))).drop("_digest", "_first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html, captured) as archives under `folder`; (archive, records) of each.

    The list is written as a table of its own, so archives of lost tasks are in the folder but not in the list.
    """
    spark = pages.sparkSession

    def work(batches):
        system, root = _file_system(folder)
        system.create_dir(root)
        out, name, size, records, done = None, "", 0, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = pack.compress(record(row["page_id"], row["url"], row["captured"], row["html"], row["refers_to"])) + pack.flush()
                out.write(data)
                size, records = size + len(data), records + 1
                if size >= ARCHIVE_BYTES or records >= ARCHIVE_RECORDS:
                    out.close()
                    out, done = None, [*done, (name, records)]
        if out is not None:
            out.close()
            done.append((name, records))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done]), pa.array([r for _, r in done], pa.int64())],
                                             names=["archive", "records"])

    path = fresh_path(spark, "archives")
    with_first_copies(pages).select("page_id", "url", "captured", "html", "refers_to").mapInArrow(
        work, "archive string, records bigint").write.parquet(path)
    return spark.read.parquet(path)


def read_archives(archives: DataFrame) -> DataFrame:
    """The captures of every archive in the list, a run per archive: in the order of URL key and time, numbered by `nth`."""
    schema = CAPTURE_SCHEMA.append(pa.field("nth", pa.int64()))

    def work(batches):
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                system, path = _file_system(archive)
                with system.open_input_stream(path, compression=None) as file:
                    rows = [{**parse_record(data), "archive": archive, "offset": offset, "size": size}
                            for offset, size, data in members(file)]
                rows.sort(key=_order)
                yield pa.RecordBatch.from_pylist([{**row, "nth": i} for i, row in enumerate(rows)], schema=schema)

    # An archive is work for a task of its own, up to a number that one job can hold.
    tasks = max(1, min(archives.count(), MOST_TASKS))
    return archives.select("archive").repartition(tasks).mapInArrow(work, f"{CAPTURES}, nth bigint")


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured"], row["archive"], row["offset"]


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """All entries of sorted runs in order, by a tree of losers."""
    sources = [iter(run) for run in runs]
    ended = (True,)  # sorts after every entry
    heads = [(False, entry) if (entry := next(s, None)) is not None else ended for s in sources]
    n = len(heads)
    tree = [-1] * max(n, 1)  # the winner, then the loser of every match

    def play(run: int) -> None:
        match = (run + n) // 2
        while match:
            if tree[match] < 0:
                tree[match] = run
                return
            if heads[tree[match]] < heads[run]:
                run, tree[match] = tree[match], run
            match //= 2
        tree[0] = run

    for run in range(n):
        play(run)
    while n and heads[tree[0]] is not ended:
        run = tree[0]
        yield heads[run][1]
        entry = next(sources[run], None)
        heads[run] = ended if entry is None else (False, entry)
        play(run)


def merge_index(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key and time over the whole table, from the sorted runs of `read_archives`."""
    spark = captures.sparkSession
    path = fresh_path(spark, "capture-runs")
    captures.write.parquet(path)
    runs = spark.read.parquet(path)
    ranges = -(-runs.count() // RANGE_ROWS) or 1

    def work(batches):
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        keys: dict[str, list[tuple]] = {}
        columns = (rows[c].to_pylist() for c in ("archive", "url_key", "captured", "offset"))
        for i, (archive, key, captured, offset) in enumerate(zip(*columns)):
            keys.setdefault(archive, []).append((key, captured, archive, offset, i))
        order = pa.array([entry[-1] for entry in merged(list(keys.values()))], pa.int64())
        for begin in range(0, len(order), 10_000):
            yield from rows.take(order.slice(begin, 10_000)).combine_chunks().to_batches()

    dealt = runs.repartitionByRange(ranges, "url_key", "captured", "archive", "offset").sortWithinPartitions("archive", "nth")
    return dealt.drop("nth").mapInArrow(work, CAPTURES)
