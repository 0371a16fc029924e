"""Web archives (WARC) written and read in chunks.

A payload is a run of rows, each with a record's number, a chunk's number, the
bytes of the chunk, and the size and SHA-1 digest of the payload so far.  Once a
payload is cut up, no step holds more than a few chunks of it.  In an archive, a payload of several chunks becomes a segmented record: the first
chunk, then one continuation for each further chunk.

A payload that another record holds as well is written once.  The others become
revisits, which name the record that has the payload.

Spark's text files carry the archives, so they can lie in any store that Spark
reaches.  They are compressed as whole files: Spark then reads each from its
start, line by line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.session import materialize, scratch_path, shuffle_partitions

CHUNK_BYTES = 1 << 20
#: Payloads below this size are written each time.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 28

CHUNK_SCHEMA = ("record_id string, record_type string, url string, refers_to string, "
                "stated_digest string, chunk_no int, chunk binary, n_bytes long, digest string, "
                "is_last boolean")
_FIELDS = [name.split()[0] for name in CHUNK_SCHEMA.split(", ")]
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def chunk_payloads(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``row, page_id, url, chunk_no, chunk, n_bytes, digest, is_last`` from the
    ``html`` of each page in UTF-8; a null or empty one has a single empty
    chunk.  ``row`` numbers the pages, in no given order."""
    def add_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The chunks of a page follow one another.
        size, running = 0, hashlib.sha1()
        for batch in batches:
            sizes, digests = [], []
            for number, chunk in zip(batch.column("chunk_no"), batch.column("chunk"), strict=True):
                if number.as_py() == 0:
                    size, running = 0, hashlib.sha1()
                data = chunk.as_buffer()
                size += len(data)
                running.update(data)
                sizes.append(size)
                digests.append(running.hexdigest())
            yield batch.append_column("n_bytes", pa.array(sizes, pa.int64())).append_column(
                "digest", pa.array(digests, pa.string()))

    body = F.coalesce("html", F.lit("")).cast("binary")
    last = F.greatest(F.ceil(F.octet_length(body) / chunk_bytes) - 1, F.lit(0)).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        i.alias("chunk_no"), F.substring(body, i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("chunk"),
        (i == last).alias("is_last")))
    # Numbered before the chunks are made, so that those of a page share a number.
    rows = (pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long"),
                         F.col("url").cast("string"), F.col("html").cast("string"))
            .select("row", "page_id", "url", F.inline(chunks)))
    return rows.mapInArrow(
        add_digests, "row long, page_id long, url string, chunk_no int, chunk binary, "
                     "is_last boolean, n_bytes long, digest string")


def find_revisits(chunks: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``row, total_bytes, payload_digest, kept_row, kept_page`` for each payload.

    Of equal payloads of ``least_bytes`` or more, the one with the largest page
    id is kept, the last row among equal ids.  ``kept_row`` is null for payloads
    that are written themselves.
    """
    whole = (chunks.filter("is_last")
             .select("row", "page_id", F.col("n_bytes").alias("total_bytes"),
                     F.col("digest").alias("payload_digest")))
    # Written before the join, so that Spark can split a payload with many copies.
    kept = materialize(
        whole.filter(F.col("total_bytes") >= least_bytes).groupBy("payload_digest", "total_bytes")
        .agg(F.max(F.struct("page_id", "row")).alias("kept"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1").drop("copies"), "kept_payloads")
    is_copy = F.col("kept.row") != F.col("row")
    return whole.join(kept, ["payload_digest", "total_bytes"], "left").select(
        "row", "total_bytes", "payload_digest", F.when(is_copy, F.col("kept.row")).alias("kept_row"),
        F.when(is_copy, F.col("kept.page_id")).alias("kept_page"))


def _record_id(page_id: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"),
                    row.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A line of a record's head; none for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES,
                   least_bytes: int = REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write each row of ``pages`` (``page_id, url, html``) as a record to
    compressed archives in the new ``folder``.

    Rows may repeat and ids may be null.  Line breaks in a URL are written as
    %0D and %0A.
    """
    chunks = materialize(chunk_payloads(pages, chunk_bytes), "chunks")
    revisits = materialize(find_revisits(chunks, least_bytes), "revisits")
    total = revisits.filter("kept_row is null").agg(F.sum("total_bytes")).first()[0] or 0
    archives = max(shuffle_partitions(pages.sparkSession), -(-total // archive_bytes))
    rows = (chunks.select("row", "page_id", "url", "chunk_no", "chunk", "is_last")
            .repartition(archives, "row").join(revisits.repartition(archives, "row"), "row")
            .filter("kept_row is null or chunk_no = 0").sortWithinPartitions("row", "chunk_no"))

    own, number = _record_id(F.col("page_id"), F.col("row")), F.col("chunk_no")
    revisit, first = F.col("kept_row").isNotNull(), number == 0
    segmented = ~revisit & ~(first & F.col("is_last"))
    http = F.when(first & ~revisit, F.lit(_HTTP_HEAD)).otherwise(F.lit(""))
    body = F.when(revisit, F.lit("")).otherwise(F.col("chunk").cast("string"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        _field("WARC-Record-ID", F.when(first, own).otherwise(
            F.concat(F.rtrim(own, F.lit(">")), F.lit(":"), number.cast("string"), F.lit(">")))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(
            F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")),
                                            F.lit("\n"), F.lit("%0A"))),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "payload_digest"))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("kept_page"), F.col("kept_row")))),
        _field("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _field("WARC-Segment-Number", F.when(segmented, number + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, own)),
        _field("WARC-Segment-Total-Length", F.when(
            segmented & F.col("is_last"), F.col("total_bytes") + len(_HTTP_HEAD))),
        _field("Content-Type", F.when(first & ~revisit, F.lit("application/http;msgtype=response"))),
        _field("Content-Length", F.octet_length(http) + F.octet_length(body)), F.lit("\r\n"))
    # The writer adds the last line break.
    (rows.select(F.concat(head, http, body, F.lit("\r\n\r")).alias("record"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(folder))


def _head(lines: Iterator[bytes]) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        if not name.strip():
            break
        fields[name.strip().lower()] = value.strip()
    return fields


def _block(lines: Iterator[bytes], left: int) -> Iterator[bytes]:
    """The next ``left`` bytes in pieces; EOFError if the archive ends before."""
    while left:
        line = next(lines, None)
        if line is None:
            raise EOFError
        piece = (line + b"\n")[:left]
        left -= len(piece)
        yield piece


def _joined(pieces: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The same bytes in chunks of ``size``, the last one shorter."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while len(held) > size:
            yield bytes(held[:size])
            del held[:size]
    yield bytes(held)


def read_chunks(lines: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of ``CHUNK_SCHEMA`` from the lines of one archive.

    The head of an HTTP response is no part of the payload.  Continuations go on
    with the record that they belong to, if they follow it.  A record that is
    cut off has no last chunk.
    """
    record: tuple = (None,)
    number, size, running = 0, 0, hashlib.sha1()
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        head = _head(lines)
        if head.get("warc-segment-origin-id", "") != record[0]:
            record = (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"),
                      head.get("warc-refers-to"), head.get("warc-payload-digest"))
            number, size, running = 0, 0, hashlib.sha1()
        ends = "warc-segment-number" not in head or "warc-segment-total-length" in head
        block = _block(lines, int(head.get("content-length") or 0))
        try:
            if head.get("content-type", "").startswith("application/http"):
                for piece in block:
                    if not piece.strip():
                        break
            chunks = _joined(block, chunk_bytes)
            chunk = next(chunks)
            while chunk is not None:
                following = next(chunks, None)
                size += len(chunk)
                running.update(chunk)
                yield (*record, number, chunk, size, running.hexdigest(), ends and following is None)
                number, chunk = number + 1, following
        except EOFError:
            return


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The records of compressed archives in chunks: ``record_id, record_type,
    url, refers_to, stated_digest, chunk_no, chunk, n_bytes, digest, is_last``.

    ``n_bytes`` and ``digest`` cover the payload up to this chunk, so the row
    with ``is_last`` has those of the whole.  Types other than the usual ones
    come as they are.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(),
                               batch.column("line").to_pylist(), strict=True)

        held, size = [], 0
        for (_, start), lines in groupby(rows(), key=lambda r: r[:2]):
            if start:
                raise ValueError("archives must be compressed, so that each is read from its start")
            for row in read_chunks((line for _, _, line in lines), chunk_bytes):
                held.append(row)
                size += len(row[_FIELDS.index("chunk")]) + 500
                if size > 16 * CHUNK_BYTES:
                    yield _batch(held)
                    held, size = [], 0
        yield _batch(held)

    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(read, CHUNK_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
             "boolean": pa.bool_()}
    types = [kinds[field.split()[1]] for field in CHUNK_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], _FIELDS)


def payload_report(chunks: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to,
    is_intact`` for each record of archives made by ``write_archives``.

    A revisit has the payload of the record that it refers to.  ``is_intact``
    says whether the digest of the bytes that were read is the stated one.
    """
    page = F.regexp_extract("record_id", r"^<urn:page:(-?\d*):", 1).try_cast("long")
    # Written before the join, so that Spark can split a payload with many revisits.
    records = materialize(chunks.filter("is_last").select(
        "record_id", "record_type", "refers_to", "stated_digest", "n_bytes", "digest",
        page.alias("page_id")), "records")
    held = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("_page"),
        F.col("n_bytes").alias("_bytes"), F.col("digest").alias("_digest"))
    revisits = records.filter("record_type = 'revisit'").join(held, "refers_to", "left").select(
        "page_id", F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"),
        "record_type", F.col("_page").alias("refers_to"), "stated_digest")
    responses = records.filter("record_type = 'response'").select(
        "page_id", F.col("n_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"), "stated_digest")
    return responses.unionByName(revisits).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.coalesce(F.col("stated_digest") == F.concat(F.lit("sha1:"), "payload_digest"),
                   F.lit(False)).alias("is_intact"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read them back and report each payload."""
    folder = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return payload_report(read_archives(spark, folder))
