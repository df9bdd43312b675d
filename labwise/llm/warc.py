"""Web archives: writing pages as WARC files, and making whole-file gzip archives seekable.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a stream once, writes each record again as a gzip member of
its own, and notes the offset of each in a sidecar index, through which any record can
then be read alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.llm.lookup import attach_groups
from labwise.session import new_work_dir

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 100
#: Records of an archive, which one task writes and one task normalises.
ARCHIVE_RECORDS = 2_000
CHUNK = 1 << 20
#: What a revisit means, as the standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAK = "\r\n"
_GZIP = 31  # zlib's window bits for gzip members

INDEX = "archive string, offset long, length long, page_id long"


def warc_records(pages: DataFrame) -> DataFrame:
    """One WARC record as text for each of ``pages`` (``page_id``, ``url``, ``html``).

    The first page of equal payloads is a response; the others revisit it. Records are dated when they are written.
    """
    body = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(body).cast("long"), F.sha2(body, 256)
    known = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), body.alias("body"), size.alias("size"), digest.alias("digest"))
    repeated = known.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest", "size").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1")
    found = attach_groups(known, repeated, ["digest", "size"], "n")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    payload = F.when(revisit, F.lit("")).otherwise(F.col("body"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), F.col("size").cast("string"), F.lit(2 * _BREAK))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http) + F.octet_length(payload)).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)) for name, value in fields.items()]
    head = F.concat_ws("", F.lit(f"WARC/1.1{_BREAK}"), *lines, F.lit(_BREAK))  # leaves out fields without a value
    return found.select(F.concat(head, http, payload).alias("value"))


def write_archives(records: DataFrame, path: str, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write records to ``path`` as archives that are one gzip stream each."""
    records.write.option("compression", "gzip").option("lineSep", 2 * _BREAK).option(
        "maxRecordsPerFile", archive_records
    ).text(path)


def parse_head(data: bytes | bytearray, at: int = 0) -> tuple[dict[str, str], int] | None:
    """The fields from ``at`` on and where the content behind them begins, or None if they aren't whole."""
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    lines = data[at:end].decode("utf-8", "replace").split(_BREAK)
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}, end + 4


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an uncompressed stream, each with its closing line breaks."""
    data, least = bytearray(), 0
    for chunk in chunks:
        data += chunk
        at = 0
        while len(data) >= least and (found := parse_head(data, at)):
            fields, start = found
            end = start + int(fields["content-length"]) + 4
            if end > len(data):
                least = end - at
                break
            yield fields, bytes(data[at:end])
            at, least = end, 0
        del data[:at]
    if data.strip():
        raise ValueError("The archive ends within a record")


def _inflated(stream) -> Iterator[bytes]:
    """A gzip stream of any number of members, by parts of bounded size."""
    inflate = zlib.decompressobj(_GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield inflate.decompress(data, CHUNK)
            data = inflate.unconsumed_tail
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(_GZIP)


def _page(record_id: str) -> int:
    return int(record_id.rpartition(":")[2].rstrip(">"))


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the archives in the folder ``source`` with a gzip member for each record.

    Each archive is written to ``target`` under a name of its own attempt, so a task that
    is lost and run again leaves no half-written file in the index. The index is written
    beside them and returned: ``archive``, ``offset``, ``length``, ``page_id``. Both folders
    must be in a file system that executors can open (local paths shared by all, or any
    that Arrow knows).
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    name = F.col("path")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for path in (p for batch in batches for p in batch["path"]):
            files, own = fs.FileSystem.from_uri(path)
            new = f"{target.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            out_files, out_path = fs.FileSystem.from_uri(new)
            rows, offset = [], 0
            with files.open_input_stream(own, compression=None) as stream, out_files.open_output_stream(out_path, compression=None) as out:
                for fields, record in split_records(_inflated(stream)):
                    deflate = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                    member = deflate.compress(record) + deflate.flush()
                    out.write(member)
                    rows.append((new, offset, len(member), _page(fields["warc-record-id"])))
                    offset += len(member)
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "page_id"])

    index = archives.repartition(max(1, archives.count()), name).mapInPandas(run, INDEX)
    index.write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of an ``index`` back: ``page_id``, type, target and payload.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` are those of the full payload.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for archive, members in batch.sort_values("offset").groupby("archive"):
                files, path = fs.FileSystem.from_uri(archive)
                rows = []
                with files.open_input_file(path) as stream:
                    for offset, length, page_id in zip(members["offset"], members["length"], members["page_id"]):
                        record = zlib.decompress(stream.read_at(length, offset), _GZIP)
                        fields, start = parse_head(record)
                        http, body = parse_head(record, start)
                        revisit = fields["warc-type"] == "revisit"
                        refers_to = _page(fields["warc-refers-to"]) if revisit else None
                        payload = None if revisit else record[body:-4]
                        rows.append((page_id, fields["warc-type"], refers_to, int(http["content-length"]), fields["warc-payload-digest"].partition(":")[2], payload))
                names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    return index.mapInPandas(
        run, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives below ``path``, make them seekable and return their index.

    Null payloads and addresses count as empty; other columns are ignored. Without pages
    there are no archives, and the index is empty.
    """
    write_archives(warc_records(pages), f"{path}/streams")
    return normalise_archives(pages.sparkSession, f"{path}/streams", f"{path}/archives")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page after a round trip through seekable archives; sizes and digests are those of what was read."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = read_records(archive_pages(pages, new_work_dir(spark, "archives")))
    stored_here = F.col("payload").isNotNull()
    return found.select(
        "page_id", F.when(stored_here, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored_here, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to",
    )
