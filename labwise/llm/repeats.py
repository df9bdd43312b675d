"""Removing passages that stand earlier in a corpus, to the byte.

A passage counts from a window of 100 equal bytes on. Each window is filed under the
smallest hash of the short strings within it; neighbouring windows mostly share theirs,
so one entry stands for dozens, and equal windows always meet in one entry.

A first pass counts the entries and keeps those that occur more than once in a bit
table of fixed size. A second pass compares the windows of these entries, first within
each task, so that frequent passages shrink before they are shuffled, and then across
the corpus. The bit table only spares work: what it lets through in vain finds no partner.

A short string may stand in millions of documents between different neighbours. The windows
of such frequent entries are dealt by their own hash, so equal ones still meet, but no task
has to hold all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.llm.lookup import passes, sieves
from labwise.llm.shingles import mix

WINDOW = 100
#: Length of the short strings; each window has 77 of them.
SEED = 24
#: Bytes of text whose windows a task compares at a time, and the longest stretch hashed at once.
BLOCK = 1 << 22
STRETCH = 1 << 20
#: Entries that occur more often are spread over many tasks; so many take some 30 MB in one.
FREQUENT = 10_000

PLACES = "doc_id long, version long, start long, windows long"
PARTS = f"entry long, {PLACES}, bytes binary"
#: Stands for a missing id, so that documents without one come last.
NO_ID = (1 << 63) - 1


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    steps = [np.full(STRETCH + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    return mix(np.arange(1, 257, dtype=np.uint64)), *(np.cumprod(s, dtype=np.uint64) for s in steps)


def _hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`_strings` takes the hash of any string of ``data``."""
    value, power, _ = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * power[: len(data)], out=sums[1:])
    return sums


def _strings(sums: np.ndarray, size: int, at=slice(None)) -> np.ndarray:
    """The hashes of the strings of ``size`` bytes at all places, or at some."""
    if isinstance(at, slice):
        return (sums[size:] - sums[:-size]) * _powers()[2][: len(sums) - size]
    return (sums[at + size] - sums[at]) * _powers()[2][at]


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def entries(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window its entry, and for each place of a short string the entry it stands for, or 0."""
    seeds = _strings(sums, SEED)
    width = WINDOW - SEED + 1
    own = _sliding(seeds, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    reach = _sliding(np.concatenate((edge, own, edge)), width, np.maximum)
    return own, np.where(seeds == reach, seeds, 0)


def stretches(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """A text in parts that overlap by all but one byte of a window; each window lies in one of them."""
    for at in range(0, max(1, len(data) - WINDOW + 1), STRETCH - WINDOW + 1):
        if len(data) - at >= WINDOW:
            yield at, np.frombuffer(data, np.uint8, min(STRETCH, len(data) - at), at)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def entry_counts(docs: DataFrame) -> DataFrame:
    """How many short strings stand for each entry: ``entry`` and ``n``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch["text"]:
                for at, data in stretches(_bytes(text)):
                    marks = entries(_hashes(data))[1]
                    marks = marks[marks != 0]
                    # Strings where two stretches overlap are counted twice, which only lets more windows through.
                    found.append(marks)
            entry, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"entry": entry.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(run, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def _later(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the same window stands earlier: in a smaller document, or before it in the same.

    The same place of a repeated row isn't earlier.
    """
    order = np.lexsort((start, doc, window))
    window, doc, start = window[order], doc[order], start[order]
    first = np.arange(len(order))
    first[1:][window[1:] == window[:-1]] = 0
    first = np.maximum.accumulate(first)
    later = np.empty(len(order), bool)
    later[order] = (doc != doc[first]) | (start != start[first])
    return later


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of neighbours that agree in all columns."""
    change = np.zeros(max(0, len(columns[0]) - 1), bool)
    for c in columns:
        change |= c[1:] != c[:-1]
    cut = np.flatnonzero(change) + 1
    return np.concatenate(([0], cut)), np.concatenate((cut, [len(columns[0])]))


def _compare_block(texts: dict[tuple[int, int], bytes], table: np.ndarray, frequent: np.ndarray) -> pd.DataFrame:
    """Windows of a block of texts: those repeated within it, and the first ones with their bytes.

    A first window of a ``frequent`` entry has its own hash as entry and no bytes. What is
    repeated needs no partner any more and is filed under its document. ``texts`` are found by
    document and version.
    """
    found, texts_in_order = [], list(texts.values())
    for k, data in enumerate(texts_in_order):
        for at, part in stretches(data):
            sums = _hashes(part)
            entry = entries(sums)[0]
            place = np.flatnonzero(passes(table, entry.view(np.int64)))
            if len(place):
                found.append((entry[place], _strings(sums, WINDOW, place), np.full(len(place), k), place + at))
    if not found:
        return pd.DataFrame({"entry": [], "doc_id": [], "version": [], "start": [], "windows": [], "bytes": []})
    entry, window, doc, start = (np.concatenate(c) for c in zip(*found))
    ids, versions = np.array(list(texts), np.int64).T
    later = _later(window, ids[doc], start)
    alone = ~later & passes(frequent, entry.view(np.int64))
    entry = np.where(later, ids[doc].view(np.uint64), np.where(alone, window, entry))
    low, high = _runs(doc, later, alone, start - np.arange(len(start)), entry)
    first, size = start[low], high - low
    cut = [None if later[i] else b"" if alone[i] else texts_in_order[doc[i]][s : s + n - 1 + WINDOW] for i, s, n in zip(low, first, size)]
    return pd.DataFrame({"entry": entry[low].view(np.int64), "doc_id": ids[doc[low]], "version": versions[doc[low]],
                         "start": first, "windows": size, "bytes": cut})


def _compare_entries(rows: pd.DataFrame) -> pd.DataFrame:
    """The windows that stand earlier, among all windows of some entries."""
    known = rows["bytes"].isna().to_numpy()
    done, rows = rows.loc[known, ["doc_id", "version", "start", "windows"]], rows[~known]
    if not len(rows):
        return done
    size = rows["windows"].to_numpy()
    entry = rows["entry"].to_numpy(np.int64).view(np.uint64)
    hashed = [_strings(_hashes(np.frombuffer(b, np.uint8)), WINDOW) if b else entry[k : k + 1] for k, b in enumerate(rows["bytes"])]
    doc, offset = np.repeat(rows["doc_id"].to_numpy(), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    start = np.repeat(rows["start"].to_numpy(), size) + offset
    later = _later(np.concatenate(hashed), doc, start)
    doc, version, start = doc[later], np.repeat(rows["version"].to_numpy(), size)[later], start[later]
    if not len(doc):
        return done
    low, high = _runs(doc, version, start - np.arange(len(start)))
    more = pd.DataFrame({"doc_id": doc[low], "version": version[low], "start": start[low], "windows": high - low})
    return pd.concat((done, more))


def with_versions(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and a ``version`` that tells texts under the same id apart."""
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("version"), "text")


def filed_windows(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The windows that may be repeated, under the ``entry`` where equal ones meet.

    Entries that occur more than ``frequent`` times are split up by the hash of the window.
    """
    counts = entry_counts(docs).filter("n > 1")
    tables = docs.sparkSession.sparkContext.broadcast(sieves(counts, "entry", F.col("n") > frequent))

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size = {}, 0
        for batch in batches:
            for *row, text in zip(batch["doc_id"], batch["version"], batch["text"]):
                block[tuple(row)] = _bytes(text)
                size += len(block[tuple(row)])
                if size >= BLOCK:
                    yield _compare_block(block, *tables.value)
                    block, size = {}, 0
        yield _compare_block(block, *tables.value)

    return with_versions(docs).mapInPandas(within, PARTS)


def repeated_windows(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Runs of windows that also start earlier: ``doc_id``, ``version``, ``start`` and the number of ``windows``."""

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[pd.DataFrame] = []  # of the last entry, which may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = batch["entry"] == batch["entry"].iloc[-1]
            if last.all() and open_rows and open_rows[-1]["entry"].iloc[-1] == batch["entry"].iloc[0]:
                open_rows.append(batch)
                continue
            yield _compare_entries(pd.concat((*open_rows, batch[~last])))
            open_rows = [batch[last]]
        if open_rows:
            yield _compare_entries(pd.concat(open_rows))

    found = filed_windows(docs, frequent)
    return found.repartition("entry").sortWithinPartitions("entry").mapInPandas(across, PLACES)


def remove_repeats(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Each document without the bytes of passages that stand earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are taken as UTF-8, null
    as empty. A byte goes if a string of 100 bytes that covers it also starts in a document
    of smaller id, or earlier in the same one. An empty table gives an empty result. Repeated rows
    all stay and lose the same bytes; different texts under one id count as one document, and so
    do all texts without an id, which come last.
    Short strings that occur more than ``frequent`` times are compared by many tasks.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and end of each run of removed bytes) and
    ``kept``, the bytes that are left.
    """
    places = repeated_windows(docs, frequent).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    joined = with_versions(docs).join(places, ["doc_id", "version"], "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["places"]):
                data, spans = _bytes(text), []
                for start, end in sorted((p["start"], p["start"] + p["windows"] - 1 + WINDOW) for p in (found if found is not None else ())):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(e for s in spans for e in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    found = joined.mapInPandas(run, "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that stand earlier."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
