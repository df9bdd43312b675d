"""Packing tokenised documents into training sequences of fixed length.

Documents are tokenised where they lie. Their pieces are dealt at random into
groups that one task can hold; within a group the pieces fill sequences best-fit
first, and a local search then moves and exchanges pieces between sequences that
are not full. Each step raises the sum of squared fills, which gathers the free
room in few sequences until they fall empty.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Documents of a packing group: its last sequence weighs little, and one task holds it easily.
GROUP_DOCS = 10_000
#: Words whose token ids a worker remembers, and the longest of them in bytes: 60 MB at most in all.
KNOWN_WORDS, KNOWN_LENGTH = 400_000, 40

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids as little-endian bytes, for byte-level vocabularies that never join words over white space.

    Few words make up most of a text, so the ids of words are remembered. A new word
    that the tokenizer would neither change nor split goes to its model at once.
    """

    #: Symbols; between them and a letter before them there is always a word boundary.
    _SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # Special tokens count wherever they stand in a text, before anything else is done to it.
        special = {t.content.encode(): k for k, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._special = {token: k.to_bytes(4, "little") for token, k in special.items()}
        self._cut = re.compile(b"(%s)" % (b"|".join(map(re.escape, special)) or b"(?!)")).split
        self._model = self._tokenizer.model
        # Byte-level vocabularies spell printable Latin-1 bytes as themselves, and the others, in order, from U+0100 on.
        hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
        self._spelling = {b: 256 + i for i, b in enumerate(hidden)}
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}

    def _learn(self, word: bytes) -> bytes:
        ids = self._earlier.get(word) or self._tokenise(word)
        if len(word) <= KNOWN_LENGTH:
            self._known[word] = ids
        return ids

    def _tokenise(self, word: bytes) -> bytes:
        stem = word.rstrip(self._SYMBOLS)
        text = word.decode()
        if stem[-1:].isalpha() and stem != word:
            return b"".join(self._known.get(w) or self._learn(w) for w in (stem, word[len(stem) :]))
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            spelt = word.decode("latin-1").translate(self._spelling)
            return np.array([t.id for t in self._model.tokenize(spelt)], "<u4").tobytes()
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        parts = self._cut((text or "").encode("utf-8", "replace"))
        return b"".join(self._special[part] if k % 2 else self._words(part.lower().split()) for k, part in enumerate(parts))

    def _words(self, words: list[bytes]) -> bytes:
        if len(self._known) > KNOWN_WORDS // 2:  # words that no text has needed since the last time are forgotten
            self._earlier, self._known = self._known, {}
        ids = list(map(self._known.get, words))
        if None in ids:
            ids = [self._known.get(w) or self._learn(w) if i is None else i for w, i in zip(words, ids)]
        return b"".join(ids)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, which keeps what it has learnt from task to task."""
    return WordTokenizer(definition)


def cut(doc_id: int, ids: bytes, size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of at most ``size`` tokens; only documents longer than that have several."""
    for piece, at in enumerate(range(0, len(ids), 4 * size)):
        part = ids[at : at + 4 * size]
        yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size: largest first, each into the fullest bin that takes it."""
    bins = np.empty(len(sizes), np.int64)
    room: list[tuple[int, int]] = []  # free room and bin, in order
    opened = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        k = bisect_left(room, (size, -1))
        if k < len(room):
            free, b = room.pop(k)
        else:
            free, b, opened = capacity, opened, opened + 1
        bins[i] = b
        if free > size:
            insort(room, (free - size, b))
    return bins


def local_search(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by moving pieces and exchanging one or two of them for a smaller one.

    The emptiest bin gives to bins that are at least as full, so each step raises the
    sum of squared fills. The search ends at the least possible number of bins, or
    when no bin can give any more.
    """
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    least = -(-int(sizes.sum()) // capacity)
    stuck = np.zeros(len(fill), bool)
    while np.count_nonzero(fill) > least:
        open_bins = np.flatnonzero((fill > 0) & ~stuck)
        if not len(open_bins):
            break
        source = open_bins[np.argmin(fill[open_bins])]
        if (capacity - fill[fill > 0]).sum() - (capacity - fill[source]) < fill[source]:
            break  # the others have no room for what it holds; fuller bins need even more
        own = np.flatnonzero(bins == source)
        if _give(sizes, bins, fill, capacity, source, own):
            stuck[:] = False  # the others changed, so what was stuck may go on
        else:
            stuck[source] = True
    return bins


def _give(sizes, bins, fill, capacity, source, own) -> bool:
    """One step that moves tokens from ``source`` to a bin at least as full."""
    free = np.where((fill >= fill[source]) & (fill > 0), capacity - fill, -1)
    free[source] = -1
    for i in own[np.argsort(-sizes[own])]:
        takes = np.flatnonzero(free >= sizes[i])
        if len(takes):
            _put(sizes, bins, fill, [i], takes[np.argmin(free[takes])])
            return True
    reach = np.where(free[bins] >= 0, sizes + free[bins], -1)  # largest size each piece could make way for
    # What is possible depends on the sum of the given sizes alone, so each sum is tried once,
    # and two pieces of a size stand for all of them.
    alike, pieces, tried = Counter(), [], set()
    for i, size in zip(own, sizes[own].tolist()):
        alike[size] += 1
        if alike[size] <= 2:
            pieces.append(i)
    for n in (1, 2):
        for given in combinations(pieces, n):
            size = int(sum(sizes[i] for i in given))
            if size in tried:
                continue
            tried.add(size)
            ways = np.flatnonzero((reach >= size) & (sizes < size))
            if len(ways):
                back = ways[np.argmin(sizes[ways])]
                target = bins[back]
                _put(sizes, bins, fill, [back], source)
                _put(sizes, bins, fill, list(given), target)
                return True
    return False


def _put(sizes, bins, fill, pieces, target) -> None:
    np.subtract.at(fill, bins[pieces], sizes[pieces])
    bins[pieces] = target
    fill[target] += sizes[pieces].sum()


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, group_docs: int = GROUP_DOCS
) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    A document is its token ids and an end-of-text id; null and empty texts are that id
    alone. Only documents longer than a sequence are cut. Other columns are ignored,
    repeated ids are packed as often as they occur, and an empty table gives no rows.
    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    and its place: ``sequence_id``, ``offset``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = END_OF_TEXT.to_bytes(4, "little")

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            pieces = [p for d, t in zip(batch["doc_id"], batch["text"]) for p in cut(d, tokenizer.encode(t) + end, size)]
            yield pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    def pack(key: tuple[int], pieces: pd.DataFrame) -> pd.DataFrame:
        sizes = pieces["length"].to_numpy()
        bins = local_search(sizes, best_fit(sizes, size), size)
        pieces = pieces.assign(sequence_id=(int(key[0]) << 32) + bins)
        offset = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
        return pieces.assign(offset=offset).drop(columns="pack")

    groups = max(1, -(-docs.count() // group_docs))
    pieces = docs.select("doc_id", "text").mapInPandas(tokenise, PIECES)
    dealt = pieces.withColumn("pack", F.expr(f"pmod(xxhash64(doc_id, piece), {groups}L)"))
    return dealt.groupBy("pack").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")


def vocabulary_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_file())
