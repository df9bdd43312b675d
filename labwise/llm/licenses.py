"""Licence notices in texts: fixed phrases, and longer notices with typing errors.

A notice that occurs with at most k errors contains one of any k + 1 pieces of it
unchanged. These pieces are looked up exactly; only around a hit does a bounded-error
regular expression look for the notice itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that count where their words stand consecutively, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common notices, which may hold errors, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: Letters of a notice for each error that it may hold.
LETTERS_PER_ERROR = 9

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_WORDS = bytes(b if b >= 0x80 or b in _LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

MATCHES = "array<struct<label string, start long, n_words int, errors int, similarity double, exact boolean>>"


@lru_cache
def _search(notice: str):
    """The errors allowed, the notice's pieces with their places, and its expression."""
    import regex

    errors = len(notice) // LETTERS_PER_ERROR
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    pieces = [(notice[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (notice.encode(), errors))
    return errors, pieces, pattern


def exact_places(text: bytes, phrase: bytes) -> Iterator[int]:
    """Every place of ``phrase`` in ``text``, both with a space around each word."""
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def fuzzy_places(text: bytes, notice: str) -> Iterator[tuple[int, int, int]]:
    """Start, end and errors of each place where ``notice`` occurs with few errors."""
    errors, pieces, pattern = _search(notice)
    done = 0
    for at in sorted({max(0, hit - place) for piece, place in pieces for hit in exact_places(text, piece)}):
        if at + errors < done:
            continue
        low = max(done, at - errors - 1, 0)
        found = pattern.search(text, low, min(len(text), at + len(notice) + errors + 1))
        if found:
            done = found.end()
            yield found.start(), found.end(), sum(found.fuzzy_counts)


def scan(text: str | None, phrases: dict[str, str], notices: dict[str, str]) -> tuple[int, list[tuple]]:
    """The number of words of a text and its matches, by their first word."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    line = b" " + b" ".join(words) + b" "
    found = [
        (label, line.count(b" ", 0, at), phrase.count(" ") + 1, 0, 1.0, True)
        for phrase, label in phrases.items()
        for at in exact_places(line, b" " + phrase.encode() + b" ")
    ]
    for notice, label in notices.items():
        for start, end, errors in fuzzy_places(line, notice):
            size = line.count(b" ", start, end) + 1
            found.append((label, line.count(b" ", 0, start) - 1, size, errors, 1 - errors / len(notice), False))
    return len(words), sorted(found, key=lambda m: (m[1], m[0], not m[5]))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The licence notices of each document of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z in lower case. Null and empty texts have no words and no matches; other columns
    are ignored, and an empty table gives an empty result. Returns one row per document:
    ``doc_id``, ``n_words`` and ``matches``, each with its label, first word (from 0), number of
    words, errors, similarity, and whether it is one of the exact ``phrases``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("label", "start", "n_words", "errors", "similarity", "exact")
        for batch in batches:
            rows = [(d, n, [dict(zip(names, m)) for m in found]) for d, (n, found) in
                    zip(batch["doc_id"], (scan(t, phrases, notices) for t in batch["text"]))]
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, n_words long, matches {MATCHES}")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels, places and a score of the licence notices of every document."""
    found = license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = found.withColumn("base", F.filter("matches", lambda m: m["exact"]))

    def labels(matches: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{matches}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels("base").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )
