"""Fill-in-the-middle samples: a text's middle goes last, so that a model learns to write it from both sides.

The text is rearranged as bytes in one buffer. Marks are inserted at two cuts, which
leaves three marked blocks in reading order; neighbouring blocks then change places by
three reversals. The same rotation the other way round restores the text exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Texts in 100 that are rearranged, and how many of those begin with their suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

SAMPLE = (
    T.StructType().add("n", T.LongType()).add("form", T.StringType())
    .add("prefix_chars", T.LongType()).add("middle_chars", T.LongType()).add("output", T.StringType())
)


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks ``start:cut`` and ``cut:end`` change places, within the buffer."""
    view = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        half = (b - a) // 2
        head = view[a : a + half].copy()
        view[a : a + half] = view[b - half : b][::-1]
        view[b - half : b] = head[::-1]


def byte_offset(text: str, data: bytes, chars: int) -> int:
    """Where the code point number ``chars`` of ``text`` begins in its UTF-8 bytes ``data``."""
    return chars if len(data) == len(text) else len(text[:chars].encode())


def rearrange(text: str, first: int, second: int, form: str) -> str:
    """``text``, cut at two code points, as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``)."""
    data = text.encode()
    a, b = (byte_offset(text, data, k) for k in (first, second))
    buffer = bytearray(data)
    buffer[b:b] = SUFFIX
    buffer[a:a] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    rotate(buffer, middle if form == "psm" else 0, suffix, len(buffer))
    return buffer.decode()


def restore(output: str, form: str) -> str:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    # The suffix has moved in front of the middle (psm) or of everything (spm): up to here.
    suffix_end = buffer.index(MIDDLE if form == "psm" else PREFIX)
    rotate(buffer, buffer.index(SUFFIX), suffix_end, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return buffer.decode()


def sample(text: str | None, draw: str) -> tuple[int, str, int | None, int | None, str]:
    """One document's sample; the first 32 hex digits of ``draw`` decide its cuts and its form."""
    text = text or ""
    h = [int(draw[k : k + 8], 16) for k in range(0, 32, 8)]
    marked = any(m.decode() in text for m in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or h[2] % 100 >= REARRANGED:
        return len(text), "plain", None, None, text
    first, second = sorted(x % (len(text) + 1) for x in h[:2])
    form = "spm" if h[3] % 100 < SUFFIX_FIRST else "psm"
    return len(text), form, first, second - first, rearrange(text, first, second, form)


@F.pandas_udf(SAMPLE)
def _samples(text: pd.Series, draw: pd.Series) -> pd.DataFrame:
    found = pd.DataFrame([sample(*row) for row in zip(text, draw)], columns=SAMPLE.names)
    return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


@F.pandas_udf(T.StringType())
def restored_text(output: pd.Series, form: pd.Series) -> pd.Series:
    """The original text, from a sample's ``output`` and ``form`` alone."""
    return pd.Series([restore(*row) for row in zip(output, form)], dtype=object)


def draws(doc_id: Column, seed: int) -> Column:
    """Random hex digits for a document, the same in every run."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """A fill-in-the-middle sample of each document of ``docs`` (``doc_id``, ``text``).

    A text is cut at two code points drawn from its id and ``seed``. One in ten texts, empty
    and null ones, and those that hold a mark themselves stay ``plain``. Repeated rows give
    equal samples, a null id counts as an empty one, other columns are ignored, and an empty
    table gives an empty result. Returns ``doc_id``, ``n`` (code points of the text), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    """
    found = docs.select("doc_id", _samples("text", draws(F.col("doc_id"), seed)).alias("sample"))
    return found.select("doc_id", "sample.*")


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Samples of every document, as digests of the output and of the text restored from it."""
    found = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
