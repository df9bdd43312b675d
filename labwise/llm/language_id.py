"""Language identification by prediction by partial matching.

For each language, counts of bytes after every context of up to three bytes form a tree.
A byte is coded in the longest context that is known; where it was never seen there, an
escape is coded first and the context gets shorter. The language whose frozen counts
code a text in the fewest bits is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labwise.operators.joins import bounded_broadcast
from labwise.session import stored

#: Longest context in bytes; a context and the byte after it fit in 32 bits.
ORDER = 3
#: About as many documents of each language, drawn by a hash of their id, fit the counts.
FIT_DOCS = 20_000

#: Letters in lower case, digits all alike, white space as a space.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x30 if 0x30 <= b <= 0x39 else 0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def contexts(text: str | None) -> np.ndarray:
    """Each byte of a text with the three before it, as one number; the text starts after spaces."""
    data = np.frombuffer(b"   " + (text or "").encode("utf-8", "replace").translate(_FOLD), np.uint8).astype(np.uint32)
    return data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]


class ContextTrees:
    """The code length of every byte in every known context, for all languages at once.

    ``counts`` has a row for each language and context: ``lang``, ``gram`` and ``n``.
    """

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        column = np.searchsorted(self.langs, counts["lang"])
        grams = counts["gram"].to_numpy().astype(np.uint32)
        self.orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for order in range(ORDER + 1):
            known, at = np.unique(grams & np.uint32(2 ** (8 * (order + 1)) - 1), return_inverse=True)
            n = np.zeros((len(known), len(self.langs)))
            np.add.at(n, (at, column), counts["n"].to_numpy())
            above, of = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((len(above), len(self.langs))), np.zeros((len(above), len(self.langs)))
            np.add.at(total, of, n)
            np.add.at(kinds, of, n > 0)
            # An escape counts as often as there are different bytes; an unknown context costs nothing.
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0.0)
            if order:
                less = shorter[np.searchsorted(self.orders[-1][0], known & np.uint32(2 ** (8 * order) - 1))]
            else:
                less = np.full((len(known), len(self.langs)), 8.0)
            with np.errstate(divide="ignore", invalid="ignore"):
                seen = np.log2((total + kinds)[of]) - np.log2(n)
            shorter = np.where(n > 0, seen, escape[of] + less)
            self.orders.append((known, shorter.astype(np.float32), above, escape.astype(np.float32)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """The code length of a text in each language."""
        total = np.zeros(len(self.langs))
        for order in range(ORDER, -1, -1):
            known, cost, above, escape = self.orders[order]
            grams = grams & np.uint32(2 ** (8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            found = known[at] == grams
            total += cost[at[found]].sum(axis=0, dtype=np.float64)
            grams = grams[~found]
            if not len(grams):
                return total
            context = grams >> np.uint32(8)
            at = np.minimum(np.searchsorted(above, context), len(above) - 1)
            total += escape[at[above[at] == context]].sum(axis=0, dtype=np.float64)
        return total + 8.0 * len(grams)


def context_counts(docs: DataFrame, fit_docs: int) -> DataFrame:
    """How often each byte follows each context in the documents of each language."""
    share = stored(docs.groupBy("lang").agg((F.lit(float(fit_docs)) / F.count("*")).alias("share")), "languages")
    # Languages are few, so the texts stay where they are instead of meeting by language.
    drawn = docs.join(bounded_broadcast(share), "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([contexts(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})

    counts = drawn.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def identify_languages(docs: DataFrame, training: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """The language of each document of ``docs`` (``doc_id``, ``text``), from its text alone.

    ``training`` has ``doc_id``, ``text`` and ``lang``; rows without a text or a language teach nothing.
    Texts that are null or have no letter are ``und`` with score 0, and so is every text if
    nothing was learnt. Other columns are ignored; an empty table gives an empty result.
    Repeated rows get equal results. Returns ``doc_id``, ``lang_pred`` and ``score``, the share of the likelihood of all languages.
    """
    known = training.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    counts = context_counts(known, fit_docs).toPandas()
    trees = docs.sparkSession.sparkContext.broadcast(ContextTrees(counts) if len(counts) else None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex

        letter, model = regex.compile(r"\p{L}"), trees.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if model is None or not text or not letter.search(text):
                    rows.append((doc_id, "und", 0.0))
                    continue
                bits = model.bits(contexts(text))
                best = int(np.argmin(bits))
                rows.append((doc_id, model.langs[best], 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
