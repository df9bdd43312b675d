"""Personal data in texts, also where it is written so that programs should miss it.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it
stands. Disguised ones are found after a chain of transducers has rewritten the text:
look-alike characters become ASCII, spelled digits become digits, and written-out "at" and
"dot" become symbols. Each transducer records which stretch of its input every stretch of
its output came from, so a span of the rewritten text leads back to the characters of the
original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match begins where its run of digits begins: what follows the run decides, not where one starts in it.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: The digits that a written number of each kind may have.
CARD_DIGITS, PHONE_DIGITS = range(16, 20), range(8, 16)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each "@" with a domain behind it, back over the characters that a name may have."""
    done = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            done = found.end()
            yield start, done


def ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in found[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield found.span()


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() < 2 * CARD_DIGITS.stop:
            digits = _digits(found[0])
            if len(digits) in CARD_DIGITS and luhn(digits):
                yield found.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if len(_digits(found[0])) in PHONE_DIGITS:
            yield found.span()


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = dict(zip(KINDS, (emails, ips, cards, phones)))


@dataclass
class Rewritten:
    """A text after some stretches of it were replaced, and where each stretch came from."""

    text: str
    #: For each replacement that moved what follows, in order: start and end in ``text``, start and end in the input.
    edits: list[tuple[int, int, int, int]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the input behind ``text[start:end]``; replacements count whole."""
        before = bisect_right(self.edits, start, key=lambda e: e[0])
        if before:
            _, done, low, high = self.edits[before - 1]
            start = low if start < done else high + start - done
        within = bisect_left(self.edits, end, key=lambda e: e[0])
        if within:
            _, done, _, high = self.edits[within - 1]
            end = high + max(0, end - done)
        return start, end


def transduce(text: str, pattern: re.Pattern, output: Callable[[re.Match], str]) -> Rewritten:
    """Replace every match of ``pattern`` by its ``output``, from left to right."""
    parts, edits, read, written = [], [], 0, 0
    for found in pattern.finditer(text):
        new = output(found)
        begin = written + found.start() - read
        parts += (text[read : found.start()], new)
        read, written = found.end(), begin + len(new)
        if len(new) != len(found[0]):
            edits.append((begin, written, *found.span()))
    return Rewritten("".join((*parts, text[read:])), edits)


#: Cyrillic and Greek letters that look like ASCII ones.
LOOKALIKES = {
    **dict(zip("\u0430\u0435\u043e\u0440\u0441\u0443\u0445\u0455\u0456\u0458", "aeopcyxsij")),
    **dict(zip("\u0410\u0412\u0415\u041a\u041c\u041d\u041e\u0420\u0421\u0422\u0423\u0425\u0405\u0406\u0408", "ABEKMHOPCTYXSIJ")),
    **dict(zip("\u03b1\u03bd\u03bf\u03c1", "avop")),
    **dict(zip("\u0391\u0392\u0395\u0396\u0397\u0399\u039a\u039c\u039d\u039f\u03a1\u03a4\u03a5\u03a7", "ABEZHIKMNOPTYX")),
}
#: Characters that take no room and may stand inside a word: soft hyphen, zero-width spaces and joiners.
INVISIBLE = "[\u00ad\u200b-\u200d\u2060\ufeff]+"
#: Dashes from hyphen to minus.
DASHES = "\u2010\u2011\u2012\u2013\u2212"


@lru_cache(maxsize=4096)
def plain_character(char: str) -> str:
    """The ASCII character that ``char`` looks like, else ``char`` itself."""
    if char in DASHES:
        return "-"
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    digit = unicodedata.decimal(char, None)
    folded = unicodedata.normalize("NFKC", char) if digit is None else str(digit)
    return folded if len(folded) == 1 and " " <= folded <= "~" else char


#: Where such characters lie: everything but ASCII, accented Latin letters and most punctuation.
FOREIGN = (
    "[\u00a0\u0370-\u052f\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u2000-\u200a\u2010-\u2013\u2024\u202f\u2070-\u2089\u2212"
    "\u2460-\u24ff\ufe50-\ufe6b\uff01-\uff5e\U0001d400-\U0001d7ff]+"
)

#: Digits as words, in the languages that texts mostly use.
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "zwo": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}


def _any_of(words: Iterable[str]) -> str:
    """A pattern for ``words`` in lower case, capitalised or in capitals, grouped by their first letter."""
    ends: dict[str, list[str]] = {}
    for word in sorted({w for word in words for w in (word, word.capitalize(), word.upper())}, reverse=True):
        ends.setdefault(word[0], []).append(re.escape(word[1:]))
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in ends.items()) + ")"


_DIGIT = _any_of(DIGIT_WORDS)
_DOT, _AT = _any_of(["dot", "punkt", "point", "punto"]), _any_of(["at", "arobase", "arroba"])
_NAME, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_OPEN, _CLOSE = r"(?: [\[({<]|[\[({<]) ?", r" ?[\])}>] ?"
#: Endings of host names before which the bare word "at" counts, if their dot is written out too.
ENDINGS = _any_of("com org net edu gov info io co ca de fr es eu uk us ch at".split())


def _digits_of(found: re.Match) -> str:
    return "".join(DIGIT_WORDS.get(w, w) for w in re.split("[ -]", found[0].lower()))


#: The transducers, in order: what each replaces, and by what.
STEPS: tuple[tuple[re.Pattern, Callable[[re.Match], str]], ...] = tuple((re.compile(pattern), output) for pattern, output in (
    (INVISIBLE, lambda found: ""),
    (FOREIGN, lambda found: "".join(map(plain_character, found[0]))),
    # Digit words count next to another digit or a written-out dot; alone they are ordinary prose.
    (rf"\b{_DIGIT}(?:(?:[ -](?:{_DIGIT}|[0-9])\b)+|(?= {_DOT} ))", _digits_of),
    (rf"\b{_DOT} {_DIGIT}\b", lambda found: "dot " + _digits_of(re.search("[^ ]+$", found[0]))),
    (r"[Pp](?:lus|LUS) (?=[0-9])", lambda found: "+"),
    # The bare word "at" is common, so it counts only before a host name whose last dot is written out.
    (rf" (?<={_NAME} ){_AT} (?={_LABEL}+(?:(?:\.|{_OPEN}{_DOT}{_CLOSE}| {_DOT} ){_LABEL}+)*(?:{_OPEN}{_DOT}{_CLOSE}| {_DOT} ){ENDINGS}\b)",
     lambda found: "@"),
    (rf" (?<={_LABEL} ){_DOT} (?={_LABEL})", lambda found: "."),
    (rf"{_OPEN}(?:{_DOT}|\.){_CLOSE}(?={_LABEL})", lambda found: "."),
    (rf"{_OPEN}(?:{_AT}|@){_CLOSE}(?={_LABEL}+\.{_LABEL})", lambda found: "@"),
    (rf"(?: @ ?|@ )(?={_LABEL}+\.{_LABEL})", lambda found: "@"),
))


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of what the finders see once ``text`` is rewritten."""
    passes, given = [], text
    for pattern, output in STEPS[2:] if text.isascii() else STEPS:
        passes.append(transduce(text, pattern, output))
        text = passes[-1].text
    if text == given:
        return
    for kind, find in FINDERS.items():
        for start, end in find(text):
            for done in reversed(passes):
                start, end = done.source(start, end)
            yield kind, start, end


def personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was disguised, for each find in ``text``, by kind and place."""
    text = text or ""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    found = [(kind, *span, False) for kind in KINDS for span in plain[kind]]
    for kind, start, end in disguised(text):
        k = bisect_left(plain[kind], end, key=lambda span: span[0])
        if not k or plain[kind][k - 1][1] <= start:
            found.append((kind, start, end, True))
    return sorted(found, key=lambda f: (KINDS.index(f[0]), f[1]))


SPANS = T.ArrayType(
    T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType()).add("disguised", T.BooleanType())
)


@F.pandas_udf(SPANS)
def _found(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(SPANS.elementType.names, f)) for f in personal_data(t)] for t in texts], dtype=object)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each document of ``docs`` (``doc_id``, ``text``).

    Spans count code points, with an exclusive end, and refer to the text as given. A disguised
    find that overlaps a plain one of its kind is left out. Null and empty texts have none,
    repeated rows give equal rows, other columns are ignored, and an empty table gives an empty
    result. Returns ``doc_id`` and ``spans``: ``kind``, ``start``, ``end``, ``disguised``, by kind and start.
    """
    return docs.select("doc_id", _found("text").alias("spans"))


def personal_data_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of personal data in every document; the counts and the digest cover what stands there undisguised."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("spans")).alias("spans")
    )
