"""Personal data in texts: e-mail and IP addresses, card and phone numbers, plain and disguised.

Plain ones are found in the text as it is. Then transducers rewrite the text: look-alike characters
become ASCII, spelled digits become digits, and "at" and "dot" in brackets or words become ``@`` and
``.``. Each piece of the rewritten text remembers where it came from, so whatever is found there is
given as a span of the original text. All positions count code points, ends are exclusive.

Texts are read one by one in the tasks that scan them; nothing is shuffled.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import read_corpus

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starts at a digit that follows none, so that long runs of digits are read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")

# Letters of other alphabets that look like ASCII ones, and dashes that look like a hyphen.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅοαενρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒−", "aeopcyxijsdhqwABEKMHOPCTYXIJSoaevpikABEZHIKMNOPTYX----", strict=True))
# Zero-width characters and soft hyphens, which split identifiers invisibly.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# The digits 0 to 9 as spelled in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(digit) for words in DIGIT_WORDS for digit, word in enumerate(words.split())}

_DIGIT = rf"(?:{'|'.join(sorted(_DIGIT_OF, key=len, reverse=True))})"
_DOT_WORD = r"(?:dot|point|punkt|punto)"
_IN_BRACKETS = r"\s*[(\[{{<]\s*{}\s*[)\]}}>]\s*"
_AT = _IN_BRACKETS.format("(?:at|@)")
_DOT = rf"(?:{_IN_BRACKETS.format(rf'(?:{_DOT_WORD}|\.)')}|\s+dot\s+)"
_NAME = rf"(?<![\w.%+-])[A-Za-z0-9_%+-]+(?:(?:{_DOT}|\.)[A-Za-z0-9_%+-]+)*"
_LABEL = "[A-Za-z0-9-]+"
# Addresses with a bracketed "at", or with a plain one and a disguised dot: "at" and "." alone are prose.
_ADDRESS = rf"{_NAME}(?:{_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL})+|(?:\s+at\s+|@){_LABEL}(?:{_DOT}{_LABEL})+)"
# A run of spelled digits, with "plus" before and "dot" between them.
_FEWEST_DIGITS = 4
_SPELLED = rf"\b(?:plus\s+)?{_DIGIT}(?:(?:[\s,-]+|\s+{_DOT_WORD}\s+){_DIGIT}){{{_FEWEST_DIGITS - 1},}}\b"
_DISGUISE = re.compile(rf"(?P<hidden>[{_INVISIBLE}]+)|(?P<spelled>{_SPELLED})|(?P<address>{_ADDRESS})", re.IGNORECASE)
# What stands for a sign or digit inside a disguise, and what for.
_PIECES = {
    "hidden": re.compile(rf"(?P<gap>[{_INVISIBLE}]+)"),
    "spelled": re.compile(rf"(?P<dot>\s+{_DOT_WORD}\s+)|(?P<plus>plus\s+)|(?P<digit>{_DIGIT})|(?P<gap>[\s,-]+)", re.IGNORECASE),
    "address": re.compile(rf"(?P<at>{_AT}|\s+at\s+)|(?P<dot>{_DOT})", re.IGNORECASE),
}
_SIGNS = {"at": "@", "dot": ".", "plus": "+", "gap": ""}
_OPENED = re.compile(rf"[(\[{{<]\s*(?:at|@|\.|{_DOT_WORD})")


def may_be_disguised(text: str) -> bool:
    """Whether ``text`` holds what every disguise has; it spares most texts the search for them."""
    if not text.isascii() and any(char in text for char in _INVISIBLE):
        return True
    lower = text.lower()
    if "dot" in lower or _OPENED.search(lower):
        return True
    # The first and the last one may touch other signs.
    words = lower.replace("-", " ").replace(",", " ").split()
    return sum(map(_DIGIT_OF.__contains__, words)) >= _FEWEST_DIGITS - 2


class _AsciiForms(dict):
    """Characters by their ASCII form; found by rule when first met. Characters without one stay."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        form = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        if unicodedata.category(char) == "Nd":
            form = str(unicodedata.decimal(char))
        fits = len(form) == 1 and form.isascii() and unicodedata.category(char) not in ("No", "Lo", "Zs")
        self[code] = ord(form) if fits else code
        return self[code]


_ASCII_FORMS = _AsciiForms()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their ``@`` so that long runs of letters are read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found.group().split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", found.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *found.span()
    for found in _PHONE.finditer(text):
        if 9 <= len(_NO_DIGIT.sub("", found.group())) <= 15:
            yield "phone", *found.span()


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of undisguised personal data, by kind and start."""
    return [("email", *span) for span in _emails(text)] + list(_numbers(text))


class Rewritten:
    """A text put together from pieces of another one, with a way back from positions to the source."""

    def __init__(self, source: str) -> None:
        self.source, self.text, self._read = source, "", 0
        self._pieces: list[str] = []
        self._starts: list[int] = []
        self._spans: list[tuple[int, int, bool]] = []
        self._length = 0

    def _add(self, piece: str, end: int, copied: bool) -> None:
        if piece:
            self._pieces.append(piece)
            self._starts.append(self._length)
            self._spans.append((self._read, end, copied))
            self._length += len(piece)
        self._read = end

    def replace(self, start: int, end: int, sign: str) -> None:
        """Copy the source up to ``start`` and let ``sign`` stand for the source from there to ``end``."""
        self._add(self.source[self._read : start], start, True)
        self._add(sign, end, False)

    def finish(self) -> None:
        self._add(self.source[self._read :], len(self.source), True)
        self.text = "".join(self._pieces)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from ``start`` to ``end`` came from."""
        first, last = (bisect_right(self._starts, at) - 1 for at in (start, end - 1))
        (begin, _, copied), (until, stop, copied_last) = self._spans[first], self._spans[last]
        begin += (start - self._starts[first]) * copied
        return begin, until + end - self._starts[last] if copied_last else stop


def undisguise(text: str) -> Rewritten:
    """``text`` with look-alikes, spelled digits and disguised signs rewritten as plain ASCII."""
    rewritten = Rewritten(text if text.isascii() else text.translate(_ASCII_FORMS))
    for disguise in _DISGUISE.finditer(rewritten.source) if may_be_disguised(rewritten.source) else ():
        for piece in _PIECES[disguise.lastgroup].finditer(rewritten.source, *disguise.span()):
            sign = _SIGNS.get(piece.lastgroup)
            rewritten.replace(*piece.span(), _DIGIT_OF[piece.group().lower()] if sign is None else sign)
    rewritten.finish()
    return rewritten


def find_personal_data(text: str) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, disguised)`` by kind and start: all plain spans, and disguised ones beyond them."""
    plain = find_plain(text)
    spans = [(kind, start, end, False) for kind, start, end in plain]
    rewritten = undisguise(text)
    for kind, start, end in find_plain(rewritten.text) if rewritten.text != text else ():
        first, last = rewritten.source_span(start, end)
        if not any(k == kind and s <= first and last <= e for k, s, e in plain):
            spans.append((kind, first, last, True))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def _spans_of(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "disguised")
    found = [[dict(zip(names, span, strict=True)) for span in find_personal_data(text or "")] for text in texts.to_pylist()]
    types = zip(names, (pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True)
    return pa.array(found, pa.list_(pa.struct(list(types))))


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, personal_data)``: the spans of each row's whole text by kind and start.

    Other columns than ``doc_id`` and ``text`` are ignored, and repeated rows are marked each. A null or
    empty text has no spans.
    """
    return docs.select("doc_id", F.arrow_udf(_spans_of, SPAN_TYPE)("text").alias("personal_data"))


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise_personal_data(marked: DataFrame) -> DataFrame:
    """Per document: plain spans of each kind counted, their digest, and all spans as ``kind:start:end``."""
    plain = F.filter("personal_data", lambda s: ~s["disguised"])
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size("plain") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    digest = F.sha2(_joined(F.col("plain")).cast("binary"), 256).alias("base_sha256")
    return marked.withColumn("plain", plain).select("doc_id", *counts, digest, _joined(F.col("personal_data")).alias("spans"))


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every text of the ``documents`` table."""
    return summarise_personal_data(mark_personal_data(read_corpus(spark, folder, "documents")))
