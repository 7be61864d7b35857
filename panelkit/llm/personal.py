"""Personal data in texts: plain and disguised e-mail, IP, card and phone numbers.

Plain identifiers are matched in the text itself. For disguised ones, three rewriting steps in a
row normalise the text: look-alike characters, spelled digits, and words for "@" and ".". Each
step keeps, for every character it writes, the range of source characters it stands for, so what
is found in the normalised text can be marked, masked or cut in the source.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits, so the look-behind only saves futile starts.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters and signs of other scripts that look like ASCII ones.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανⅼ․。．＠﹫‐‑‒–—−－",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoavl...@@-------", strict=True))
LOOKALIKES |= {chr(0xFF01 + k): chr(0x21 + k) for k in range(94)}  # full-width forms
LOOKALIKES |= {chr(zero + k): str(k) for zero in (0x660, 0x6F0, 0x966, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC,
                                                  0x1D7F6) for k in range(10)}
#: Characters without width, written to break up an identifier.
INVISIBLE = dict.fromkeys("​‌‍⁠﻿­", "")
LOOKALIKE = re.compile("[" + re.escape("".join({**LOOKALIKES, **INVISIBLE})) + "]")

DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
SPELLED = re.compile(rf"(?:\bplus[ ,-]+)?\b{_DIGIT}(?:[ ,-]+{_DIGIT})+\b", re.IGNORECASE)
SPELLED_PART = re.compile(rf"plus[ ,-]+|{_DIGIT}[ ,-]*", re.IGNORECASE)

SPELLED_PAIR = re.compile(rf"{_DIGIT}[ ,-]+{_DIGIT}")

_OPEN, _SHUT = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
BRACKETED = re.compile(rf"(?<=[\w.%+-]){_OPEN}(?:(at|@)|dot|\.){_SHUT}(?=\w)", re.IGNORECASE)
WORDED = re.compile(r"(?<![\w.%+@-])[\w.%+-]++(?: +at +|@)[\w-]++(?:\.[\w-]++)* +dot +[\w-]++"
                    r"(?:(?: +dot +|\.)[\w-]++)*", re.IGNORECASE | re.ASCII)
#: Words that stand before "at" and a site's name in plain sentences, so they are no local part.
_BEFORE_SITE = """about accessed again all anything archived are article available back based be been blog book bought
    browse buy call check click code data documentation download downloaded downloads event everything find follow for
    found free be go going her here him hosted hosting is it join learn listed live located look looked looking looks me
    more now online or order out page pages participate photos posted project published purchase purchased read register
    released see seen shop sign site sold source start stay stop store them there this tickets today up us version video
    visit was website were work worked working works write you"""
#: A bare "at" before a domain with real dots: "jo at example.org", but not "see us at example.org/faq".
WORDED_AT = re.compile(
    r"(?<![\w.%+@-])(?!(?i:" + "|".join(_BEFORE_SITE.split()) + r") )(?=[0-9.%+-]*[A-Za-z_])[\w.%+-]++ +[Aa][Tt] +"
    r"(?!(?i:www)\.)(?:[\w-]+\.)+(?!(?i:css|csv|exe|html?|java|jpg|js|json|pdf|php|png|txt|xml)\b)"
    r"(?:[a-z]{2,}|[A-Z]{2,})(?![\w/@-]|\.\w)", re.ASCII)
AT_DOMAIN = re.compile(r" at +[\w-]+\.[\w-]", re.ASCII)
WORDED_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?: +dot +|\.)[0-9]{1,3}){3}(?![\w.])", re.IGNORECASE)
WORDED_PART = re.compile(r" +(?:(at)|dot) +", re.IGNORECASE)
#: Right beside a whole plain identifier, these are punctuation and not a hyphen of it.
DASHES = ("–", "—")


class Rewritten:
    """A text after rewriting, with the source range of each of its characters."""

    def __init__(self, text: str) -> None:
        self.text, self.first, self.last = text, range(len(text)), range(1, len(text) + 1)

    def replace(self, pattern: re.Pattern[str], write: Callable[[re.Match[str]], str]) -> None:
        """Replace each match; the characters written stand for the whole match."""
        text, first, last, end = [], [], [], 0
        for match in pattern.finditer(self.text):
            new = write(match)
            text += [self.text[end:match.start()], new]
            first += [*self.first[end:match.start()], *[self.first[match.start()]] * len(new)]
            last += [*self.last[end:match.start()], *[self.last[match.end() - 1]] * len(new)]
            end = match.end()
        if text:
            self.text = "".join([*text, self.text[end:]])
            self.first, self.last = [*first, *self.first[end:]], [*last, *self.last[end:]]


def plain_spans(text: str) -> list[Span]:
    """(start, kind, end) of plain identifiers, by start and then kind; kinds may overlap.

    Within a kind the leftmost match counts and the search goes on behind it. Matches with an
    impossible value (an IP part over 255, a wrong check digit, too few or many digits) are
    dropped without another try.
    """
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > end and text[first - 1] in LOCAL_PART:
            first -= 1
        if first < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((first, 0, end))
        at = text.find("@", max(at + 1, end))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
                  if all(len(part) <= 3 and int(part) <= 255
                         for part in (p.lstrip("0") or "0" for p in m[0].split(".")))]
    for match in CARD.finditer(text):
        if 14 <= match.end() - match.start() <= 37:
            digits = [int(c) for c in match[0] if c not in " -"]
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _spell(match: re.Match[str]) -> str:
    return SPELLED_PART.sub(lambda m: DIGITS.get(re.match("[a-z]+", m[0].lower())[0], "+"), match[0])


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans found only after normalising; they may overlap plain ones, but reach beyond them."""
    lower = text.lower()
    odd = LOOKALIKE.search(text) is not None
    if not (odd or " dot " in lower or AT_DOMAIN.search(lower) or SPELLED_PAIR.search(lower)
            or any(c in text for c in "[({<") and BRACKETED.search(text)):
        return []
    out = Rewritten(text)
    if odd:
        out.replace(LOOKALIKE, lambda m: LOOKALIKES.get(m[0], ""))
    out.replace(SPELLED, _spell)
    out.replace(BRACKETED, lambda m: "@" if m[1] else ".")
    for pattern in (WORDED, WORDED_AT, WORDED_IP):
        out.replace(pattern, lambda m: WORDED_PART.sub(lambda p: "@" if p[1] else ".", m[0]))
    if out.text == text:
        return []
    found = []
    for a, kind, b in plain_spans(out.text):
        a, b = out.first[a], out.last[b - 1]
        for x, _, y in plain:
            if a < x < b and text[a:x].rstrip().endswith(DASHES):
                a = x
            if a < y < b and text[y:b].lstrip().startswith(DASHES) and "." not in text[y:b]:
                b = y
        if not any(x <= a and b <= y for x, _, y in plain):
            found.append((a, kind, b))
    return found


def _written(spans: list[Span]) -> str:
    return ",".join([f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans])


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind's name."""
    out, end = [], 0
    for a, kind, b in spans:
        if a >= end:
            out += [text[end:a], f"<{KINDS[kind].upper()}>"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows with identifiers in the text, plain and disguised, replaced by their kind."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            plain = plain_spans(text or "")
            spans = sorted([*plain, *disguised_spans(text or "", plain)])
            return masked(text, spans) if spans else text

        return pd.Series([one(text) for text in texts], texts.index, object)

    return docs.withColumn(text_column, mask(text_column))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find identifiers in each whole text; positions are in characters, ends exclusive.

    Returns the id column; n_email, n_ip, n_card and n_phone, the counts of plain identifiers;
    n_disguised, the number of further ones, and of those with only a part in plain characters;
    plain_spans and spans, as kind:start:end joined by commas, without and with the disguised ones.
    Null texts count as empty. Rows are independent of each other.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id").schema
    for kind in KINDS:
        schema = schema.add(f"n_{kind}", "long")
    schema = schema.add("n_disguised", "long").add("plain_spans", "string").add("spans", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                rows = []
                for text in part.column(1).to_pylist():
                    plain = plain_spans(text or "")
                    more = disguised_spans(text or "", plain)
                    spans = sorted([*plain, *more]) if more else plain
                    kinds = [kind for _, kind, _ in plain]
                    rows.append((*(kinds.count(k) for k in range(4)), len(more), _written(plain), _written(spans)))
                columns = [part.column(0), *(
                    pa.array(x, pa.int64() if k < 5 else pa.string()) for k, x in enumerate(zip(*rows, strict=True)))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of plain identifiers, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS),
                        F.sha2("plain_spans", 256).alias("base_sha256"), "spans", "n_disguised")
