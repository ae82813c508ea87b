"""Personal data found by anchors: short cues located in one pass, then expanded by local parsers."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

DIGITS = "0123456789"
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A web address is personal if it carries a user's name before the host.
LOGIN = re.compile(r"://[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+[^\s\"'<>]*")
BETWEEN_CUE_AND_NUMBER = re.compile(r"(?:[ \t]{0,9}(?:number|no\.?|nr\.?|id))?[ \t]{0,9}[:=#]?[ \t]{0,9}", re.I | re.A)
# One group of letters and digits, then groups of digits.
ACCOUNT = re.compile(r"[A-Za-z]{0,4}[0-9][0-9A-Za-z]{0,19}(?:[ -][0-9]{1,20}){0,9}(?![0-9A-Za-z])")
LETTERS_AND_DIGITS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
CUES = ("iban", "account", "passport", "ssn", "social security")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _iban(code: str) -> bool:
    return (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()
            and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1)


def _iban_end(text: str, begin: int) -> int | None:
    """Where the longest valid code that starts here ends; blanks or hyphens may part its groups."""
    code, end = "", None
    for at in range(begin, len(text)):
        if text[at] in LETTERS_AND_DIGITS and len(code) < 34:
            code += text[at]
            if text[at + 1:at + 2] not in LETTERS_AND_DIGITS and _iban(code):
                end = at + 1
        elif text[at] not in " -" or text[at - 1] in " -":
            break
    return end


def _email(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    begin = at
    while begin > done and text[begin - 1] in LOCAL_PART:
        begin -= 1
    found = DOMAIN.match(text, at + 1) if begin < at else None
    return found and (begin, found.end(), True)


def _ip(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    begin = at
    while begin > done and text[begin - 1] in DIGITS:
        begin -= 1
    found = ADDRESS.match(text, begin)
    return found and (begin, found.end(), all(map(_small, found[0].split("."))))


def _card(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, at)
    digits = re.sub("[ -]", "", found[0])
    return at, found.end(), 13 <= len(digits) <= 19 and _luhn(digits)


def _phone(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (at, found.end(), 9 <= len(re.sub("[^0-9]", "", found[0])) <= 15)


def _url(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    begin = at
    while begin > done and text[begin - 1].isascii() and text[begin - 1].isalpha():
        begin -= 1
    found = LOGIN.match(text, at) if begin < at else None
    return found and (begin, found.end(), True)


def _account(text: str, at: int, done: int) -> tuple[int, int, bool] | None:
    cue = next(c for c in CUES if text[at:at + len(c)].lower() == c)
    if at and text[at - 1].isalnum():
        return None
    begin = BETWEEN_CUE_AND_NUMBER.match(text, at + len(cue)).end()
    if cue == "iban":
        end = _iban_end(text, begin)
        return end and (begin, end, True)
    found = ACCOUNT.match(text, begin)
    return found and (begin, found.end(), 6 <= sum(c in DIGITS for c in found[0]) <= 20)


PARSERS: dict[str, Callable[[str, int, int], tuple[int, int, bool] | None]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url, "account": _account}


@cache
def _anchors() -> ahocorasick.Automaton:
    """All cues in one automaton, each with its length and kind."""
    words = {"@": "email", "://": "url", **{"+" + d: "phone" for d in DIGITS}}
    for a, b in product(DIGITS, DIGITS):
        words |= {a + "." + b: "ip", a + b: "card", a + " " + b: "card", a + "-" + b: "card"}
    for cue in CUES:
        words |= dict.fromkeys((cue, cue.upper(), cue.capitalize(), cue.title()), "account")
    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every piece of personal data, by kind, then start, in code points.

    Within a kind, matches are leftmost and don't overlap; a match that fails its check
    (Luhn, ranges, number of digits) is dropped together with the text that it covers.
    """
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _anchors().iter(text or ""):
        at = last - length + 1
        if at >= done[kind] and (match := PARSERS[kind](text, at, done[kind])):
            begin, done[kind], valid = match
            if valid:
                found[kind].append((kind, begin, done[kind]))
    return [span for kind in KINDS for span in found[kind]]


@F.arrow_udf(SPANS)
def spans_of(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in texts], kind)


def mask(text: str | None) -> str | None:
    """The text with each piece of personal data replaced by its kind in angle brackets."""
    parts, at = [], 0
    for begin, end, kind in sorted((b, e, k) for k, b, e in find_spans(text)):
        if begin >= at:
            parts += [text[at:begin], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array) -> pa.Array:
    return pa.array([mask(t.as_py()) for t in texts], pa.string())


def mask_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked; null texts stay null."""
    return docs.withColumn(text_col, masked(F.col(text_col)))


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the four base kinds and all spans: one row per row of ``docs``.

    A null or empty text has no spans; only doc_id and text are read.
    """
    spans = F.col("found")
    counts = [F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = _joined(_of_kind(spans, *BASE_KINDS))
    return docs.select("doc_id", spans_of("text").alias("found")).select(
        "doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(spark.read.parquet(f"{root}/documents.parquet"))
