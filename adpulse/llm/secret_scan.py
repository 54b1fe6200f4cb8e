"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern.  Other long strings are tested for randomness over
the alphabet of their inferred encoding: chi-squared uniformity of the characters, the
number of runs of character classes, and serial correlation.  Each string gets the
probability that ordinary text of its length would look as random.  Short strings
can't reach small probabilities, so false discoveries are controlled within classes of
similar length, over all strings of the corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import checkpointed

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ["assign", "access", "hex", "random"]
FALSE_DISCOVERIES = 0.01       # accepted share of ordinary strings among those reported
LENGTH_CLASSES = [20, 28, 40, 64, 128]
TEXT_CHANGE_RATE = 0.15        # changes between lower case, upper case, digits and marks in ordinary strings
TEXT_LETTER_EXCESS = 0.065     # chance that two letters of ordinary text are equal
MAX_SERIAL = 3.0               # deviations of serial correlation beyond which a string is not random
_BINS = 60                     # p-values are counted in half powers of ten


def _below(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def encoding(text: str) -> int:
    """Size of the alphabet the string seems to be written in; 0 for a capitalised word."""
    if text.isdigit():
        return 10
    if text.isalpha() and (text.islower() or text.isupper()):
        return 26
    if text.isalpha() and text.istitle():
        return 0
    if not set(text) - set("0123456789abcdef") or not set(text) - set("0123456789ABCDEF"):
        return 16
    return 32 if not set(text) - set("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") else 64


def chance_as_text(text: str) -> float:
    """Probability that ordinary text of this length looks as random as ``text``."""
    text = text.rstrip("=")
    size, n = encoding(text), len(text)
    if not size:
        return 1.0
    expected = n / size
    chi2 = sum((c - expected) ** 2 for c in Counter(text).values()) / expected + (size - len(set(text))) * expected
    excess = n * (TEXT_LETTER_EXCESS * size - 1 if size > 16 else 0.6)
    uniform = _below((chi2 - (size - 1 + excess)) / math.sqrt(2 * (size - 1) + 4 * excess))
    codes = [ord(c) for c in text]
    centre = sum(codes) / n
    spread = sum((c - centre) ** 2 for c in codes)
    serial = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:])) / spread if spread else 1.0
    if abs(serial) * math.sqrt(n) > MAX_SERIAL:
        return 1.0
    if size in (10, 26):
        return min(1.0, max(uniform, 1e-30))  # one class of characters has no runs to test
    classes = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in text]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    mean = TEXT_CHANGE_RATE * (n - 1)
    runs = 1 - _below((changes - 0.5 - mean) / math.sqrt(mean * (1 - TEXT_CHANGE_RATE)))
    product = max(uniform * runs, 1e-30)
    return min(1.0, product * (1 - math.log(product)))  # Fisher's combination of two tests


def scan(text: str) -> tuple[list, list]:
    """Known secrets as (start, kind number, end) and other long strings as (start, end, probability)."""
    known = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    known += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known.sort()
    others, at = [], 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if at == len(known) or known[at][0] >= m.end():
            if (chance := chance_as_text(m[0])) < 1:
                others.append((m.start(), m.end(), chance))
    return known, others


def _length_class(length):
    return F.array_size(F.filter(F.array(*[F.lit(n) for n in LENGTH_CLASSES]), lambda n: n <= length))


def limits(strings: DataFrame) -> dict[int, float]:
    """Per length class the largest probability to report (Benjamini-Hochberg), from counts over all strings.

    ``strings`` has ``class`` and ``chance``.  The counts brought to the driver are at
    most ``_BINS`` per class, whatever the size of the corpus.
    """
    bins = strings.groupBy("class", F.least(F.floor(-2 * F.log10("chance")), F.lit(_BINS)).alias("bin")).count().collect()
    found = {}
    for name in {r["class"] for r in bins}:
        counts = {r["bin"]: r["count"] for r in bins if r["class"] == name}
        total, reported = sum(counts.values()), 0
        for b in sorted(counts, reverse=True):
            reported += counts[b]
            if 10 ** (-b / 2) * total <= FALSE_DISCOVERIES * reported:
                found[name] = 10 ** (-b / 2)
    return found


def secrets_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``found``, spans of ``start``, ``kind`` and ``end`` by start.

    Places count code points, the end is exclusive; ``kind`` is a number into ``KINDS``.
    NULL and empty texts have no spans; repeated rows are reported alike.
    """
    places = T.StructType([T.StructField("start", T.IntegerType())])
    known_type = T.ArrayType(T.StructType(places.fields + [T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    other_type = T.ArrayType(T.StructType(places.fields + [T.StructField("end", T.IntegerType()), T.StructField("chance", T.DoubleType())]))
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([picked.schema["id"]]).add("known", known_type).add("others", other_type)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        other = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))
        for b in batches:
            found = [scan(t.as_py() or "") for t in b.column("text")]
            known = [[dict(zip(("start", "kind", "end"), s)) for s in k] for k, _ in found]
            others = [[dict(zip(("start", "end", "chance"), s)) for s in o] for _, o in found]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(known, span), pa.array(others, other)], names=["id", "known", "others"])

    scanned = checkpointed(picked.mapInArrow(per_batch, schema))
    strings = scanned.select(F.explode("others").alias("s")).select(_length_class(F.col("s.end") - F.col("s.start")).alias("class"), "s.chance")
    allowed = limits(strings)

    def accepted(s):
        result = F.lit(False)
        for name, most in allowed.items():
            result = result | ((_length_class(s["end"] - s["start"]) == name) & (s["chance"] <= most))
        return result

    random = F.transform(F.filter("others", accepted), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")))
    return scanned.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", random)).alias("found"))


def summary(report: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per known kind, a digest of their spans, and all spans as text."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    return report.select(id_col, *counts, F.sha2(listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                         listed(F.col("found")).alias("spans"))
