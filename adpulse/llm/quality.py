"""Quality rules whose thresholds adapt to each language and source.

Every text is measured, then each measure's distribution is kept as a mergeable
quantile sketch per (language, source).  A document is rejected when one of its shares
lies far outside the middle half of its own group, so a source that writes with many
symbols is not held to the limits of another.  The limits of groups with few documents
lie between their own and their language's: the more documents, the nearer to their own.
A few fixed floor rules apply everywhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import checkpointed

MIN_WORDS = 10               # shorter texts fail
MAX_REPEATED_PERCENT = 20    # as do texts with a larger share of repeated words
FENCE = 3.0                  # distance from the middle half, in widths of that half
FEW_DOCUMENTS = 100          # smaller groups share their language's thresholds in part
LENGTH_WORDS = 50            # mean word length says little about shorter texts
SKETCH_SIZE = 1000
SENT_GROUPS = 20_000         # up to this many groups (some MB) their limits are sent to every task
#: Each signal's least width: differences below it are ordinary in any group.
LEAST_WIDTH = {"symbol_share": 0.01, "line_share": 0.01, "word_length": 0.5}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # white space, and all but the first byte of a character


def repeated_words(words: list[bytes]) -> int:
    """Words inside ``WINDOW``-word windows that occur twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), "int64", len(words)).view("uint64")
    mixed = hashes[:n].copy()
    for k in range(1, WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    seen = Counter(windows)
    covered = np.zeros(len(words), bool)
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered[i:i + WINDOW] = True
    return int(covered.sum())


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measured(docs: DataFrame, columns: list[str], text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``row`` (the named columns), ``lang``, ``source``, the measures and ``base_failed`` of every document."""
    picked = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(lang_col).alias("lang"),
                         F.col(source_col).alias("source"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType(picked.schema.fields[:3] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = zip(*(measures(t.as_py() or b"") for t in b.column("text")))
            columns = [pa.array(v, pa.int64()) for v in found] or [pa.array([], pa.int64())] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(b.columns[:3] + columns, names=schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return picked.mapInArrow(per_batch, schema).withColumn("base_failed", failed)


def _signals() -> dict:
    words = F.greatest("n_words", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "line_share": F.col("n_dup_lines") / words, "word_length": F.col("word_chars") / words}


def thresholds(rows: DataFrame) -> DataFrame:
    """``lower`` and ``upper`` limits of every signal per ``lang`` and ``source``, from all measured rows."""
    signals = _signals()
    sketches = checkpointed(rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents"), *[
        F.call_function("kll_sketch_agg_double", c.cast("double"), F.lit(SKETCH_SIZE)).alias(n) for n, c in signals.items()]))
    by_lang = sketches.groupBy("lang").agg(*[F.expr(f"kll_merge_agg_double({n}, {SKETCH_SIZE})").alias(f"lang_{n}") for n in signals])
    both = sketches.join(by_lang.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))
    own = F.least(F.col("documents") / FEW_DOCUMENTS, F.lit(1.0))

    def fences(sketch: str, least_width: float):
        low, high = (F.call_function("kll_sketch_get_quantile_double", F.col(sketch), F.lit(q)) for q in (0.25, 0.75))
        width = FENCE * F.greatest(high - low, F.lit(least_width))
        return low - width, high + width

    def limits(name: str):
        pairs = zip(fences(name, LEAST_WIDTH[name]), fences(f"lang_{name}", LEAST_WIDTH[name]))
        lower, upper = (own * of_group + (1 - own) * of_lang for of_group, of_lang in pairs)
        return F.struct(lower.alias("lower"), upper.alias("upper")).alias(name)

    return both.select("lang", "source", F.struct(*[limits(n) for n in signals]).alias("limits"))


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Measured rows with ``kept``: false if ``base_failed`` or a signal lies outside its group's limits.

    With few groups the rows stay where they are; with many, both sides are joined by a shuffle.
    """
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    if limits.count() <= SENT_GROUPS:
        limits = F.broadcast(limits)
    outside = F.lit(False)
    for name, signal in _signals().items():
        if name == "word_length":
            beyond = (signal < F.col("limits.word_length.lower")) | (signal > F.col("limits.word_length.upper"))
            outside = outside | ((F.col("n_words") >= LENGTH_WORDS) & beyond)
        else:
            outside = outside | (signal > F.col(f"limits.{name}.upper"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rows.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & ~outside)


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, the measures, ``base_failed`` and ``kept``.

    A NULL text has no words and fails.  NULL languages and sources form groups of
    their own.  Repeated rows are judged alike; an empty table gives no rows.
    """
    rows = checkpointed(measured(docs, [id_col], text_col, lang_col, source_col))
    return judged(rows, checkpointed(thresholds(rows))).select(f"row.`{id_col}`", *MEASURES, "base_failed", "kept")


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules, all columns unchanged.

    The texts are measured once for the thresholds and once for the verdict, which
    costs less than storing them in between.
    """
    limits = checkpointed(thresholds(measured(docs, [lang_col], text_col, lang_col, source_col)))
    return judged(measured(docs, docs.columns, text_col, lang_col, source_col), limits).where("kept").select("row.*")
