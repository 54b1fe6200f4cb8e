"""Quality measures against plain definitions; verdicts on labelled documents."""

import re
from collections import Counter

from pyspark.sql import functions as F

from adpulse.llm import quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_labelled_documents(spark, sf01):
    report = quality.quality_report(spark.read.parquet(f"{sf01}/documents.parquet"))
    judged = report.where("not base_failed").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.2


def test_thresholds_follow_the_source(spark):
    # Made-up texts: one source writes with symbols throughout, in the other they stand out.
    words = "these are twelve quite plain words that make up one short text"
    rows = [(i, words + f" {i}" + (" ## $$ &&" if i % 2 or i == 0 else ""), "en", "marked" if i % 2 else "plain") for i in range(400)]
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in report.where("not kept").collect()] == [0]


def test_small_sources_move_gradually_to_their_own_limits(spark):
    # Made-up texts: a small source writes with symbols throughout, a single document elsewhere does so by exception.
    words, marks = "these are twelve quite plain words that make up one short text", " ## $$ &&"
    rows = [(i, f"{words} {i}", "en", "plain") for i in range(400)] + [(400, words + marks, "en", "single")]
    rows += [(i, f"{words} {i}{marks}", "en", "marked") for i in range(500, 590)]
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in report.where("not kept").collect()] == [400]
