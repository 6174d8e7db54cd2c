"""Quality rules whose limits follow from the corpus.

Each text is measured once. For every language and source, mergeable quantile
sketches of the measures give the range that is usual there, and a document is
dropped where it lies far outside; sources with few documents use the sketch
merged over their language, and small languages the one merged over all. Two
fixed rules hold everywhere: enough words, and not mostly repeated passages.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.wordhash import mix, sequence_hashes, starts_inside, word_hashes
from loadstone.sources.tables import read_table
from loadstone.workspace import ensure_checkpoint_dir, ship_package

MIN_WORDS = 20
MAX_REPEATED = 30
"""Per cent of words in repeated eight-word passages."""
WINDOW = 8
GROUP_ROWS = 200
"""Documents a source or language needs for limits of its own."""
REACH = 8.0
"""Limits lie this many interquartile ranges beyond the quartiles."""

# Measures with the least interquartile range that limits assume, so that a
# source whose documents are all alike does not drop one for a trifle.
MEASURES = {
    "word_length": 0.25,
    "symbols_per_word": 0.02,
    "marks_per_char": 0.01,
    "duplicate_line_share": 0.08,
}

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks")
_GAPS = bytes([0x20, *range(0x09, 0x0E)])
_NOT_FIRST_BYTES = _GAPS + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def _repeat_words(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text: words in windows that the same text holds twice or more."""
    places = np.flatnonzero(starts_inside(counts, WINDOW))
    text = np.repeat(np.arange(len(counts)), counts)
    keys = sequence_hashes(words, WINDOW)[places] ^ mix(text[places].astype(np.uint64) + np.uint64(1))
    _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
    places = places[times[kind] > 1]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, places, 1)
    np.add.at(cover, places + WINDOW, -1)
    return np.bincount(text[np.cumsum(cover)[:-1] > 0], minlength=len(counts))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_GAPS)]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: one row per input row with ``doc_id``,
    ``lang``, ``source``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines`` and ``n_marks`` (ASCII
    punctuation). Null texts count as empty."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [text or b"" for text in part["text"].to_pylist()]
                words, counts = word_hashes(texts)
                columns = [
                    counts,
                    [len(t.translate(None, _NOT_FIRST_BYTES)) for t in texts],
                    [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts],
                    [_duplicate_lines(t) for t in texts],
                    _repeat_words(words, counts),
                    [t.count(b"\n") + 1 for t in texts],
                    [len(t) - len(t.translate(None, _MARKS)) for t in texts],
                ]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["lang"], part["source"], *(pa.array(x, pa.int64()) for x in columns)],
                    ["doc_id", "lang", "source", *_COUNTS])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
        F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
    ).mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))


def _with_measures(counts: DataFrame) -> DataFrame:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_char": F.col("n_marks") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Per language and source: a struct ``usual`` with the lowest and highest
    accepted value of each measure, from the narrowest group of at least
    ``GROUP_ROWS`` documents."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))

    def limits(groups: DataFrame, name: str) -> DataFrame:
        bounds = []
        for m, least in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
            reach = F.greatest(high - low, F.lit(least)) * REACH
            bounds.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m))
        keys = [c for c in ("lang", "source") if c in groups.columns]
        return groups.select(*keys, F.when(F.col("rows") >= GROUP_ROWS, F.struct(*bounds)).alias(name))

    by_source, by_lang = limits(sketches, "by_source"), limits(merged("lang"), "by_lang")
    overall = limits(merged().withColumn("rows", F.lit(GROUP_ROWS)), "overall")
    langs = by_lang.withColumnRenamed("lang", "of_lang").join(F.broadcast(overall))
    return by_source.join(langs, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "lang", "source", F.coalesce("by_source", "by_lang", "overall").alias("usual"))


def judge(counts: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``measure``.

    Null languages and sources form groups of their own.
    """
    measured = _with_measures(counts)
    ranges = usual_ranges(measured).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "usual")
    joined = measured.join(
        ranges, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")

    def usual(m: str) -> Column:
        return F.col(m).between(F.col(f"usual.{m}.low"), F.col(f"usual.{m}.high"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    within = functools.reduce(Column.__and__, map(usual, MEASURES))
    return joined.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & within).select(*counts.columns, "base_failed", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    ensure_checkpoint_dir(spark)
    # Measured once: both the sketches and the verdicts read these few numbers.
    counts = measure(read_table(spark, tables_dir, "documents")).checkpoint()
    return judge(counts).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                "base_failed", "kept", "lang", "source")
