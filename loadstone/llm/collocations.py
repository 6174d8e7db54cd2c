"""Phrases whose words occur together more often than apart.

Each task counts word sequences in a trie (``phrase_trie``) and writes it out
as sorted runs. The order of all sequences is cut into ranges of about equal
size, at places taken from a sample of the texts, so that even a single very
common word spreads over many ranges. One task merges the parts of one range
from all runs and counts every beginning of its sequences, which gives the
counts of all phrases of one to four words. Scores and rankings are then joins
over the frequent phrases alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.llm.phrase_trie import BREAK, LENGTH, SLICE, SequenceTrie, lines, pack, slices, tokens, unpack
from loadstone.sources.tables import read_table
from loadstone.workspace import ship_package, stored

LEAST_COUNT = 30
BEST = 2000
HELD_BYTES = 1 << 24
"""Sorted runs that a task holds as text before it sends them."""
RANGE_BYTES = 4 << 20
"""Text whose sequences one merging task gets."""
SAMPLES = 32
"""Sampled sequences for each range."""

Sequence = tuple[str, ...]


def _cut_points(texts: DataFrame) -> list[Sequence]:
    """Where to cut the order of ``(lang, words)`` into ranges.

    They only balance the ranges; any points give the same counts."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = size // RANGE_BYTES + 1
    if ranges == 1:
        return []
    # Texts count by their length, and each gives the sequence at one random place.
    chance = F.octet_length("text") * F.lit(ranges * SAMPLES / size)
    places = F.explode(F.sequence(F.lit(1), F.ceil(chance).cast("int")))
    picked = texts.select("lang", "text", (chance / F.ceil(chance)).alias("chance"), places.alias("place")).filter(
        F.rand(7) < F.col("chance"))
    start = (F.rand(11) * F.length("text")).cast("int") + 1
    found = []
    for lang, snippet in picked.select("lang", F.substring("text", start, F.lit(120))).collect():
        words = tokens(snippet.encode())[1:]
        while words and words[0] == BREAK:
            words = words[1:]
        words = (words[:words.index(BREAK)] if BREAK in words else words)[:LENGTH]
        if words:
            found.append((lang.encode(), *words, *[b""] * (LENGTH - len(words))))
    found.sort()
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def _count_runs(cuts: list[Sequence]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: defaultdict[bytes, SequenceTrie] = defaultdict(SequenceTrie)
        waiting: defaultdict[bytes, bytearray] = defaultdict(bytearray)
        held: defaultdict[tuple[int, bytes], bytearray] = defaultdict(bytearray)

        def spill(lang: bytes, trie: SequenceTrie) -> None:
            """Cut the run of a trie at the range bounds."""
            columns, counts = trie.run()
            text, starts = lines(columns, counts)
            first, edges = bisect_left(cuts, (lang,)), [0]
            for cut in cuts[first:]:
                if cut[0] != lang:
                    break
                edges.append(bisect_left(
                    range(len(counts)), cut[1:], key=lambda i: tuple(column[i].as_py() for column in columns)))
            for i, (start, end) in enumerate(zip(edges, [*edges[1:], len(counts)])):
                if start < end:
                    held[first + i, lang] += text[starts[start]:starts[end]]

        def send() -> Iterator[pa.RecordBatch]:
            for (at, lang), text in held.items():
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([at], pa.int32()), "lang": [lang.decode()],
                    "sequences": pa.array([pack(bytes(text))], pa.binary())})
            held.clear()

        def absorb(lang: bytes) -> Iterator[pa.RecordBatch]:
            for part in slices(bytes(waiting.pop(lang))):
                tries[lang].add(part)
                if tries[lang].full():
                    spill(lang, tries[lang])
                    tries[lang] = SequenceTrie(tries[lang].pending)
                    if sum(map(len, held.values())) >= HELD_BYTES:
                        yield from send()

        for batch in batches:
            langs, texts = batch["lang"].cast(pa.binary()).to_pylist(), batch["text"].cast(pa.binary())
            for lang, text in zip(langs, texts):
                waiting[lang] += text.as_py() + b"\n"
                if len(waiting[lang]) >= SLICE:
                    yield from absorb(lang)
        for lang in list(waiting):
            yield from absorb(lang)
        for lang, trie in tries.items():
            trie.finish()
            spill(lang, trie)
        yield from send()

    return count


def _merge_range(cuts: list[Sequence], least: int) -> Callable[..., pa.Table]:
    """Counts of the phrases of one range. Those that other ranges may share,
    the beginnings of its cut points, are kept at any count, as parts."""

    def merge(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        at = key[0].as_py()
        shared = {cut[:size + 1] for cut in cuts[max(at - 1, 0):at + 1] for size in range(1, LENGTH + 1)}
        words = [f"w{i + 1}" for i in range(LENGTH)]
        found = []
        for lang in pc.unique(runs["lang"]).to_pylist():
            parts = runs.filter(pc.equal(runs["lang"], lang))["sequences"]
            table = pa.concat_tables(unpack(part.as_py()) for part in parts)
            for size in range(LENGTH, 0, -1):
                table = table.group_by(words[:size], use_threads=False).aggregate([("n", "sum")]).select(
                    [*words[:size], "n_sum"]).rename_columns([*words[:size], "n"])
                whole = table if size == 1 else table.filter(pc.not_equal(table[words[size - 1]], b""))
                if size == 1:
                    found.append((lang, None, 0, pc.sum(whole["n"]).as_py() or 0))
                often = whole.filter(pc.greater_equal(whole["n"], least))
                found += [(lang, b" ".join(row[:-1]).decode(), size, row[-1]) for row in _rows(often)]
                for cut in shared:
                    if len(cut) == size + 1 and cut[0] == lang.encode() and cut[-1]:
                        same = whole
                        for name, word in zip(words, cut[1:]):
                            same = same.filter(pc.equal(same[name], word))
                        found += [(lang, b" ".join(row[:-1]).decode(), size, row[-1])
                                  for row in _rows(same) if row[-1] < least]
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(
            {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}.items(),
            zip(*found) if found else [()] * 4)})

    return merge


def _rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """How often each phrase of one to four words occurs in each language.

    Returns ``lang``, ``phrase`` (words joined by blanks), ``size`` (its words)
    and ``n`` for phrases found at least ``least`` times, and one row of size 0
    and null ``phrase`` for each language with the number of all its words.
    Needs ``text`` and ``lang``; other columns are ignored. Null texts count as
    empty, a null language as ``und``, repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("octet_length(text) > 0")
    cuts = _cut_points(texts)
    runs = texts.mapInArrow(_count_runs(cuts), "range int, lang string, sequences binary")
    merged = runs.groupBy("range").applyInArrow(
        _merge_range(cuts, least), "lang string, phrase string, size int, n long")
    return merged.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def _words(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", F.lit(first) if isinstance(first, int) else first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    A phrase is scored by its count against those of the two parts it can be
    cut into, at its weakest cut: ``floor(2000000 * a / (l + r))``. Phrases that
    mostly occur inside one longer phrase (at least 80% as often) are left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``; equal scores go by ``a``, then by phrase.
    Takes the input of ``phrase_counts``; no frequent phrase gives no row.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    phrases = counts.filter("size > 0").select("lang", "phrase", "size", "n")
    long = phrases.filter("size > 1").withColumn("words", F.split("phrase", " ")).withColumnRenamed("n", "a")

    inner = long.filter("size > 2").select("lang", "a", "size", "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> "
        "array_join(slice(words, i, s), ' '))))")).alias("phrase"))
    covering = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "cast({} as decimal(38, 0))"
    own = long.join(covering, ["lang", "phrase"], "left").filter(
        f"longer is null or 100 * {exact.format('longer')} < 80 * {exact.format('a')}")

    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"),
        _words(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = cuts.join(parts.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr(f"(2000000 * {exact.format('a')}) div ({exact.format('l')} + {exact.format('r')})")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).filter(F.col("rank") <= best)
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cohesive phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
