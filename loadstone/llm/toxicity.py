"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words of a text, and over their first letters
so that inflected forms share evidence. Training also swaps identity terms in
labelled sentences ("gay" for "straight", "Muslim" for "Christian") and
penalises every change of score that a swap causes, so that a neutral mention
of a group does not raise a text's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.wordhash import word_hashes
from loadstone.sources.tables import read_table
from loadstone.workspace import ship_package

# Terms of a group may stand for each other in a sentence without changing
# whether it is toxic.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer"),
    ("women", "men"), ("woman", "man"), ("female", "male"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)

SLOTS = 1 << 20
"""Size of the hashed feature space, and so of the model each task receives."""
PREFIX = 4
TRAINING_ROWS = 40_000
"""Labelled texts the classifier is fitted on, at most."""
FEATURES = 4096
"""Features with a weight: those that tell the classes apart best."""

_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, slot)`` of every word and word start, with repeats."""
    plain = [(text or "").encode().translate(_LETTERS) for text in texts]
    words, counts = word_hashes(plain)
    starts, _ = word_hashes(plain, prefix=PREFIX)
    slots = np.concatenate((words, starts + np.uint64(1))) % np.uint64(SLOTS)
    return np.tile(np.repeat(np.arange(len(texts)), counts), 2), slots.astype(np.int64)


def _present(rows: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of a text once."""
    pairs = np.unique(rows * SLOTS + slots)
    return pairs // SLOTS, pairs % SLOTS


def _swapped_sentences(text: str, terms: dict[str, list[str]], pattern: re.Pattern) -> Iterator[tuple[str, str]]:
    """Sentences that name groups, with one of the names swapped at a time."""
    for sentence in _SENTENCE.findall(text):
        for found in pattern.finditer(sentence):
            for other in terms[found[0].lower()]:
                yield sentence, sentence[:found.start()] + other + sentence[found.end():]


def _term_pattern(groups) -> tuple[dict[str, list[str]], re.Pattern]:
    terms = {term: [other for other in group if other != term] for group in groups for term in group}
    return terms, re.compile(r"\b(?:" + "|".join(map(re.escape, terms)) + r")\b", re.IGNORECASE)


def fit(labelled: DataFrame, identity_terms=IDENTITY_TERMS, penalty: float = 1.0) -> ToxicityModel:
    """Fit the classifier on ``text`` and ``toxic`` (0 or 1) of a bounded sample.

    ``penalty`` weighs the squared score changes of swapped sentences. Rows
    with a null label are ignored. Without labels of both classes, every text
    gets the same score.
    """
    ship_package(labelled.sparkSession)
    groups = tuple(identity_terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SLOTS), dtype=np.int32)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            rows, slots = _present(*_features(batch["text"].to_pylist()))
            for label in (0, 1):
                seen[label] += np.bincount(slots[toxic[rows] == label], minlength=SLOTS).astype(np.int32)
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], ["slot", "clean", "toxic"])

    rows = labelled.filter("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), -20.0 if n_clean else 0.0)
    counts = (rows.mapInArrow(count, "slot long, clean int, toxic int")
              .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    # Difference of the two shares in standard errors, rare features damped.
    share = (F.col("clean") + F.col("toxic") + 1) / (n_clean + n_toxic + 2)
    gap = F.col("toxic") / n_toxic - F.col("clean") / n_clean
    strength = F.abs(gap) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean) + 1e-12)
    chosen = {r["slot"] for r in counts.filter(strength > 3).orderBy(strength.desc(), "slot").limit(FEATURES).collect()}
    terms, pattern = _term_pattern(groups)
    _, named = _features(list(terms))
    slots = np.array(sorted(chosen | set(named.tolist())), dtype=np.int64)
    place = np.full(SLOTS, -1, dtype=np.int32)
    place[slots] = np.arange(len(slots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(SLOTS, -1, dtype=np.int32)
        place[slots] = np.arange(len(slots))
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = _chosen(texts, place)
            swaps = [pair for text in texts if text for pair in _swapped_sentences(text, terms, pattern)]
            before, after = (_chosen([pair[i] for pair in swaps], place) for i in (0, 1))
            lists = [(label, x, []) for label, x in zip(batch["toxic"].to_pylist(), found)]
            lists += [(-1, x, y) for x, y in zip(before, after)]
            label, first, second = zip(*lists) if lists else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(label, pa.int32()), pa.array(first, pa.list_(pa.int32())),
                 pa.array(second, pa.list_(pa.int32()))], ["label", "found", "swapped"])

    examples = rows.mapInArrow(describe, "label int, found array<int>, swapped array<int>").toPandas()
    texts, swaps = examples[examples.label >= 0], examples[examples.label < 0]
    weights, bias = _descend(texts.found.tolist(), texts.label.to_numpy(float),
                             swaps.found.tolist(), swaps.swapped.tolist(), len(slots), penalty)
    model = np.zeros(SLOTS, dtype=np.float32)
    model[slots] = weights
    return ToxicityModel(model, bias)


def _chosen(texts: list[str], place: np.ndarray) -> list[np.ndarray]:
    """Per text: places of the chosen features it has."""
    rows, slots = _features(texts)
    known = place[slots] >= 0
    rows, slots = _present(rows[known], slots[known])
    return np.split(place[slots], np.searchsorted(rows, np.arange(1, len(texts)))) if texts else []


def _descend(found: list, labels: np.ndarray, before: list, after: list, size: int, penalty: float,
             steps: int = 400, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Minimise log loss, squared weights and squared score changes of swaps."""
    def flat(lists: list) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]),
                np.concatenate([np.asarray(x, dtype=np.int64) for x in lists] or [np.empty(0, np.int64)]))

    rows, columns = flat(found)
    old, new = flat(before), flat(after)
    weights, bias = np.zeros(size), np.log(labels.mean() / (1 - labels.mean()))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[columns], len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels
        slope = np.bincount(columns, error[rows], size) / len(labels) + decay * weights / len(labels) ** 0.5
        if before:
            change = np.bincount(new[0], weights[new[1]], len(before)) - np.bincount(old[0], weights[old[1]], len(before))
            slope += 2 * penalty / len(before) * (
                np.bincount(new[1], change[new[0]], size) - np.bincount(old[1], change[old[0]], size))
        slope = np.append(slope, error.mean())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, float(bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every whole text: ``doc_id`` and ``score`` from 0 to 1.

    Takes ``doc_id`` and ``text``; other columns play no part. One row per
    input row; a null text scores as an empty one. No shuffle: the fixed-size
    model travels to the tasks.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows, slots = _features(part["text"].to_pylist())
                telling = weights[slots] != 0
                rows, slots = _present(rows[telling], slots[telling])
                total = np.bincount(rows, weights[slots], part.num_rows) + bias
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(apply, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a classifier fitted on the labels of
    those not held out; 0.7 and above counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    sample = (read_table(spark, tables_dir, "labels").filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    model = fit(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = score(docs, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
