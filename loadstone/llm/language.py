"""Language identification by Bayesian evidence fusion.

The letters of a text, the language its markup declares, the suffix of its
address and the languages usual on its host are independent pieces of
evidence; their likelihoods multiply to one posterior per language. Letter
models and host priors are counts over all rows. A host's prior leans on that
of its domain, and a domain's on the whole corpus, the more the fewer rows
they have.

A text may also be in none of the languages. That hypothesis has a letter model
of its own: half of it is flat, so it fits any letters a little, and half is
learned from texts that declare another language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.llm.wordhash import mix
from loadstone.sources.tables import read_table
from loadstone.workspace import ensure_checkpoint_dir, ship_package

LANGUAGES = ("de", "en", "es", "fr")
OTHER = "other"
"""Stands for every language that is not looked for."""
# Codes that count as a language when declared; anything else says nothing.
LANGUAGE_CODES = (
    "ar", "bg", "bn", "ca", "cs", "da", "de", "el", "en", "es", "et", "fa", "fi", "fr", "he", "hi", "hr", "hu", "id", "it",
    "ja", "ko", "lt", "lv", "ms", "nl", "no", "pl", "pt", "ro", "ru", "sk", "sl", "sr", "sv", "th", "tr", "uk", "ur", "vi", "zh")
# Address suffixes of countries where one of the languages prevails.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "li": "de",
    "uk": "en", "us": "en", "ie": "en", "au": "en", "nz": "en",
    "es": "es", "mx": "es", "ar": "es", "co": "es", "cl": "es", "pe": "es",
    "fr": "fr", "mc": "fr",
}
DECLARED_TRUST = 0.9
SUFFIX_TRUST = 0.7
"""How often a declaration or suffix names the language of the text."""
PRIOR_ROWS = 20.0
"""Rows that the prior of the level above counts for."""
INDEPENDENT_TRIGRAMS = 60
"""Neighbouring trigrams overlap, so a long text counts as this many."""
UNSEEN_SHARE = 0.02
"""Probability that each language leaves for trigrams outside its own texts."""
OTHER_PRIOR = 0.0001
"""Low, so that a few unusual letters do not outweigh the host's languages."""
LEAST_CONFIDENCE = 0.4

_SLOTS = 1 << 15
# ASCII letters in lower case and all other bytes of letters; the rest are gaps.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _trigrams(text: bytes) -> np.ndarray:
    """Slots of all trigrams of letters and single gaps."""
    raw = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", dtype=np.uint8).astype(np.uint64)
    raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))]
    if len(raw) < 3:
        return np.empty(0, dtype=np.int64)
    return (mix(raw[:-2] << np.uint64(16) | raw[1:-1] << np.uint64(8) | raw[2:]) % np.uint64(_SLOTS)).astype(np.int64)


def _letter_models(rows: DataFrame, languages: Sequence[str]) -> np.ndarray:
    """Log probability of each trigram slot in texts that declare a language,
    and in the last row for texts of other languages."""
    names = [*languages, OTHER]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), _SLOTS), dtype=np.int64)
        for batch in batches:
            for text, declared in zip(batch["text"].to_pylist(), batch["declared"].to_pylist()):
                totals[names.index(declared)] += np.bincount(_trigrams(text), minlength=_SLOTS)
        which, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which), pa.array(slot), pa.array(totals[which, slot])], ["which", "slot", "n"])

    known = rows.filter(F.col("declared").isNotNull() & F.col("text").isNotNull()).select("text", "declared")
    counts = known.mapInArrow(count, "which long, slot long, n long").groupBy("which", "slot").agg(F.sum("n").alias("n"))
    table = np.zeros((len(names), _SLOTS))
    for which, slot, n in counts.collect():  # one number per language and slot at most
        table[which, slot] = n - 1  # once may be one text that declares a wrong language
    totals = table.sum(axis=1, keepdims=True)
    if not totals[:-1].any():  # no examples, so letters tell nothing
        return np.zeros_like(table)
    # Unseen trigrams weigh the same in every language, however many rows it has.
    flat = np.full((len(names), 1), UNSEEN_SHARE)
    flat[-1] = 0.5 if totals[-1] else 1.0
    return np.log((1 - flat) * table / np.maximum(totals, 1) + flat / _SLOTS)


def _text_evidence(rows: DataFrame, models: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``evidence``: a log likelihood per letter model, null
    without letters."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    names = [c for c in rows.columns if c != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = []
            for text in batch["text"].to_pylist():
                slots = _trigrams(text or b"")
                evidence.append((shared.value[:, slots].mean(axis=1) * min(len(slots), INDEPENDENT_TRIGRAMS)).tolist()
                                if len(slots) else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(evidence, pa.list_(pa.float64()))], [*names, "evidence"])

    schema = ", ".join(f"{c} {dict(rows.dtypes)[c]}" for c in names)
    return rows.select(*names, "text").mapInArrow(weigh, f"{schema}, evidence array<double>")


def _log_likelihood(named: Column, language: str, trust: float, others: int) -> Column:
    """Evidence of a named language; none where nothing known is named."""
    return F.when(named == language, np.log(trust).item()).when(
        named.isNotNull(), np.log((1 - trust) / others).item()).otherwise(0.0)


def _posterior(scores: Column) -> Column:
    """Log scores as shares of one."""
    top = F.array_max(scores)
    raised = F.transform(scores, lambda x: F.exp(x - top))
    total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
    return F.transform(raised, lambda x: x / total)


def identify_languages(rows: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """``id``, ``language`` and ``confidence`` of each row.

    ``rows`` has ``id`` (long) and the strings ``text``, ``declared`` (markup
    language), ``suffix`` (language of the address suffix), ``host`` and
    ``domain``. Missing or unknown evidence counts for nothing. A text without
    letters, null ones included, has a null language and no confidence, and so
    has one that is more likely in none of ``languages``. Where texts declare
    some of the languages, those that no text declares are not recognised.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    languages = list(languages)
    named = (F.when(F.col(c).isin(*languages), F.col(c)).when(F.col(c).isin(*LANGUAGE_CODES), OTHER).alias(c)
             for c in ("declared", "suffix"))
    rows = rows.select("id", F.col("text").cast("binary").alias("text"), *named, "host", "domain")
    weighed = _text_evidence(rows, _letter_models(rows, languages))
    others = len(languages)
    direct = F.array(*(
        F.get("evidence", F.lit(i)) + _log_likelihood(F.col("declared"), language, DECLARED_TRUST, others)
        + _log_likelihood(F.col("suffix"), language, SUFFIX_TRUST, others)
        + (np.log(OTHER_PRIOR).item() if language == OTHER else 0.0) for i, language in enumerate([*languages, OTHER])))
    scored = weighed.select("id", "host", "domain", F.when(F.col("evidence").isNotNull(), direct).alias("scores")).checkpoint()

    # Rows per language as far as their own evidence tells, host by host.
    shares = _posterior(F.col("scores"))
    hosts = scored.filter("scores is not null").select("host", "domain", shares.alias("shares")).groupBy(
        "host", "domain").agg(*(F.sum(F.get("shares", F.lit(i))).alias(f"n{i}") for i in range(len(languages))))
    priors = _host_priors(hosts, len(languages))
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("of_host")) & F.col("domain").eqNullSafe(
        F.col("of_domain")), "left")
    # Hosts say how usual each language is; the last score has its prior already.
    priors = F.concat("prior", F.array(F.lit(1.0)))
    final = _posterior(F.zip_with("scores", priors, lambda score, prior: score + F.log(prior)))
    best = joined.select("id", final.alias("shares")).withColumn("confidence", F.array_max("shares"))
    place = F.array_position("shares", F.col("confidence")).cast("int")
    return best.select("id", F.get(F.array(*map(F.lit, languages)), place - 1).alias("language"), "confidence").withColumn(
        "confidence", F.when(F.col("language").isNotNull(), F.col("confidence")))


def _host_priors(hosts: DataFrame, n: int) -> DataFrame:
    """``prior`` per host: its counts smoothed by its domain's, and those by
    the whole corpus."""
    counts = [f"n{i}" for i in range(n)]

    def shares(own: list[Column], above: Sequence[Column]) -> Column:
        total = reduce(Column.__add__, own) + PRIOR_ROWS
        return F.array(*((c + PRIOR_ROWS * p) / total for c, p in zip(own, above)))

    def summed(frame: DataFrame, *keys: str) -> DataFrame:
        return frame.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts))

    domains = summed(hosts, "domain")
    overall = summed(domains).select(
        shares([F.col(c) for c in counts], [F.lit(1 / n)] * n).alias("all_prior"))
    domains = domains.join(F.broadcast(overall)).select(
        F.col("domain").alias("of_domain"),
        shares([F.col(c) for c in counts], [F.get("all_prior", F.lit(i)) for i in range(n)]).alias("domain_prior"))
    return hosts.join(domains, F.col("domain").eqNullSafe(F.col("of_domain"))).select(
        F.col("host").alias("of_host"), "of_domain",
        shares([F.col(c) for c in counts], [F.get("domain_prior", F.lit(i)) for i in range(n)]).alias("prior"))


DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.)?[^.]+)$"
"""The registered part of a host name, also below suffixes such as co.uk."""


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every raw web page, from its text, markup and address."""
    pages = read_table(spark, tables_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#:]*)", 1))
    ending = F.regexp_extract(host, r"\.([a-z]+)$", 1)
    suffixes = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    rows = pages.select(F.col("page_id").cast("long").alias("id"), text.alias("text"), declared.alias("declared"),
                        suffixes[ending].alias("suffix"), host.alias("host"),
                        F.regexp_extract(host, DOMAIN, 1).alias("domain"))
    return identify_languages(rows).withColumnRenamed("id", "page_id")


def keep_known_languages(docs: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """``docs`` whose language is told with some confidence, with ``lang`` set
    to it and all other columns unchanged.

    The column ``lang`` counts as the declared language and ``source`` as the
    host. Texts of other languages and those without letters, null ones
    included, are rejected. Rows that share an id are told apart by their text.
    """
    version = F.xxhash64("doc_id", "text")
    found = identify_languages(docs.select(
        version.alias("id"), "text", F.lower("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
        F.col("source").cast("string").alias("host"), F.lit("documents").alias("domain")), languages)
    known = found.filter(F.col("confidence") >= LEAST_CONFIDENCE).groupBy("id").agg(
        F.min("language").alias("language"))
    # The caller's columns travel as one, so that no name can clash.
    return docs.select(version.alias("version"), F.struct("*").alias("row")).join(known, F.col("version") == F.col("id")).select(
        *(F.col("language").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))
