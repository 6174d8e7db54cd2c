"""Mixing sources to target weights with pivotal dependent rounding.

Every source gets a target number of words, and each of its documents the
same expected number of copies. The whole part is taken outright. The
fractional parts are settled in pairs: words move at random from one document
of a pair to the other, without changing their sum, until one of them has no
fraction left. Small groups of documents are settled at once, each leaving at
most one open fraction, and these residuals meet again in the next level of a
reduction tree, so a source ends within one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table
from loadstone.workspace import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
"""Weights of the sources in code point order, repeating; null comes last."""
TOTAL_SHARE = 1.5
"""Words to take from all sources, as a share of all words."""
MOST_COPIES = 2
BROADCAST_SOURCES = 50_000
"""Up to this many sources, their targets are sent to all tasks."""
GROUP = 128
"""Open fractions that are settled together, on average."""


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to the rows ``source`` and ``source_size``.

    Sources share ``total_share`` of all words by weight. A target stops at
    ``most`` times its source's size, and the others share the excess by
    weight until none is above."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    capped = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place)).withColumn(
        "cap", F.col("source_size") * F.lit(most))
    # Sources reach their cap in the order of cap per weight. With those before
    # one of them filled, the rest would get this much for each unit of weight;
    # the highest such level is the one at which nobody is above the cap.
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levelled = capped.withColumn(
        "level", (F.sum("source_size").over(everyone) * total_share - before) / waiting)
    return levelled.withColumn("target", F.least(
        F.col("cap").cast("double"), F.max("level").over(everyone) * F.col("weight"))).select(
        "source", "source_size", "target")


def _uniform(*values: Column | str) -> Column:
    """A number from 0 to 1 that the values decide."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def _settle_pair(state: Column, other: Column) -> Column:
    """Settle the open document of ``state`` against ``other``: one of the two
    joins the settled ones, the other stays open."""
    one = state["open"]
    rise = F.least((1 - one["part"]) * one["size"], other["part"] * other["size"])
    fall = F.least(one["part"] * one["size"], (1 - other["part"]) * other["size"])
    moved = F.when(_uniform(one["doc_id"], other["doc_id"], F.lit("pair")) * (rise + fall) < fall, rise).otherwise(-fall)

    def after(doc: Column, words: Column) -> Column:
        # A part that reaches 0 or 1 up to rounding is exactly there.
        part = F.round(doc["part"] + words / doc["size"], 12)
        return F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))

    pair = F.array(after(one, moved), after(other, -moved))
    closed = F.filter(pair, lambda doc: doc["part"].isin(0.0, 1.0))
    opened = F.filter(pair, lambda doc: ~doc["part"].isin(0.0, 1.0))
    return F.struct(
        F.get(opened, F.lit(0)).alias("open"), F.concat(state["settled"], closed).alias("settled"))


def _settle_groups(open_parts: DataFrame, level: int) -> DataFrame:
    """One level of the reduction tree: settle each group down to at most one
    open document. A source's documents are dealt to ``groups`` groups."""
    group = F.pmod(F.xxhash64("doc_id", F.lit(level)), "groups")
    # Dealt by source and group, since one source may hold most documents.
    dealt = open_parts.withColumn("group", group).repartition("source", "group")
    grouped = dealt.groupBy("source", "groups", "group").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "size", "part"))).alias("docs"))
    doc = "struct<doc_id:bigint,size:bigint,part:double>"
    start = F.struct(F.lit(None).cast(doc).alias("open"), F.array().cast(f"array<{doc}>").alias("settled"))
    state = F.aggregate("docs", start, lambda state, other: F.when(
        state["open"].isNull(), F.struct(other.alias("open"), state["settled"].alias("settled"))).otherwise(
        _settle_pair(state, other)))
    return grouped.select("source", "groups", state.alias("state")).select(
        "source", "groups", F.explode(F.concat("state.settled", F.array_compact(F.array("state.open")))).alias("doc")
    ).select("source", "groups", "doc.*")


def plan_copies(docs: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``source`` and ``text``; returns one row per id and
    source: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source) and ``copies``. Null sources form
    one source, rows that share id and source count as one document, and texts
    without words are taken zero times. Reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source")).agg(
        F.sum(word_count(F.col("text"))).alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")).checkpoint()
    targets = source_targets(sources.drop("docs"), weights, total_share, most).withColumnRenamed("source", "name")
    counted = sources.select("source", F.ceil(F.col("docs") / GROUP).alias("groups"))
    of_source = targets.join(counted, F.col("name").eqNullSafe(F.col("source"))).drop("source")
    groups, names = counted.agg(F.max("groups"), F.count("*")).first()
    if names <= BROADCAST_SOURCES:
        of_source = F.broadcast(of_source)
    share = F.col("target") / F.greatest("source_size", F.lit(1))
    planned = sized.join(of_source, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", "groups",
        F.floor(share).alias("whole"), (share - F.floor(share)).alias("part"))

    open_parts = planned.filter("size > 0 and part > 0").select("doc_id", "source", "size", "part", "groups")
    settled = open_parts.limit(0)
    level = 0
    while groups:
        after = _settle_groups(open_parts, level).checkpoint()
        settled = settled.unionByName(after.filter("part in (0, 1)"))
        open_parts = after.filter("part not in (0, 1)").withColumn("groups", F.ceil(F.col("groups") / GROUP))
        groups, level = -(-groups // GROUP) if groups > 1 else 0, level + 1
    # The last open document of each source is drawn by itself.
    last = open_parts.withColumn("part", (_uniform("doc_id", F.lit("last")) < F.col("part")).cast("double"))
    extra = settled.unionByName(last).select(
        F.col("doc_id").alias("id"), F.col("source").alias("name"), F.col("part").alias("extra"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("name"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return planned.join(extra, same, "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan_copies`` says,
    with all its columns."""
    plan = plan_copies(docs, weights, total_share, most).filter("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("source").alias("name"), "copies")
    # The caller's columns travel as one, so that no name can clash.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.struct("*").alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("name"))
    return rows.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words
    that the mix takes of it."""
    plan = plan_copies(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "copies", "source")
