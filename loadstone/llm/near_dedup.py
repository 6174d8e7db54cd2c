"""Near-duplicate documents by a MinHash LSH forest.

Documents are compared as sets of five-word shingles. Equal sets are merged
first. Each remaining set gets several trees: signatures of minimum hashes
whose sorted order puts similar sets next to each other. Sets that share the
first ``DEPTH`` values of a tree form a region of candidates. Where regions are
too dense for one task, their sets are compared by longer common prefixes, of
``MOST_DEPTH`` values, in so many more trees that no link gets likelier to be
missed: how dense a region is changes the work, not the result.
Inside a region the full sets confirm links, growing each group from one
member so that no pair within a group is spelled out, and connected components
over all regions give the groups.

Regions that stay dense hold one large group and few others. They are dealt
out in parts that share some members, which joins the large group; the sets
left outside it then meet every part, so no link inside a region is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.llm.components import connected_components
from loadstone.llm.packing import pack_sorted, unpack_sorted
from loadstone.llm.wordhash import mix, sequence_hashes, starts_inside, stream, word_hashes
from loadstone.sources.tables import read_table
from loadstone.workspace import ensure_checkpoint_dir, ship_package

SHINGLE = 5
TREES = 12
DEPTH = 3
"""Values that candidates of a tree share: two sets miss each other in all
trees once in 90,000 times at a similarity of 0.85, once in 5,000 at 0.8."""
MOST_DEPTH = 5
DEEP_TREES = 22
"""Trees for the sets of dense regions: two sets share ``MOST_DEPTH`` values in
none of these as rarely as ``DEPTH`` values in none of the others."""
REGION_SETS = 1024
"""Sets that one task compares; sets of denser regions go by longer prefixes."""
COMMON_SETS = 8
"""Sets that all parts of a dealt region share."""
LINKING_REGIONS = 3
"""Dealt regions in which a set is first compared; what these leave apart meets
all sets of its regions afterwards."""

_FACTORS = stream(11, DEEP_TREES * MOST_DEPTH) | np.uint64(1)


def _shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, ascending within each text, and
    their number per text. A text of fewer words is one shingle as a whole."""
    words, counts = word_hashes([text.lower() for text in texts])
    places = np.flatnonzero(starts_inside(counts, SHINGLE))
    owner = np.repeat(np.arange(len(counts)), counts)
    hashes, owners = [sequence_hashes(words, SHINGLE)[places]], [owner[places]]
    first = np.cumsum(counts) - counts
    for length in range(1, SHINGLE):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes.append(sequence_hashes(words, length)[first[short]])
            owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[fresh], np.bincount(owners[fresh], minlength=len(counts))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part["doc_id"], [text or b"" for text in part["text"].to_pylist()]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its number of shingles, two hashes of the whole set and
    the values of all trees."""
    for ids, texts in _pieces(batches):
        hashes, sizes = _shingles(texts)
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        content = np.zeros((2, len(texts)), dtype=np.uint64)
        values = np.zeros((len(texts), DEEP_TREES * MOST_DEPTH), dtype=np.uint64)
        if len(full):
            for i in range(2):
                content[i, full] = np.add.reduceat(mix(hashes + np.uint64(i + 1)), starts)
            for i, factor in enumerate(_FACTORS):
                values[full, i] = np.minimum.reduceat(hashes * factor, starts)
        # Half of each value is enough to tell them apart within a tree.
        values = pa.array((values >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel())
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), *(pa.array(c.view(np.int64)) for c in content),
             pa.FixedSizeListArray.from_arrays(values, DEEP_TREES * MOST_DEPTH).cast(pa.list_(pa.int32()))],
            ["doc_id", "n_shingles", "content", "content2", "trees"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _pieces(batches):
        hashes, sizes = _shingles(texts)
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        yield pa.RecordBatch.from_arrays([ids, pa.array(map(pack_sorted, sets), pa.binary())], ["doc_id", "shingles"])


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is ``percent`` or more.

    Grows each group from one member: whoever matches it leaves the waiting
    ones, so members of a large group are not compared with each other.
    """
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(int(codes.max()) + 1, dtype=np.int32)
    waiting = np.arange(len(sets))
    waiting_codes, waiting_starts = codes, starts
    links, reached = [], []
    while len(waiting):
        if reached:
            one = reached.pop()
        else:
            one, waiting = int(waiting[0]), waiting[1:]
            if not len(waiting):
                break
            waiting_codes, waiting_starts = waiting_codes[sizes[one]:], waiting_starts[1:] - sizes[one]
        mine = codes[starts[one]:starts[one] + sizes[one]]
        mark[mine] = 1
        common = np.add.reduceat(mark[waiting_codes], waiting_starts)
        mark[mine] = 0
        near = 100 * common >= percent * (sizes[one] + sizes[waiting] - common)
        if near.any():
            links.extend((one, int(other)) for other in waiting[near])
            reached.extend(waiting[near].tolist())
            waiting_codes = waiting_codes[np.repeat(~near, sizes[waiting])]
            waiting = waiting[~near]
            waiting_starts = np.cumsum(sizes[waiting]) - sizes[waiting]
    return links


def _link_region(percent: int):
    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        links = link_sets([unpack_sorted(x) for x in table["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "b": pa.array([ids[j] for _, j in links], pa.int64())})

    return link


def _regions(sketches: DataFrame, region_sets: int) -> tuple[DataFrame, DataFrame]:
    """``region`` and ``doc_id``: sets that share the start of a tree; and
    ``region`` and ``doc_id`` of the regions that were dealt out."""

    def grown(sets: DataFrame, trees: int, depth: int) -> DataFrame:
        rows = sets.select("doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.xxhash64(
            tree, F.slice("trees", tree * MOST_DEPTH + 1, depth), F.lit(depth)))).alias("region"))
        return rows.join(rows.groupBy("region").count().filter("count > 1"), "region").checkpoint()

    found = grown(sketches, TREES, DEPTH)
    regions = found.filter(F.col("count") <= region_sets).select("region", "doc_id")
    dense = found.filter(F.col("count") > region_sets)
    if not dense.isEmpty():
        found = grown(sketches.join(dense.select("doc_id").distinct(), "doc_id"), DEEP_TREES, MOST_DEPTH)
        regions = regions.unionByName(found.filter(F.col("count") <= region_sets).select("region", "doc_id"))
        dense = found.filter(F.col("count") > region_sets)
    # Parts are numbered by a hash of the document, so a region's size does not matter.
    part = F.xxhash64("region", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.ceil(F.col("count") / region_sets)))
    dealt = dense.select("region", "count", part.alias("part"), "doc_id")
    # A large group meets in most trees; its densest few regions connect it.
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "region"))
    linked = dealt.withColumn("place", place).filter(F.col("place") <= LINKING_REGIONS).drop("place", "count").checkpoint()
    common = linked.groupBy("region", F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SETS))).agg(
        F.min("doc_id").alias("doc_id")).select("region", "doc_id")
    shared = linked.select("region", "part").distinct().join(common, "region").select("part", "doc_id")
    regions = regions.unionByName(
        linked.select("part", "doc_id").unionByName(shared).distinct().withColumnRenamed("part", "region"))
    # Small groups meet in most trees with the same members; one region will do.
    members = regions.groupBy("region").agg(
        F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members"), F.count("*").alias("n"))
    once = members.groupBy("members", "n").agg(F.min("region").alias("region")).select("region")
    return regions.join(once, "region").checkpoint(), dealt.select("region", "doc_id")


def _outsider_regions(dealt: DataFrame, groups: DataFrame, region_sets: int) -> DataFrame:
    """``region`` and ``doc_id``: for each large group, all sets of the dealt
    regions where it is the largest, in parts, each together with those of the
    sets that are outside the group so far."""
    named = dealt.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "region", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = named.groupBy("region", "component").count()
    largest = sizes.groupBy("region").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    # Regions of one group hold nearly the same sets, so each set counts once.
    members = named.join(largest, "region").groupBy("largest", "doc_id", "component").agg(F.lit(1)).select(
        "largest", "doc_id", (F.col("component") != F.col("largest")).alias("outside")).checkpoint()
    counts = members.groupBy("largest").agg(
        F.ceil(F.count("*") / region_sets).alias("parts"),
        F.ceil(F.count_if("outside") / region_sets).alias("chunks")).filter("chunks > 0")

    def dealt_to(count: str, name: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(name)), count).alias(name)

    def each(count: str, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1)).alias(name)

    counted = members.join(counts, "largest")
    everyone = counted.select("largest", "doc_id", dealt_to("parts", "part"), each("chunks", "chunk"))
    outsiders = counted.filter("outside").select("largest", "doc_id", dealt_to("chunks", "chunk"), each("parts", "part"))
    return everyone.unionByName(outsiders).select(
        F.xxhash64("largest", "part", "chunk").alias("region"), "doc_id").distinct().checkpoint()


def near_duplicates(docs: DataFrame, percent: int = 80, region_sets: int = REGION_SETS) -> DataFrame:
    """Groups of documents whose shingle sets are similar, directly or through
    others, by ``percent`` of the union or more.

    Takes ``doc_id`` (long) and ``text``; other columns play no part. ASCII
    letters are compared without case. Returns per input row ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (true for that document). Texts without words are linked with
    nothing, and neither are rows with a null id, which are kept with a null
    component. Rows that repeat an id share its component.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, content long, content2 long, trees array<int>").checkpoint()
    named = sketches.filter("n_shingles > 0 and doc_id is not null")
    # One document stands for all with the same set.
    alike = named.groupBy("content", "content2", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("trees").alias("trees"))

    def links(regions: DataFrame) -> DataFrame:
        wanted = texts.join(regions.select("doc_id").distinct(), "doc_id")
        sets = wanted.mapInArrow(_full_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"])
        return regions.join(sets, "doc_id").groupBy("region").applyInArrow(_link_region(percent), "a long, b long")

    regions, dealt = _regions(alike, region_sets)
    groups = connected_components(links(regions))
    if not dealt.isEmpty():
        outsiders = _outsider_regions(dealt, groups, region_sets)
        if not outsiders.isEmpty():
            groups = connected_components(
                links(outsiders).unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = groups.withColumnRenamed("node", "first_id")
    first = alike.select("content", "content2", F.col("n_shingles").alias("n"), F.col("doc_id").alias("first_id")).join(
        groups, "first_id", "left").select("content", "content2", "n", F.coalesce("component", "first_id").alias("component"))
    joined = sketches.select("doc_id", "n_shingles", "content", "content2").join(
        first.withColumnsRenamed({"content": "c1", "content2": "c2"}),
        (F.col("content") == F.col("c1")) & (F.col("content2") == F.col("c2")) & (F.col("n_shingles") == F.col("n"))
        & F.col("doc_id").isNotNull(), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: the document with the smallest id of
    each group stays, with all its columns.

    Of rows that repeat both id and text one stays. Another text under the same
    id stays as well.
    """
    marked = near_duplicates(docs).filter("doc_id is not null").groupBy(F.col("doc_id").alias("marked")).agg(
        F.min("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1").checkpoint()
    # The caller's columns travel as one, so that no name can clash.
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.struct("*").alias("row"))
    same = F.col("id") == F.col("marked")
    single, repeated = rows.join(marked, same, "left_anti"), marked.filter("kept")
    if not repeated.isEmpty():
        single = single.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["id", "text"]))
    return single.select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
