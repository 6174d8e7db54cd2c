"""Personal data in texts: fixed rules, and more finds learned from context.

Four rules find e-mail addresses, IP addresses, card and phone numbers. Their
finds are the seeds of a second search. Each seed has patterns: the two words
before it and its written form (every digit as 0). Patterns and the pieces of
text they meet make up a graph that is scored in rounds: a pattern is as sure
as the share of its pieces known to be of one kind. Sure patterns mark pieces
that the rules missed, and those count as known in the next round, which may
make further patterns sure.

All work is done by built-in functions. Texts are read once; later steps use
only the matches and the few characters before them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone.sources.tables import read_table
from loadstone.workspace import stored

# The look-behinds change no match; they keep the search linear in runs of
# letters or digits that lead to none.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "phone": "+"}
"""A text without this character has no match."""
PIECE = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"
"""Words with a digit or an at sign: what a missed identifier consists of."""
PIECES = 4
"""Neighbouring words that may form one identifier."""
BEFORE = 60
"""Characters before a match that are searched for its two words."""

ROUNDS = 3
SURE = 0.8
"""Confidence from which a pattern marks what it meets."""


def _matches(kind: str, pattern: str) -> Column:
    """All matches of a pattern in ``text`` in order, each with the number of
    characters since the one before, and the last few of them."""
    # The text between matches has one part more than there are matches.
    between = F.transform(F.split("text", pattern, -1), lambda part: F.struct(
        F.length(part).alias("gap"), F.right(part, F.lit(BEFORE)).alias("before")))
    found = F.zip_with(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), between, lambda match, part: F.struct(
        F.lit(kind).alias("kind"), match.alias("match"), part["gap"].alias("gap"), part["before"].alias("before")))
    return F.when(F.contains("text", F.lit(HINTS.get(kind, ""))), F.slice(found, 1, F.size(found) - 1))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _holds(kind: Column, match: Column) -> Column:
    """Whether a match of a rule's pattern also has the rule's numbers."""
    digits = _digits(match)
    count = F.length(digits)
    return (F.when(kind == "ip", F.forall(F.split(match, r"\."), lambda part: part.rlike(
                r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
            .when(kind == "card", count.between(14, 19) & F.when(count <= 19, F.call_function("luhn_check", digits)).otherwise(False))
            .when(kind == "phone", count.between(10, 15)).otherwise(True))


def _form(match: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(match, "[0-9]", "0"), r"\p{L}+", "a")


def _patterns(before: Column, match: Column) -> Column:
    """The patterns of a piece of text: its form, and the two words before it."""
    words = F.regexp_extract(F.regexp_replace(F.lower(before), "[0-9]", "0"), r"(\S+)\s+(\S+)\s*$", 0)
    context = F.concat(F.lit("after "), F.regexp_replace(F.trim(words), r"\s+", " "))
    return F.filter(F.array(F.concat(F.lit("form "), _form(match)), F.when(words != "", context)),
                    lambda pattern: pattern.isNotNull())


def _located(found: DataFrame) -> DataFrame:
    """Matches with their place, counted in characters of the text."""
    flat = found.select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*")
    order = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(order)
    return flat.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.length("match"))


def _candidates(words: DataFrame, spans: DataFrame) -> DataFrame:
    """Runs of up to four neighbouring pieces that touch no span of a rule."""
    order = Window.partitionBy("row").orderBy("start")
    earlier = F.concat_ws(" ", *(F.right(F.lag("match", back).over(order), F.lit(BEFORE)) for back in (2, 1)))
    words = words.withColumn("before", F.right(F.concat(earlier, "before"), F.lit(BEFORE)))
    runs, text, near = [], F.col("match"), F.lit(True)
    for size in range(PIECES):
        if size:
            near = near & (F.lead("start", size).over(order) == F.lead("end", size - 1).over(order) + 1)
            text = F.concat(text, F.lit(" "), F.lead("match", size).over(order))
        runs.append(F.when(near, text))
    runs = words.select("row", "start", "before", F.array(*runs).alias("runs")).select(
        "row", "start", "before", F.explode("runs").alias("match")).filter("match is not null")
    # Quotes and closing marks around a piece are no part of it.
    opening = F.length(F.regexp_extract("match", r"^[\"'\[<{]+", 0))
    inner = F.regexp_replace("match", r"^[\"'\[<{]+|(?<![\"'\]>},;:.!?)])[\"'\]>},;:.!?)]++$", "")
    runs = runs.filter(F.length(_digits(F.col("match"))).between(5, 19))
    runs = runs.withColumn("start", F.col("start") + opening).withColumn("match", inner).withColumn(
        "end", F.col("start") + F.length("match"))

    # A span that starts earlier must end before a candidate, a later one start after it.
    both = runs.select("row", "start", "end", "match", "before").unionByName(
        spans.select("row", "start", "end"), allowMissingColumns=True)
    upto = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    of_rule = F.col("match").isNull()
    both = both.withColumn("last_end", F.max(F.when(of_rule, F.col("end"))).over(upto)).withColumn(
        "next_start", F.min(F.when(of_rule, F.col("start"))).over(onward))
    return both.filter("match is not null and (last_end is null or last_end <= start) "
                       "and (next_start is null or next_start >= end)").select("row", "start", "end", "match", "before")


def _sure_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that mostly meet pieces of one kind, scored in rounds.

    ``edges`` has ``pattern``, ``piece``, ``kind`` (of pieces found by a rule)
    and ``fits``, the kind of rule that a piece meets by itself."""
    sure, known = None, edges
    for _ in range(ROUNDS):
        if sure is not None:
            marked = _marked(edges.filter("kind is null"), sure).groupBy("piece").agg(
                F.max_by("marked", F.struct("sure", "marked")).alias("marked"))
            known = edges.join(marked, "piece", "left").withColumn("kind", F.coalesce("kind", "marked"))
        best = F.greatest(*(F.struct((F.count_if(F.col("kind") == kind) / (F.count("*") + 1)).alias("sure"),
                                     F.lit(kind).alias("marked")) for kind in RULES))
        sure = stored(known.groupBy("pattern").agg(best.alias("best")).select("pattern", "best.*").filter(
            F.col("sure") >= SURE), "patterns")
    return sure


def _marked(pieces: DataFrame, sure: DataFrame) -> DataFrame:
    """Pieces that a sure pattern meets. A form alone only marks a piece that
    also meets the rule of its kind."""
    return pieces.join(sure, "pattern").filter((F.col("marked") == F.col("fits")) | F.col("pattern").startswith("after "))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each text holds personal data, one row for each row of ``docs``.

    Returns ``doc_id``, ``base`` (finds of the rules) and ``learned`` (further
    ones), both arrays of ``(start, kind_no, end, kind)`` in order, counted in
    characters from 0 with the end left out. ``kind_no`` is the kind's place in
    ``RULES``. Matches of one rule never overlap, those of two rules may. Null
    and empty texts hold nothing; repeated rows each get their own row, and
    columns other than ``doc_id`` and ``text`` are ignored. A pattern needs at
    least four different finds to count as sure.
    """
    every = F.concat(*(F.coalesce(_matches(kind, pattern), F.array()) for kind, pattern in {**RULES, "": PIECE}.items()))
    found = stored(docs.select("doc_id", "text").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), every.alias("matches")), "matches")
    placed = stored(_located(found).select("row", "kind", "start", "end", "match", "before"), "places")
    spans = placed.filter("kind != ''").filter(_holds(F.col("kind"), F.col("match")))
    missed = _candidates(placed.filter("kind = ''"), spans)
    fits = F.coalesce(*(F.when(F.col("match").rlike(f"^(?:{pattern})$") & _holds(F.lit(kind), F.col("match")), kind)
                        for kind, pattern in RULES.items()))
    missed = stored(missed.select("row", "start", "end", F.col("match").alias("piece"), fits.alias("fits"), F.explode(
        _patterns(F.col("before"), F.col("match"))).alias("pattern")), "candidates")

    seeds = spans.select(F.col("match").alias("piece"), "kind", F.explode(
        _patterns(F.col("before"), F.col("match"))).alias("pattern"))
    edges = seeds.unionByName(missed.select("piece", "fits", "pattern"), allowMissingColumns=True).groupBy(
        "pattern", "piece").agg(F.max("kind").alias("kind"), F.max("fits").alias("fits"))
    learned = _marked(missed, _sure_patterns(stored(edges, "pattern-graph")))

    # Finds of one kind that overlap become one.
    order = Window.partitionBy("row", "marked").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    learned = learned.select("row", "marked", "start", "end").withColumn(
        "island", F.when(F.col("start") < reached, 0).otherwise(1)).withColumn("island", F.sum("island").over(order))
    learned = learned.groupBy("row", "marked", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))

    number = reduce(lambda rest, kind: F.when(F.col("kind") == kind[1], kind[0]).otherwise(rest),
                    enumerate(RULES), F.lit(None).cast("int"))
    both = spans.select("row", "kind", "start", "end", F.lit(True).alias("by_rule")).unionByName(
        learned.select("row", F.col("marked").alias("kind"), "start", "end", F.lit(False).alias("by_rule")))
    span = F.struct("start", number.alias("kind_no"), "end", "kind")
    lists = both.groupBy("row").agg(*(
        F.sort_array(F.collect_list(F.when(F.col("by_rule") == rule, span))).alias(name)
        for name, rule in (("base", True), ("learned", False))))
    nothing = F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>")
    return found.select("row", "doc_id").join(lists, "row", "left").select(
        "doc_id", *(F.coalesce(name, nothing).alias(name) for name in ("base", "learned")))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the rules
    find, and all spans with the learned ones."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in RULES]
    return found.select(
        "doc_id", *counts, F.sha2(_spelled(F.col("base")), 256).alias("base_sha256"),
        _spelled(F.sort_array(F.concat("base", "learned"))).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"))
