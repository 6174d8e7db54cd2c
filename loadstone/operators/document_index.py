"""An embedding store that follows a changing corpus.

Documents are read from files or web addresses, split into overlapping
segments and compared with the stored ones by a hash of their text. Only new
and changed segments are embedded. The store is a view over its latest
version; a refresh writes the next version and then points the view at it, so
readers never see half of a refresh and a failed one changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import retrieval
from loadstone.operators.model_calls import Model, embedding

SEGMENT = 1000
STEP = 800
STORE = "article_id bigint, segment_id int, text string, embedding array<float>, embedded_run int"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``article_id``, ``text`` and ``error`` of the files ``<id>.txt`` in a
    folder. Files that aren't UTF-8 have no text but an error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    name = F.regexp_extract("path", r"([0-9]+)\.txt$", 1)
    text = F.call_function("try_validate_utf8", F.col("content").cast("string"))
    return files.where(name != "").select(name.cast("bigint").alias("article_id"), text.alias("text")).withColumn(
        "error", F.when(F.col("text").isNull(), "not valid UTF-8"))


def fetched_documents(pages: DataFrame) -> DataFrame:
    """The same from fetched pages: ``article_id``, ``status``, ``body`` and
    ``error``. Pages without a success status keep no text."""
    fine = F.coalesce(F.col("status").between(200, 299), F.lit(False)) & F.col("error").isNull()
    return pages.select("article_id", F.when(fine, F.col("body")).alias("text"), F.when(
        ~fine, F.coalesce("error", F.concat(F.lit("status "), F.col("status")), F.lit("no response"))).alias("error"))


def segments(documents: DataFrame, size: int = SEGMENT, step: int = STEP) -> DataFrame:
    """``article_id``, ``segment_id`` and ``text`` of overlapping segments.

    Each starts ``step`` characters after the one before; the last is the first
    to reach the end of the text. Segments without a letter or digit are left out."""
    last = F.greatest(F.ceil((F.length("text") - size) / step), F.lit(0)).cast("int")
    cut = documents.where("text is not null").select("article_id", "text", F.explode(F.sequence(
        F.lit(0), last)).alias("segment_id"))
    text = F.substring("text", F.col("segment_id") * step + 1, F.lit(size))
    return cut.select("article_id", "segment_id", text.alias("text")).where(F.col("text").rlike(retrieval.TOKEN))


def vectors(texts: DataFrame, model: Model | None = None) -> DataFrame:
    """``text_hash`` and ``embedding`` of each different ``text``, by a supplied
    model or the built-in default. Articles and questions both come here."""
    different = texts.select(_hash(F.col("text")).alias("text_hash"), "text").dropDuplicates(["text_hash"])
    if model is None:
        return retrieval.embed(different, "text_hash", "text").withColumnRenamed("id", "text_hash")
    workspace.ship_package(texts.sparkSession)
    return different.select("text_hash", embedding(F.col("text"), model).alias("embedding"))


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def refresh(documents: DataFrame, store: str, run: int, model: Model | None = None) -> DataFrame:
    """Bring the view ``store`` up to date with ``documents`` and return one row:
    how many segments were ``kept``, ``embedded`` and ``removed``, and how many
    articles were ``unread``.

    ``documents`` has ``article_id``, ``text`` and ``error``, and is the whole
    corpus: segments of articles it lacks are removed. Articles with an error
    keep their stored segments. New segments are marked with the number
    ``run``. One store must always get the same model."""
    spark = documents.sparkSession
    documents = workspace.stored(documents.select("article_id", "text", "error"), "documents")
    if not spark.catalog.tableExists(store):
        _publish(spark.createDataFrame([], STORE), store)
    held = spark.table(store)
    unread = documents.where("error is not null").select("article_id").distinct()

    now = segments(documents.where("error is null"))
    known = held.join(unread, "article_id", "left_anti").select(
        "article_id", "segment_id", _hash(F.col("text")).alias("text_hash"), "embedding", "embedded_run")
    matched = workspace.stored(now.withColumn("text_hash", _hash(F.col("text"))).join(
        known, ["article_id", "segment_id", "text_hash"], "left"), "segments")
    fresh = matched.where("embedded_run is null").drop("embedding", "embedded_run")
    embedded = fresh.join(vectors(fresh, model), "text_hash").withColumn("embedded_run", F.lit(run))
    columns = held.columns
    _publish(matched.where("embedded_run is not null").select(*columns).unionByName(
        embedded.select(*columns)).unionByName(held.join(unread, "article_id", "left_semi").select(*columns)), store)

    counts = matched.agg(F.count("embedded_run").alias("kept"), F.count_if(F.col("embedded_run").isNull()).alias("embedded"))
    return counts.crossJoin(known.agg(F.count("*").alias("known"))).crossJoin(
        unread.agg(F.count("*").alias("unread"))).select(
        "kept", "embedded", (F.col("known") - F.col("kept")).alias("removed"), "unread")


def _publish(rows: DataFrame, store: str) -> None:
    """Write a version of the store and point its view there. Earlier versions
    stay for readers that still use them."""
    version = f"{store}_{uuid.uuid4().hex[:12]}"
    rows.write.format("parquet").saveAsTable(version)
    rows.sparkSession.sql(f"CREATE OR REPLACE VIEW {store} AS SELECT * FROM {version}")
