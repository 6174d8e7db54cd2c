"""Retrieval jobs: embed articles and questions, build the embedding store,
retrieve context, assemble prompts and answer questions with a chat model.

Articles are not split: each article with at least one token is one segment
(``segment_id`` 0). The store is a table replaced on every run. Models are
callables passed in; the default is an offline stand-in
(:func:`loadstone.operators.retrieval.extractive_model`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import retrieval as RT
from loadstone.operators import tables
from loadstone.sources.tables import read_table

K = 3

# The default system message of grounded answers.
SYSTEM_MESSAGE = (
    "You are a helpful assistant that answers questions about Kestra.\n"
    "Use the provided documentation to give accurate, specific answers.\n"
    "If you don't find the information in the context, say so."
)

BLANK = r"^(?U)\s*$"


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kb_articles").select("article_id", "text")


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions").select("question_id", "prompt")


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default embeddings of every article text and every question."""
    a = RT.embed(_articles(spark, tables_dir), "article_id", "text")
    q = RT.embed(_questions(spark, tables_dir), "question_id", "prompt")
    return a.select(F.lit("article").alias("source"), "id", "embedding").unionByName(
        q.select(F.lit("question").alias("source"), "id", "embedding"))


def build_store(spark: SparkSession, articles: DataFrame, table: str) -> DataFrame:
    """Embed every article and store ``(article_id, segment_id, text,
    embedding)`` in ``table``, dropping its earlier contents first."""
    emb = RT.embed(articles, "article_id", "text").withColumnRenamed("id", "article_id")
    # Vectors are much larger than the counts that Spark judges them by, so they are never broadcast.
    store = articles.join(emb.hint("merge"), "article_id").select(
        "article_id", F.lit(0).cast("int").alias("segment_id"), "text", "embedding")
    tables.replace_table(store, table)
    return spark.table(table)


def document_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedding store rebuilt from the article corpus."""
    db, _ = workspace.run_database(spark, "document_index_build")
    return build_store(spark, _articles(spark, tables_dir), f"{db}.embedding_store")


def _store_and_questions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    db, _ = workspace.run_database(spark, "retrieval")
    store = build_store(spark, _articles(spark, tables_dir), f"{db}.embedding_store")
    q = RT.embed(_questions(spark, tables_dir), "question_id", "prompt").withColumnRenamed("id", "question_id")
    return store, workspace.stored(q, "question_vectors")


def retrieve_top_k(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """The three stored articles closest to every question."""
    store, q = _store_and_questions(spark, tables_dir)
    return RT.top_k(store, q, k)


def assemble(questions: DataFrame, hits: DataFrame, store: DataFrame,
             system_message: str = SYSTEM_MESSAGE) -> DataFrame:
    """Per non-blank question: the ids of its context in rank order, the
    system message, and a user message holding the context texts in rank
    order followed by the question. Questions without context are kept."""
    ctx = hits.join(store.select("article_id", "text"), "article_id").groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "article_id", "text"))).alias("ctx"))
    q = questions.where(F.col("prompt").isNotNull() & ~F.col("prompt").rlike(BLANK))
    joined = q.join(ctx, "question_id", "left")
    ctx_col = F.coalesce(F.col("ctx"), F.array().cast("array<struct<rank:int,article_id:bigint,text:string>>"))
    texts = F.array_join(F.transform(ctx_col, lambda c: c["text"]), "\n\n")
    user = F.concat(F.lit("Context:\n"), texts, F.lit("\n\nQuestion: "), F.col("prompt"))
    return joined.select(
        "question_id",
        F.transform(ctx_col, lambda c: c["article_id"]).alias("context_article_ids"),
        F.lit(system_message).alias("system_message"),
        user.alias("user_message"),
    )


def assemble_prompt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages of every question, grounded in its top three articles."""
    store, q = _store_and_questions(spark, tables_dir)
    return assemble(_questions(spark, tables_dir), RT.top_k(store, q, K), store)


def chat_messages(prompts: DataFrame) -> DataFrame:
    """``id`` and ``messages`` of assembled prompts, as chat models take them."""
    return prompts.select(F.col("question_id").alias("id"), F.array(
        F.struct(F.lit("system").alias("role"), F.col("system_message").alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("user_message").alias("content"))).alias("messages"))


def store_answers(spark: SparkSession, answers: DataFrame, job: str) -> DataFrame:
    """Write answers once, so that retried tasks never call the model for
    rows already answered by later readers."""
    folder = workspace.run_folder(spark, job)
    answers.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def answer_questions_with_context(spark: SparkSession, tables_dir: str,
                                  model: Callable[[list[dict]], str] = RT.extractive_model) -> DataFrame:
    """Every question answered by ``model`` from its retrieved context."""
    prompts = assemble_prompt(spark, tables_dir)
    answers = RT.complete(chat_messages(prompts), model)
    return store_answers(spark, answers.withColumnRenamed("id", "question_id"), "answers_with_context")


def answer_questions_without_context(spark: SparkSession, tables_dir: str,
                                     model: Callable[[list[dict]], str] = RT.extractive_model) -> DataFrame:
    """Every question answered by ``model`` from the question alone."""
    q = _questions(spark, tables_dir).where(F.col("prompt").isNotNull() & ~F.col("prompt").rlike(BLANK))
    msgs = q.select(F.col("question_id").alias("id"), F.array(
        F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))).alias("messages"))
    answers = RT.complete(msgs, model)
    return store_answers(spark, answers.withColumnRenamed("id", "question_id"), "answers_without_context")


def batch_complete(spark: SparkSession, tables_dir: str,
                   model: Callable[[list[dict]], str] = RT.extractive_model, parallelism: int = 4) -> DataFrame:
    """Each question's grounded chat messages sent to ``model`` with bounded
    parallelism; answer text or error per row, stored."""
    prompts = assemble_prompt(spark, tables_dir)
    answers = RT.complete(chat_messages(prompts), model, parallelism=parallelism)
    return store_answers(spark, answers.withColumnRenamed("id", "question_id"), "batch_complete")


def normalized_prompt(prompt):
    """Lower-cased, trimmed, white-space runs made one space."""
    return F.trim(F.regexp_replace(F.lower(prompt), r"(?U)\s+", " "))


def prompt_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions grouped by normalized prompt, each answered once."""
    q = _questions(spark, tables_dir).select("question_id", normalized_prompt(F.col("prompt")).alias("normalized_prompt"))
    q = q.where(F.col("normalized_prompt").isNotNull() & (F.col("normalized_prompt") != ""))
    return q.groupBy("normalized_prompt").agg(
        F.min("question_id").alias("first_question_id"), F.count(F.lit(1)).alias("questions"))


def corpus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose text exactly repeats that of an article with a smaller
    id, with the smallest such id.

    Texts are told apart by their SHA-256, so only hashes and ids are shuffled."""
    a = _articles(spark, tables_dir).where(F.col("text").isNotNull() & ~F.col("text").rlike(BLANK))
    h = a.select("article_id", F.sha2(F.col("text"), 256).alias("h"))
    first = h.groupBy("h").agg(F.min("article_id").alias("duplicate_of"), F.count("*").alias("n")).where("n > 1")
    return h.join(first, "h").where("article_id != duplicate_of").select("article_id", "duplicate_of")


def retrieve_top_k_approx(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Approximately the three stored articles closest to every question,
    searching only the clusters of the store nearest to it."""
    store, q = _store_and_questions(spark, tables_dir)
    return RT.approx_top_k(store, q, k)


# DuckDB statement of the exact-copy report over the input tables, used by tests.
CORPUS_DUPLICATES_SQL = r"""
WITH a AS (SELECT article_id, text FROM kb_articles
           WHERE text IS NOT NULL AND NOT regexp_matches(text, '^\s*$'))
SELECT a.article_id, min(b.article_id) AS duplicate_of
FROM a JOIN a AS b ON a.text = b.text AND b.article_id < a.article_id GROUP BY a.article_id
"""
