"""Answering the questions of each month, and each different prompt only once.

A run takes the questions of its month that have no answer yet. Prompts that
differ only in case or white space count as the same. A prompt that any earlier
run answered reuses that answer; of the others, the first question is sent to
the chat model with the articles closest to it. Failed prompts stay open and
are sent again by the next run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.operators import document_index, model_calls, tables
from loadstone.operators import retrieval as RT
from loadstone.operators.model_calls import Model
from loadstone.plans import retrieval as R
from loadstone.sources.tables import read_table

ANSWERS = [("question_id", "bigint"), ("run_month", "string"), ("answered_by", "bigint"), ("answer", "string"),
           ("error", "string"), ("prompt_hash", "string")]
OFFLINE = Model("extractive", lambda: RT.extractive_model)


def _month(asked_at: Column) -> Column:
    return F.date_format(asked_at, "yyyy-MM")


def answer_month(questions: DataFrame, month: str, store: DataFrame, answers: str, ledger: str,
                 model: Model = OFFLINE, embedder: Model | None = None, limit: int = 4) -> None:
    """Answer the open questions asked up to and in ``month`` and add them to
    the table ``answers``.

    ``store`` has the articles' ``article_id``, ``text`` and ``embedding``, by
    the model ``embedder`` (or the built-in default), which embeds the questions
    too. ``ledger`` is a folder that keeps each answer as soon as it arrives."""
    spark = questions.sparkSession
    tables.create_table_if_absent(spark, answers, ANSWERS)
    finished = spark.table(answers).where("error is null")
    prompt = R.normalized_prompt(F.col("prompt"))
    asked = questions.where(_month(F.col("asked_at")) <= month).withColumn("normal", prompt).where("normal != ''").select(
        "question_id", "asked_at", "prompt", F.sha2("normal", 256).alias("prompt_hash"))
    still_open = workspace.stored(asked.join(finished, "question_id", "left_anti"), "open_questions")

    known = finished.where("question_id = answered_by").select("prompt_hash", "answered_by", "answer")
    first = still_open.join(known, "prompt_hash", "left_anti").groupBy("prompt_hash").agg(
        F.min(F.struct("asked_at", "question_id", "prompt")).alias("first")).select("prompt_hash", "first.*")
    first = workspace.stored(first, "first_questions")
    texts = first.select("question_id", "prompt", F.sha2("prompt", 256).alias("text_hash"))
    vectors = workspace.stored(texts.join(
        document_index.vectors(texts.select(F.col("prompt").alias("text")), embedder), "text_hash"), "question_vectors")
    prompts = R.assemble(first, RT.top_k(store, vectors, R.K), store)
    messages = R.chat_messages(prompts).join(first, F.col("id") == F.col("question_id")).select(
        F.col("prompt_hash").alias("key"), "messages")
    sent = workspace.stored(model_calls.complete_once(messages, model, ledger, limit), "answers")

    new = sent.withColumnRenamed("key", "prompt_hash").join(
        first.select("prompt_hash", F.col("question_id").alias("answered_by")), "prompt_hash")
    every = known.withColumn("error", F.lit(None).cast("string")).unionByName(new)
    tables.append(still_open.join(every, "prompt_hash").withColumn("run_month", _month(F.col("asked_at"))), answers)


def latest_answers(answers: DataFrame) -> DataFrame:
    """One row for each question: its answer, or its last error."""
    place = Window.partitionBy("question_id").orderBy(F.col("error").isNotNull(), "answered_by", "error")
    return answers.withColumn("place", F.row_number().over(place)).where("place = 1").select(
        "question_id", "run_month", "answered_by", "answer", "error")


def answer_new_questions(spark: SparkSession, tables_dir: str, model: Model = OFFLINE) -> DataFrame:
    """The answers after one run for each month of the questions, in order."""
    db, folder = workspace.run_database(spark, "answer_new_questions")
    store = R.build_store(spark, read_table(spark, tables_dir, "kb_articles").select("article_id", "text"),
                          f"{db}.embedding_store")
    questions = read_table(spark, tables_dir, "questions")
    answers = f"{db}.answers"
    tables.create_table_if_absent(spark, answers, ANSWERS)
    for row in questions.select(_month(F.col("asked_at")).alias("month")).distinct().orderBy("month").collect():
        answer_month(questions, row.month, store, answers, f"{folder}/ledger", model)
    return latest_answers(spark.table(answers))
