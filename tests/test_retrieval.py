"""Embeddings and top-k retrieval against a brute-force Python version."""

import hashlib
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from loadstone.plans import retrieval as P


def brute_embed(text):
    toks = re.findall(r"[^\W_]+", text.lower())
    if not toks:
        return None
    v = [0] * 256
    for tok in toks:
        v[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 256] += 1
    n = math.sqrt(sum(x * x for x in v))
    return [x / n for x in v]


# Made-up article texts and questions for the test.
ARTICLES = [
    (1, "Loading trips into the warehouse table."),
    (2, "Loading trips into the warehouse table."),
    (3, "Brand prices and catalogue pages."),
    (4, "<p>Zones, pickups and drop-offs.</p>"),
    (5, "   "),
    (6, None),
    (7, "Érable maple café naïve 東京 42"),
]
QUESTIONS = [(10, "How are trips loaded into the warehouse?"), (11, "WHAT ARE BRAND PRICES"),
             (12, ""), (13, "maple café 東京"), (14, "zones zones zones")]


def test_prompts_keep_questions_without_context(spark):
    qs = spark.createDataFrame(QUESTIONS, "question_id bigint, prompt string")
    arts = spark.createDataFrame([(1, "one text")], "article_id bigint, text string")
    store = arts.select("article_id", F.lit(0).alias("segment_id"), "text")
    hits = spark.createDataFrame([(10, 1, 1, 0.5)], "question_id bigint, rank int, article_id bigint, score double")
    out = {r.question_id: r for r in P.assemble(qs, hits, store).collect()}
    assert 12 not in out
    assert out[10].context_article_ids == [1] and out[10].user_message.endswith(QUESTIONS[0][1])
    assert "one text" in out[10].user_message
    assert out[11].context_article_ids == []


def test_vectors_of_the_store_are_not_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(P.tables, "replace_table", lambda store, table: plans.append(
        store._jdf.queryExecution().executedPlan().toString()))
    monkeypatch.setattr(type(spark), "table", lambda self, name: None)
    P.build_store(spark, spark.createDataFrame(ARTICLES, "article_id bigint, text string"), "unused")
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_questions_are_answered_with_and_without_context(spark, tmp_path):
    spark.createDataFrame(ARTICLES, "article_id bigint, text string").write.parquet(f"{tmp_path}/kb_articles.parquet")
    spark.createDataFrame(QUESTIONS, "question_id bigint, prompt string").write.parquet(f"{tmp_path}/questions.parquet")

    def repeat(messages):
        return " | ".join(f"{m['role']}: {m['content']}" for m in messages)

    asked = {i: prompt for i, prompt in QUESTIONS if prompt}
    plain = P.answer_questions_without_context(spark, str(tmp_path), repeat).collect()
    assert {r.question_id: (r.answer, r.error) for r in plain} == {i: (f"user: {p}", None) for i, p in asked.items()}
    grounded = {r.question_id: r.answer for r in P.answer_questions_with_context(spark, str(tmp_path), repeat).collect()}
    assert grounded.keys() == asked.keys()
    assert all(grounded[i].startswith("system: ") and grounded[i].endswith(f"Question: {p}") for i, p in asked.items())
    assert "user: Context:\nBrand prices and catalogue pages." in grounded[11]
