"""Supplied models: loaded once, called once for each prompt, within a limit.

The models and chat messages here are made up for the tests."""

import hashlib
import os
import time

import pytest
from pyspark.sql import functions as F

from loadstone.operators import document_index, model_calls
from loadstone.operators.model_calls import Model


def note(folder: str, text: str) -> None:
    with open(os.path.join(folder, f"{time.time_ns()}-{os.getpid()}-{os.urandom(4).hex()}"), "w") as file:
        file.write(text)


def notes(folder) -> list[str]:
    return sorted(path.read_text() for path in folder.iterdir() if path.is_file())


def prompts(spark, texts):
    rows = [(hashlib.sha256(text.encode()).hexdigest(), [("user", text)]) for text in texts]
    return spark.createDataFrame(rows, "key string, messages array<struct<role:string,content:string>>")


def chat(calls: str, act) -> Model:
    """A made-up chat model that notes each call and then does ``act``."""
    def load():
        def answer(messages):
            note(calls, messages[0]["content"])
            act(messages[0]["content"])
            return "about " + messages[0]["content"]
        return answer
    return Model(calls, load)


def test_a_stopped_run_sends_no_answered_prompt_again(spark, tmp_path):
    calls, ledger = tmp_path / "calls", str(tmp_path / "ledger")
    calls.mkdir()
    broken = str(tmp_path / "broken")
    texts = [f"question {i}" for i in range(30)]

    def act(text):
        if text == "question 17" and not os.path.exists(broken):
            open(broken, "w").close()
            time.sleep(1)
            os._exit(1)  # the worker is lost in the middle of a call

    model = chat(str(calls), act)
    with pytest.raises(Exception):
        model_calls.complete_once(prompts(spark, texts), model, ledger, 3).collect()
    before = notes(calls)
    assert "question 17" in before
    rows = model_calls.complete_once(prompts(spark, texts), model, ledger, 3).collect()
    assert sorted((row.answer, row.error) for row in rows) == sorted((f"about {text}", None) for text in texts)
    again = [text for text in set(texts) if notes(calls).count(text) > 1]
    # Only calls without an answer when the worker was lost can have been repeated.
    assert "question 17" in again and len(again) <= 3


def test_failed_calls_are_tried_by_the_next_run(spark, tmp_path):
    calls, ledger = tmp_path / "calls", str(tmp_path / "ledger")
    calls.mkdir()

    def act(text):
        if text == "b" and len([x for x in notes(calls) if x == "b"]) < 2:
            raise ValueError("busy")

    model = chat(str(calls), act)
    first, second = ({r.answer or r.error for r in model_calls.complete_once(
        prompts(spark, ["a", "b"]), model, ledger).collect()} for _ in range(2))
    assert first == {"about a", "ValueError: busy"} and second == {"about a", "about b"}
    assert notes(calls) == ["a", "b", "b"]


@pytest.mark.parametrize("limit", [1, 5, 11])
def test_the_limit_holds_for_the_whole_job(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(model_calls, "CALLS_PER_TASK", 4)
    calls, running = tmp_path / "calls", tmp_path / "running"
    calls.mkdir()
    running.mkdir()

    def act(text):
        mine = running / text
        mine.touch()
        note(str(calls), f"running {len(list(running.iterdir())):03}")
        time.sleep(0.05)
        mine.unlink()

    model_calls.complete_once(prompts(spark, [f"q{i}" for i in range(60)]), chat(str(calls), act),
                              str(tmp_path / "ledger"), limit).collect()
    most = max(int(text.split()[1]) for text in notes(calls) if text.startswith("running"))
    assert limit // 2 < most <= limit


def test_a_model_is_loaded_once_in_each_worker(spark, tmp_path):
    def load():
        note(str(tmp_path), str(os.getpid()))
        return lambda texts: [[len(text), 1.0] for text in texts]

    texts = spark.range(500).select(F.concat(F.lit("t"), "id").alias("text")).unionByName(
        spark.createDataFrame([(None,)], "text string"))
    for _ in range(3):
        frame = texts.repartition(12).select("text", model_calls.embedding(F.col("text"), Model(str(tmp_path), load)).alias("v"))
        assert all(row.v == (None if row.text is None else [len(row.text), 1.0]) for row in frame.collect())
    assert len(notes(tmp_path)) == len(set(notes(tmp_path)))


@pytest.fixture
def store(spark):
    from loadstone import workspace
    return workspace.run_database(spark, "index_test")[0] + ".store"


def test_a_refresh_embeds_only_what_changed(spark, store, tmp_path):
    def load():
        def embed(texts):
            for text in texts:
                note(str(tmp_path), text)
            return [[float(len(text))] for text in texts]
        return embed

    model = Model(str(tmp_path), load)

    def refresh(run, rows):
        documents = spark.createDataFrame(rows, "article_id long, text string, error string")
        counts = tuple(document_index.refresh(documents, store, run, model).first())
        return counts, {(r.article_id, r.segment_id): (r.text, r.embedding, r.embedded_run) for r in spark.table(store).collect()}

    long = "".join(f"{i:04}" for i in range(500))
    first = [(1, long, None), (2, "short", None), (3, "gone", None), (4, "kept", None), (5, None, None), (6, " . ", None)]
    counts, held = refresh(1, first)
    assert counts == (0, 6, 0, 0)
    assert {key: text for key, (text, *_) in held.items() if key[0] == 1} == {
        (1, 0): long[:1000], (1, 1): long[800:1800], (1, 2): long[1600:]}
    embedded = len(notes(tmp_path))
    changed = long[:1900] + "x" + long[1901:]
    counts, held = refresh(2, [(1, changed, None), (2, "short", None), (4, None, "status 503"), (7, "short", None)])
    assert counts == (3, 2, 2, 1)
    assert {key: run for key, (*_, run) in held.items()} == {
        (1, 0): 1, (1, 1): 1, (1, 2): 2, (2, 0): 1, (4, 0): 1, (7, 0): 2}
    assert len(notes(tmp_path)) == embedded + 2
    assert refresh(3, [(1, changed, None), (2, "short", None), (4, "kept", None), (7, "short", None)])[0] == (6, 0, 0, 0)
    assert len(notes(tmp_path)) == embedded + 2


def test_documents_come_from_files_and_addresses(spark, tmp_path):
    (tmp_path / "12.txt").write_bytes("Grüße\r\nan alle".encode())
    (tmp_path / "13.txt").write_bytes(b"\xff\xfe broken")
    (tmp_path / "notes.md").write_text("not an article")
    got = {tuple(row) for row in document_index.read_documents(spark, str(tmp_path)).collect()}
    assert got == {(12, "Grüße\r\nan alle", None), (13, None, "not valid UTF-8")}
    pages = spark.createDataFrame([(1, 200, "text", None), (2, 404, "gone", None), (3, None, None, "timeout")],
                                  "article_id long, status int, body string, error string")
    assert {tuple(row) for row in document_index.fetched_documents(pages).collect()} == {
        (1, "text", None), (2, None, "status 404"), (3, None, "timeout")}
