"""Supplied models inside tasks: embedding texts and answering chat messages.

A model is loaded once in each Python worker, however many tasks the worker
runs. Chat answers are kept in a ledger the moment they arrive: one small file
for each prompt, in a folder that all machines reach. A task that is run again,
or a later run of the job, takes them from there instead of calling again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone import workspace

CALLS_PER_TASK = 8
"""Calls that one task makes at the same time, at most."""
TEXTS_PER_CALL = 64
"""Texts that an embedding model gets at once."""


class Model(NamedTuple):
    """A model by name, and how a worker loads it.

    ``load`` returns a function: for embeddings from a list of texts to one
    vector each, for chats from a list of messages to the answer."""

    name: str
    load: Callable[[], Callable[[Any], Any]]


_loaded: dict[str, Callable[[Any], Any]] = {}


def loaded(model: Model) -> Callable[[Any], Any]:
    """The model of this Python worker, loaded at its first use."""
    if model.name not in _loaded:
        _loaded[model.name] = model.load()
    return _loaded[model.name]


def embedding(text: Column, model: Model) -> Column:
    """The vector of each text by a supplied model; null texts have none."""
    @F.pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vectors: list[np.ndarray | None] = [None] * len(texts)
            given = np.flatnonzero(texts.notna())
            for start in range(0, len(given), TEXTS_PER_CALL):
                places = given[start:start + TEXTS_PER_CALL]
                for place, vector in zip(places, loaded(model)(texts.iloc[places].tolist()), strict=True):
                    vectors[place] = np.asarray(vector, dtype=np.float32)
            yield pd.Series(vectors, dtype=object)

    return embed(text)


class _Ledger:
    """Finished answers by key, as small files of a shared folder."""

    def __init__(self, folder: str) -> None:
        from pyarrow import fs

        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.missing = fs.FileType.NotFound

    def _path(self, key: str) -> str:
        return f"{self.root}/{key[:2]}/{key}.json"

    def find(self, key: str) -> str | None:
        path = self._path(key)
        if self.files.get_file_info(path).type == self.missing:
            return None
        with self.files.open_input_stream(path) as file:
            return json.loads(file.read())["answer"]

    def keep(self, key: str, answer: str) -> None:
        path = self._path(key)
        self.files.create_dir(path.rpartition("/")[0], recursive=True)
        # The file gets its name when it is whole.
        draft = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(draft) as file:
            file.write(json.dumps({"answer": answer}).encode())
        self.files.move(draft, path)


def complete_once(prompts: DataFrame, model: Model, ledger: str, limit: int = 4) -> DataFrame:
    """Answer each row's ``messages``, calling the model once for each ``key``.

    ``key`` is a hex digest of whatever makes two prompts the same, unique in
    ``prompts``; ``messages`` is an array of ``(role, content)``. Returns
    ``key``, ``answer`` and ``error``. Answers are kept in the folder
    ``ledger`` (a path or address that all machines reach), so neither a lost
    task nor a later run sends an answered prompt again. Failed calls return
    their error and are not kept: the next run tries them again. The whole job
    makes at most ``limit`` calls at a time, on any number of machines.
    """
    workspace.ship_package(prompts.sparkSession)
    tasks = -(-limit // CALLS_PER_TASK)

    def answer(task: tuple[_Ledger, str, Any]) -> tuple[str, str | None, str | None]:
        kept, key, messages = task
        try:
            found = kept.find(key)
            if found is None:
                found = loaded(model)([{"role": m["role"], "content": m["content"]} for m in messages])
                kept.keep(key, found)
            return key, found, None
        except Exception as error:
            return key, None, f"{type(error).__name__}: {error}"

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId()
        calls = limit // tasks + (at < limit % tasks)
        kept = _Ledger(ledger)
        loaded(model)
        with ThreadPoolExecutor(calls) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, 16 * calls):
                    # Prompts become Python objects only shortly before their call.
                    part = batch.slice(start, 16 * calls).to_pylist()
                    done = pool.map(answer, [(kept, row["key"], row["messages"]) for row in part])
                    columns = zip(*done, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.string()) for column in columns], ["key", "answer", "error"])

    # As many tasks as share the limit; the ledger keeps what a lost one has done.
    dealt = prompts.select("key", "messages").repartition(tasks)
    return dealt.mapInArrow(call, "key string, answer string, error string")
