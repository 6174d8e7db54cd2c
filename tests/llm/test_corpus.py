"""Corpus operators against brute-force versions on small made-up corpora."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadstone.llm import (
    bpe, components, language, line_dedup, mixing, near_dedup, quality, sharding, substring_dedup, toxicity,
    vector_search)
from loadstone.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pack string, size string, part string"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, repeated lines,
    and odd ones (null, empty, no words, other white space, one long word)."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    lines = "\n".join(" ".join(rng.choices(words, k=6)) for _ in range(4))
    texts: list[str | None] = [None, "", " \t\n", "alone", "a b c", "A B C", "x" * 5000, "é ü \x1c z", "a " * 300]
    for i in range(40):
        body = rng.choices(words, k=rng.randint(20, 200))
        texts.append(" ".join(body))
        if i % 4 == 0:
            changed = list(body)
            changed[len(body) // 2] = "changed"
            texts += [" ".join(body), " ".join(changed), " ".join(body).upper()]
        if i % 3 == 0:
            texts.append(" ".join(body[:15]) + " " + passage + "\n" + lines + "\nend")
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "b", "a", "c"][min(i % 7, 3)], i, "p", "s", "q")
            for i, text in enumerate(made_up_texts())]
    # A row twice, an id twice with another text, and a missing id.
    rows += [rows[12], (12, "another text under a used id", *rows[12][2:]), (None, rows[20][1], *rows[20][2:])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def unique(docs):
    return docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).cache()


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def texts_of(frame):
    return sorted((row.doc_id, row.text or "") for row in frame.select("doc_id", "text").collect())


def test_repeated_passages_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PACK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", 5000)
    docs, first = unique(docs), {}
    got = by_id(substring_dedup.remove_repeated_passages(docs))
    for doc_id, text in texts_of(docs):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), doc_id) < doc_id:
                gone |= set(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(words), len(gone), kept)


def shingles(text: str) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def assert_groups_equal_brute_force(docs, percent, region_sets):
    sets = {doc_id: shingles(text) for doc_id, text in texts_of(docs)}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = by_id(near_dedup.near_duplicates(docs, percent, region_sets))
    assert {doc_id: (row.n_shingles, row.component_id, row.kept) for doc_id, row in found.items()} == {
        doc_id: (len(sets[doc_id]), group[doc_id], group[doc_id] == doc_id) for doc_id in sets}


@pytest.mark.parametrize("percent, region_sets", [(85, 1024), (80, 3)])
def test_near_duplicates_equal_brute_force(docs, percent, region_sets):
    assert_groups_equal_brute_force(unique(docs), percent, region_sets)


def test_a_dense_region_keeps_links_of_single_members(spark):
    """Many copies with one changed word each, and some with one more change,
    which are near to a single copy only."""
    body = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(60):
        copy = list(body)
        copy[10 + i] = f"changed{i}"
        texts.append(" ".join(copy))
        if i % 10 == 0:
            copy[100] = f"again{i}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert_groups_equal_brute_force(docs, 80, 4)


def test_a_repeated_row_stays_once(spark):
    rows = [(1, "one two three", "a"), (1, "one two three", "a"), (1, "another text", "a"), (2, "one two three", "b"),
            (3, "four five", "b"), (None, "six", "c"), (None, "six", "c")]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[2], *rows[4:]])


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(100, 101), (101, 100), (7, 7)], "a long, b long"))
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100}


def test_line_runs_keep_their_first_place(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\ny"), (3, "a\nb"), (4, "r\n" * 6 + "s"), (5, None), (None, "b\nc\nd")],
        "doc_id long, text string")
    got = {row.doc_id: row.text for row in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: "r\nr\nr\ns", 5: None, None: ""}


def test_shards_are_even_and_numbered_without_gaps(docs):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    slots = {}
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 8
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) < 2 * 5008


def test_mix_meets_its_targets(docs):
    docs = unique(docs)
    plan = mixing.plan_copies(docs).collect()
    total = sum(row["size"] for row in plan)
    assert {row.doc_id: row["size"] for row in plan} == {i: len(WORD.findall(text)) for i, text in texts_of(docs)}
    targets, taken, largest = {}, Counter(), Counter()
    for row in plan:
        targets[row.source] = row.target
        taken[row.source] += row.copies * row["size"]
        largest[row.source] = max(largest[row.source], row["size"])
        assert 0 <= row.copies <= 2 and row.target <= 2 * row.source_size
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)
    assert mixing.mix_sources(docs).count() == sum(row.copies for row in plan)
    assert plan == mixing.plan_copies(docs).collect() or sorted(plan) == sorted(mixing.plan_copies(docs).collect())


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "QUERY_CHUNK", 7)
    monkeypatch.setattr(vector_search, "FIRST_STEP", 2)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (150, 5))  # few values, so many ties
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (None, [1] * 5)]
    got = {}
    for row in vector_search.exact_top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 7 == 0, 6).collect():
        got.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    for i in range(0, 150, 7):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((np.arange(150), -scores)) if j != i][:6]
        assert got[i] == {rank: (j, scores[j]) for rank, j in enumerate(best, 1)}


def test_repeated_ids_take_one_rank(spark):
    rows = [(i, [i, 1]) for i in range(30)]
    top = [vector_search.exact_top_k(spark.createDataFrame(x, "id long, vector array<long>"), F.col("id") % 5 == 0, 6)
           for x in (rows, rows * 3 + [(7, [100, 100])])]
    once, thrice = (sorted(map(tuple, found.collect())) for found in top)
    assert len(once) == 36 and thrice == once


def test_quality_counts_equal_brute_force(docs):
    docs = unique(docs)
    got = by_id(quality.judge(quality.measure(docs)))
    for doc_id, text in texts_of(docs):
        words = WORD.findall(text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_usual_documents_pass_and_outliers_fail(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(rng.choices(["word", "other", "text", "a"], k=7) + [str(rng.random()) for _ in range(20)]), "en", "s")
             for i in range(300)]
    odd = [(1000, " ".join(f"{w}$$$ ###" for w in range(40)), "en", "s")]
    got = by_id(quality.judge(quality.measure(spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, source string"))))
    assert all(got[i].kept for i in range(300)) and not got[1000].kept and not got[1000].base_failed


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as file:
        return bpe.TreeCodec(file.read(), leaf_chars=8)


def test_tree_encoding_equals_encoding_at_once(codec):
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "\n", "'", "l", "'ll", "'s", "é", "1", "23", "!", "\x1c", "　", "the", "\t", "𝄞", "ing"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        ids = codec.encode(text)
        assert ids == codec._leaf(text) and codec.decode(ids) == text.encode()


def test_documents_round_trip_through_tokens(docs):
    rows = bpe.decode_texts(bpe.encode_texts(docs)).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in rows) == Counter(
        (r.doc_id, r.text or "") for r in docs.collect())


def test_neutral_group_mentions_do_not_raise_scores(spark):
    """Made-up sentences in which insults name one group more often."""
    rng = random.Random(2)
    filler = [f"word{chr(97 + i)}" for i in range(26)]
    rows = []
    for i in range(600):
        toxic = i % 2
        named = rng.random() < (0.8 if toxic else 0.1)
        words = rng.choices(filler, k=12) + ["gay" if named else "straight"] + (["vermin"] if toxic and i % 4 == 1 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(1, "my gay friend"), (2, "my straight friend"), (3, None)], "doc_id long, text string")

    def gap(penalty: float) -> float:
        got = by_id(toxicity.score(neutral, toxicity.fit(data, penalty=penalty)))
        return abs(got[1].score - got[2].score)

    assert gap(10.0) < 0.1 < gap(0.0)


def test_every_group_named_in_a_sentence_is_swapped():
    terms, pattern = toxicity._term_pattern([("women", "men"), ("deaf", "blind")])
    assert [after for _, after in toxicity._swapped_sentences("Deaf women sing. Men too.", terms, pattern)] == [
        "blind women sing", "Deaf men sing", " women too"]


def test_language_evidence_is_fused(spark):
    german, english = "der die und nicht ist das ein wir haben auch", "the and of is that it was for with this"
    rows = [(i, [german, english][i % 2], ["de", "en"][i % 2], None, f"h{i % 2}.x", "x") for i in range(60)]
    rows += [(100, german, "en", None, "h0.x", "x"), (101, "zz", None, None, "h1.x", "x"), (102, "zz", None, "de", "h0.x", "x"),
             (103, "123 !", "de", "de", "h0.x", "x"), (104, None, None, None, None, None)]
    got = {r.id: r.language for r in language.identify_languages(spark.createDataFrame(
        rows, "id long, text string, declared string, suffix string, host string, domain string"), ["de", "en"]).collect()}
    assert [got[i] for i in (0, 1, 100, 101, 102, 103, 104)] == ["de", "en", "de", "en", "de", None, None]


# Sentences made up for the test.
FOREIGN = {
    "it": "La biblioteca della città apre ogni mattina alle nove e gli studenti possono prendere in prestito i libri",
    "pl": "Biblioteka miejska jest otwarta codziennie od dziewiątej rano, a studenci mogą wypożyczać książki",
    "ru": "Городская библиотека открывается каждое утро в девять часов, и студенты могут брать книги",
    "ja": "市の図書館は毎朝九時に開き、学生は二週間本を借りることができます",
}


def test_documents_of_other_languages_go(spark, sf001):
    clean = read_table(spark, sf001, "documents").select("doc_id", "text", "lang", "source")
    foreign = spark.createDataFrame(
        [(-i, text, lang, "src1") for i, text in enumerate(FOREIGN.values(), 1) for lang in (None, "es")], clean.schema)
    kept = language.keep_known_languages(clean.unionByName(foreign))
    assert sorted(kept.select("doc_id", "lang").collect()) == sorted(clean.select("doc_id", "lang").collect())


def test_declared_texts_teach_other_languages(spark):
    """Spanish and Italian share most letters, so examples have to tell them apart."""
    spanish = "la casa de mi hermano es grande y está cerca de la plaza donde comemos pan con tomate".split()
    italian = "la casa di mio fratello è grande e sta vicino alla piazza dove mangiamo pane con pomodoro".split()
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices([spanish, italian][i % 2], k=12)), ["es", "it"][i % 2] if i < 80 else None,
             None, "h.x", "x") for i in range(100)]
    got = {r.id: (r.language, r.confidence is None) for r in language.identify_languages(spark.createDataFrame(
        rows, "id long, text string, declared string, suffix string, host string, domain string")).collect()}
    assert got == {i: [("es", False), (None, True)][i % 2] for i in range(100)}


def test_stages_keep_columns_and_take_empty_tables(spark, docs):
    for rows in (docs, docs.limit(0)):
        kept = rows
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, "")
            assert kept.columns == docs.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, kept, "").count() == kept.count()


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert quality.judge(quality.measure(none)).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert toxicity.score(none, toxicity.fit(none.withColumn("toxic", F.lit(1)))).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.exact_top_k(vectors, F.lit(True)).count() == 0


def test_operators_take_odd_rows(docs):
    """Rows that repeat, ids that repeat or lack, and clashing column names."""
    n = docs.count()
    assert substring_dedup.remove_repeated_passages(docs).count() == n
    assert near_dedup.near_duplicates(docs).count() == n
    assert quality.judge(quality.measure(docs)).count() == n
    assert line_dedup.remove_repeated_lines(docs).count() == n


def test_pairs_inside_a_dense_region_are_found(spark):
    """Texts of one template, most of them unlike enough to be kept apart, with
    pairs among them that differ in few words."""
    rng = random.Random(8)
    template, texts = [f"t{i}" for i in range(150)], []
    for i in range(90):
        text = template + [f"own{i}-{j}" for j in range(35)]
        texts.append(" ".join(text))
        if i % 3 == 0:
            text[rng.randrange(150, 180)] = "changed"
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for region_sets in (1024, 6):
        assert_groups_equal_brute_force(docs, 85, region_sets)


def test_columns_of_any_name_are_kept(docs):
    names = ["_id", "_version", "_key", "_marked", "row", "id", "version", "key", "cell", "covered", "copies", "name"]
    named = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for step in (language.keep_known_languages, line_dedup.remove_repeated_lines, near_dedup.keep_one_of_each,
                 mixing.mix_sources, sharding.shard_by_bytes):
        kept = step(named)
        assert kept.columns[:len(named.columns)] == named.columns
        assert kept.count() > 0 and kept.where(" or ".join(f"{name} != concat('{name}', doc_id)" for name in names)).count() == 0
