"""Phrase counts and collocations against a brute-force count of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from loadstone.llm import collocations, phrase_trie


def made_up_rows() -> list[tuple]:
    """Invented texts of few words, so that phrases repeat, and odd ones."""
    rng = random.Random(3)
    texts = [None, "", " \t ", "...", "Of the \x1c of the", "of the, of the; OF THE", "x" * 3000, "Été de la mer\r\nde la"]
    for i in range(120):
        words = rng.choices("of the a sea land hot dog é stand wind".split(), weights=[9, 9, 5, 2, 2, 1, 1, 1, 1, 1], k=rng.randint(1, 80))
        text = " ".join(words).replace("hot", "hot dog stand")
        texts.append(re.sub("sea", lambda m: rng.choice(["Sea.", "sea", "sea\n", "sea\tor"]), text))
    return [(text, ["en", "de", None][i % 5 % 3], i) for i, text in enumerate(texts)] + [("of the", "en", 1)] * 3


def brute_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def brute_collocations(rows, least, best):
    counts, totals = brute_counts(rows)
    found = []
    for lang, n in totals.items():
        f = counts[lang]
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in often.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:best])]
    return sorted(found)


@pytest.fixture(params=["one range", "many ranges"])
def sizes(request, monkeypatch):
    if request.param != "one range":
        for name, value in [("RANGE_BYTES", 700), ("HELD_BYTES", 300), ("SLICE", 500)]:
            monkeypatch.setattr(collocations, name, value)


def test_collocations_equal_brute_force(spark, sizes):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, n long").repartition(3)
    got = sorted(tuple(row) for row in collocations.collocations(docs, 8, 20).collect())
    assert got == brute_collocations(rows, 8, 20) and len(got) > 20


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([(None, None)], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_containers_burst_and_keep_all_counts(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 4)
    rng = random.Random(1)
    words = [b"w%d" % rng.randrange(6) for _ in range(2000)]
    trie = phrase_trie.SequenceTrie()
    for part in phrase_trie.slices(b" ".join(words), 100):
        trie.add(part)
    trie.finish()
    assert len(trie.containers) > 9 and trie.bounds == sorted(trie.bounds)
    table = phrase_trie.unpack(phrase_trie.pack(bytes(phrase_trie.lines(*trie.run())[0])))
    rows = [tuple(row.values()) for row in table.to_pylist()]
    padded = words + [b""] * 3
    assert rows == sorted((*key, n) for key, n in Counter(tuple(padded[i:i + 4]) for i in range(2000)).items())


def test_a_full_trie_goes_on_as_a_new_one(monkeypatch):
    """Runs that end in the middle of a text lose no sequence."""
    text = " ".join(f"w{i % 3000} of the" for i in range(9000)).encode()

    def counts(most):
        monkeypatch.setattr(phrase_trie, "MOST_WORDS", most)
        import pyarrow as pa
        batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text.decode()]})
        found = Counter()
        sent = list(collocations._count_runs([(b"en", b"of", b"", b"", b"")])(iter([batch])))
        for part in sent:
            for row in phrase_trie.unpack(part["sequences"][0].as_py()).to_pylist():
                *words, n = row.values()
                assert (words >= [b"of"]) == part["range"][0].as_py()
                found[tuple(words)] += n
        return found

    assert counts(1 << 15) == counts(500)
