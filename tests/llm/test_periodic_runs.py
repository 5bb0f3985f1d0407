"""Word runs against a direct search that tries every period and start."""

import hashlib
import random

import numpy as np

from dwellkit.llm import periodic_runs
from dwellkit.llm.jobs import run_summary


def direct_runs(words):
    """Every run by definition: maximal stretches of each period, without those of a smaller one."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > start and end - start + q >= max(6, 4 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random words of tiny alphabets with repeated stretches, made up for the test, and odd rows."""
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "x " * 5000, "é é " * 40, "A a " * 3 + "a a a a a a a"]
    for _ in range(300):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            at, q = rng.randrange(len(words) + 1), rng.randrange(1, 9)
            words[at:at] = [rng.choice("abcd") for _ in range(q)] * rng.randrange(2, 9)
        texts.append(rng.choice([" ", "\n", " \t\r\x0b\x0c"]).join(words))
    return texts


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate(texts)] + [(20, texts[20], "again")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = sorted(periodic_runs.periodic_runs(docs).collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    assert len(got) == len(rows) and got[0].n_words == 6 and [tuple(r) for r in got[0].runs] == [(0, 6, 1)]
    for r in got[1:]:
        words = (texts[r.doc_id] or "").split()
        want = direct_runs(words)
        assert [tuple(x) for x in r.runs] == want, texts[r.doc_id]
        assert r.collapsed == collapsed(words, want) and r.n_words == len(words)


def test_small_blocks_give_the_same(spark):
    texts = [(t or "").encode() for t in made_up_texts()]
    together = periodic_runs._block(list(range(len(texts))), texts).to_pylist()
    assert together == [periodic_runs._block([i], [t]).to_pylist()[0] for i, t in enumerate(texts)]


def test_a_long_text():
    """A text of 400,000 words, half of them one run with a period of 30,000."""
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1000, 400_000)
    words[150_000:350_000] = np.resize(words[150_000:180_000], 200_000)
    start, length, period = periodic_runs.find_runs(words, len(words))
    assert (150_000, 200_000, 30_000) in set(zip(start.tolist(), length.tolist(), period.tolist()))


def test_summary(spark):
    text = "z " + "a b " * 5 + "c c c c c c c c c c"
    docs = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in run_summary(periodic_runs.periodic_runs(docs)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1]) == (1, 2, 1, 10, 2, 5000, sha("1,10,2\n11,10,1\n"), sha("z a b c"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha("no run"))
    assert got[3].collapsed_sha256 == sha("")


def test_empty_table(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
