import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwellkit.llm import context_tree
from dwellkit.llm.context_tree import DEPTH, log_gamma, text_scores
from dwellkit.llm.jobs import language_model_scores
from tests.llm.texts import corpus, frame, lower, with_extra_columns


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or "")) + ["\n"]


def decisions(text):
    """(context, bits of the byte so far, bit) of every decision of a text and its end mark."""
    data = bytes(DEPTH) + (text or "").encode() + b"\0"
    for i in range(DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        yield from ((data[i - DEPTH:i], bits[:k], bits[k]) for k in range(8))


def direct_scorer(texts):
    """A context tree by its definition, node by node."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in texts:
        for context, before, bit in decisions(text):
            for d in range(DEPTH + 1):
                counts[context[DEPTH - d:], before][int(bit)] += 1
                if d:
                    children[context[DEPTH - d + 1:], before].add((context[DEPTH - d:], before))
    kt = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
    weighted, share = {}, {}
    for node in sorted(counts, key=lambda x: -len(x[0])):
        own = kt(*counts[node])
        if len(node[0]) == DEPTH:
            weighted[node], share[node] = own, 1
        else:
            weighted[node] = np.logaddexp(own, sum(weighted[c] for c in children[node])) - math.log(2)
            share[node] = math.exp(own - math.log(2) - weighted[node])

    def score(text):
        total = 0
        for context, before, bit in decisions(text):
            mixed, rest, one = 0, 1, 0.5
            for d in range(DEPTH + 1):
                node = context[DEPTH - d:], before
                if node not in counts:
                    break
                estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                one = mixed + rest * estimate
                mixed, rest = mixed + rest * share[node] * estimate, rest * (1 - share[node])
            total += math.log10(one if bit == "1" else 1 - one)
        return total

    return score


def test_same_as_a_direct_computation(spark):
    docs = corpus(11, 40, ["some shared words "]) + [(None, "no id"), (1, "id twice")]
    train = [t for d, t in docs if d is not None and d % 2]
    counts = Counter(w for t in train for w in tokens(t))
    n, v, tree = sum(counts.values()), len(counts), direct_scorer(train)
    found = text_scores(with_extra_columns(frame(spark, docs)).repartition(2), F.col("doc_id") % 2 == 1).collect()
    key = lambda r: (str(r[0]), r[1], round(r[-1], 6))
    want = []
    for doc_id, text in docs:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        want.append((doc_id, len((text or "").encode()), len(own), sum(t in counts for t in own), n, base, tree(text)))
    got = [(r.doc_id, r.n_bytes, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:], rel=1e-6)


def test_parts_of_the_tree_stay_whole(monkeypatch):
    rng = np.random.default_rng(2)
    part = np.sort(rng.integers(0, 30, 1000))
    columns = [part, rng.integers(0, 2**40, 1000), rng.integers(0, 9, 1000)]
    table = pa.table([pa.array(c) for c in columns], ["part", "key", "n"])
    monkeypatch.setattr(context_tree, "PART_RUNS", 50)
    found = list(context_tree.parts(iter(table.to_batches(max_chunksize=17))))
    assert len(found) > 5
    assert np.array_equal(np.concatenate([r for r, _ in found]), columns[1].astype(np.uint64))
    ends = np.cumsum([len(r) for r, _ in found])[:-1]
    assert (part[ends] != part[ends - 1]).all()


def test_steps_cover_all_texts(monkeypatch):
    monkeypatch.setattr(context_tree, "STEP_BYTES", 20)
    texts = [b"", b"x" * 50, b"a", b"b" * 9, b"", b"c"]
    cut = [texts[s] for s in context_tree.steps(texts)]
    assert len(cut) == 3 and sum(cut, []) == texts


def test_log_gamma():
    x = np.array([0.5, 1, 1.5, 7, 1000.5])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x])


def test_held_out_texts_are_told_from_reversed_ones(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    held = docs.where("doc_id % 5 = 1 AND length(text) > 100")
    both = docs.where("doc_id % 5 <> 1").unionAll(held).unionAll(held.select(-F.col("doc_id"), F.reverse("text")))
    rate = {r.doc_id: r.score / r.n_bytes for r in text_scores(both, (F.col("doc_id") % 5 != 1) & (F.col("doc_id") >= 0)).collect()}
    right = {d: x for d, x in rate.items() if d >= 0 and d % 5 == 1}
    assert np.mean(list(right.values())) > -0.8  # digits per byte; 2.4 without a model
    assert np.mean([x > rate[-d] for d, x in right.items()]) > 0.99


def test_every_document_is_scored(spark):
    rows = language_model_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert len(rows) == 200 and all(r.score < 0 and r.base_score < 0 for r in rows)


def test_no_documents(spark):
    assert text_scores(frame(spark, []), F.lit(True)).count() == 0
    assert all(r.score < 0 for r in text_scores(frame(spark, [(1, "never trained on")]), F.lit(False)).collect())
