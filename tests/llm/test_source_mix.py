"""A mix of sources against its rules, with targets by a plain computation."""

import random
from collections import Counter

import pytest

from dwellkit.llm import source_mix
from dwellkit.llm.jobs import source_mixture


def plain_targets(sizes, weights, share, most):
    """Targets by sharing what is left among the sources below their limit, until nothing changes."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.fixture(scope="module")
def rows():
    """Documents made up for the test: one hot source, a source of one text, empty and NULL values, copies."""
    rng = random.Random(11)
    made = [(i, rng.choice(["web"] * 6 + ["a", "B", "é", "￿", "\U0001f600", None]), " ".join("w" * rng.randrange(1, 60))) for i in range(3000)]
    return made + [(5000, "one", "a b\tc\nd"), (5001, "none", ""), (5002, "none", None), (5003, "a", " \x0b\x0c "),
                   *[(6000 + i, "web", "the same text") for i in range(500)], (7000, "a", "row twice"), (7000, "a", "row twice"), (None, "a", "no id"), (None, "a", "none either")]


def test_mix_follows_the_targets(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = source_mix.mix(docs).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, source_mix.mix(docs.repartition(3)).collect()), key=repr)
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    sizes, largest, taken = Counter(), Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        largest[r.source] = max(largest[r.source], r.size)
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    assert sum(sizes.values()) == sum(len((t or "").split()) for _, _, t in rows)
    targets = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6, source


def test_drawn_rows_keep_their_columns(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, size string")
    drawn = source_mix.draw(docs)
    assert drawn.columns == docs.columns
    copies = {r.doc_id: r.copies for r in source_mix.mix(docs).collect() if r.doc_id not in (None, 7000)}
    got = Counter(r.doc_id for r in drawn.collect())
    assert {i: got[i] for i in copies} == copies


def test_other_weights_and_no_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.copies for r in source_mix.mix(docs, share=3.0).collect() if r.size} == {2}
    empty = source_mix.mix(docs.where("source = 'none'")).collect()
    assert [(r.size, r.target) for r in empty] == [(0, 0.0)] * 2
    assert source_mix.mix(docs.limit(0)).collect() == []


def test_job(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = source_mixture(spark, str(tmp_path)).collect()
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got), rel=0.01)
    assert all(r.taken <= 2 * r["size"] for r in got)
