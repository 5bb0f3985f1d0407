import itertools
import os

import numpy as np

from dwellkit.llm.jobs import document_quality
from dwellkit.llm.quality import fit_field, labelled_sample, marginals, score_documents
from tests.llm.texts import ODD, frame, with_extra_columns


def test_marginals_same_as_summing_over_all_labelings():
    energy, stay = np.array([0.3, -2.0, 1.0, 0.1, -0.4]), 0.8
    total, good = 0.0, np.zeros(5)
    for labels in itertools.product([0, 1], repeat=5):
        y = np.array(labels)
        weight = np.exp(energy @ y + stay * (y[1:] == y[:-1]).sum())
        total, good = total + weight, good + weight * y
    assert np.allclose(marginals(energy[None, :], stay)[0], good / total)


def test_held_out_documents_are_told_apart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, base).collect() if r.held_out and r.doc_id in labels]
    assert len(rows) > 50
    assert np.mean([r.predicted == labels[r.doc_id] for r in rows]) > 0.95


def test_odd_texts_and_no_labels(spark):
    field = fit_field(["good words here", "bad! bad! bad!"] * 5, [1, 0] * 5, steps=30)
    scores = [r.score for r in score_documents(with_extra_columns(frame(spark, list(enumerate(ODD)))), field).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert 0 <= fit_field([], []).score("text") <= 1


def test_long_texts_that_are_bad_only_after_many_lines(spark):
    good, junk = "Some plain words stand here.", "$$$ ### 1234 %%% @@@"  # made up
    rows = [(i, "\n".join([good] * 70 + [junk if i % 2 else good] * 140)) for i in range(40)]
    labels = frame(spark, [(i, 1 - i % 2) for i, _ in rows], "doc_id bigint, quality int")
    field = fit_field(*labelled_sample(frame(spark, rows), labels))
    assert field.score(rows[0][1]) > 0.9 and field.score(rows[1][1]) < 0.1
