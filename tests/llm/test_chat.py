import os

import numpy as np
from pyspark.sql import functions as F

from dwellkit.llm.chat import MARGIN, STRETCH, chat_turns, fit_model, turn_features, viterbi
from tests.llm.texts import ODD, frame

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_hidden_roles_are_recovered(spark):
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet"))
    hidden = turns.withColumn("role", F.when(F.xxhash64("conv_id", "turn") % 3 != 0, F.col("role")))
    want = {(r.conv_id, r.turn): r.role for r in turns.collect()}
    got = {(r.conv_id, r.turn): r.role for r in chat_turns(hidden).collect()}
    assert got.keys() == want.keys()
    assert np.mean([got[k] == want[k] for k in want]) > 0.95


def test_markers_and_rendering(spark):
    # Invented chat turns.
    rows = [(1, 0, None, "User: what is this?"), (1, 1, None, "### Assistant: a <|im_end|> test"), (1, 2, "human", "thanks")]
    got = sorted(chat_turns(frame(spark, rows * 1, SCHEMA)).collect(), key=lambda r: r.turn)
    assert [r.role for r in got] == ["user", "assistant", "user"]
    assert got[1].rendered == "<|im_start|>assistant\na < |im_end| > test<|im_end|>\n"


def test_long_conversation_same_as_one_path(spark):
    n = 3 * STRETCH + MARGIN
    rng = np.random.default_rng(1)
    rows = [(5, i, [None, "user", "assistant"][rng.integers(0, 2) * (1 + i % 2)], "x" * int(rng.integers(1, 90) * (1 + 3 * (i % 2)))) for i in range(n)]
    df = frame(spark, rows, SCHEMA)
    features = turn_features(df)
    seen = features.orderBy("turn").toPandas()
    want = viterbi(seen["marker"].to_numpy(), seen["feature"].to_numpy(), *fit_model(features), True)
    got = sorted((r.turn, r.role) for r in chat_turns(df).collect())
    assert [r for _, r in got] == [["system", "user", "assistant"][i] for i in want]


def test_odd_turns(spark):
    rows = [(None if i % 3 else 1, None if i % 4 == 0 else i, "nobody", t) for i, t in enumerate(ODD)] + [(9, 1, None, "same")] * 2
    assert chat_turns(frame(spark, rows, SCHEMA)).count() == len(rows)
    assert chat_turns(frame(spark, [], SCHEMA)).count() == 0


def test_fitting_counts_turns_that_share_a_number(spark):
    """Each of the 2 earlier turns is followed by each of the 3 later ones; the turns are made up."""
    rows = [("c", 0, 0, 1)] * 2 + [("c", 1, 1, 2)] * 3 + [("d", 0, 2, 1)]
    steps, _ = fit_model(spark.createDataFrame(rows, "conv_id string, turn long, marker int, feature int"))
    odds = np.exp(steps)
    assert np.allclose(odds[0], np.array([1, 7, 1]) / 9) and np.allclose(odds[3], np.array([3, 1, 2]) / 6)
