"""Recover who speaks in transcripts and render their turns in one chat format.

A hidden Markov model has a state for each role. It sees a speaker marker, either the
role that the transcript gives or a prefix such as "User:", and features of the text: its
length, its number of lines and whether it asks something. All counts come from the turns
with a marker, over the whole table. The Viterbi path then gives each turn its role, also
where markers are missing or contradict everything around them.

A transcript of any length is decoded in stretches of STRETCH turns. Each sees MARGIN
more turns on either side, since what lies further away no longer changes a path.

NULL texts are empty turns. Turns are ordered by number, then text; a NULL number comes
first. Rows without a conversation id form one conversation. Repeated rows stay repeated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: Other names of the roles in markers.
ALIASES = {"human": "user", "customer": "user", "prompter": "user", "question": "user",
           "ai": "assistant", "bot": "assistant", "gpt": "assistant", "model": "assistant", "answer": "assistant",
           "instructions": "system"}
MARKER = r"(?i)^[\s#*<\[|]*(" + "|".join([*ROLES, *ALIASES]) + r")[\s*>\]|]*:\s*"
TRUST = 0.98  # how often a marker names the right role

STRETCH, MARGIN = 512, 64


def role_named(name: Column) -> Column:
    """The index of a role or alias, in any case; NULL for other names."""
    pairs = [*((r, r) for r in ROLES), *ALIASES.items()]
    known = F.create_map(*[F.lit(x) for name_, role in pairs for x in (name_, ROLES.index(role))])
    return known[F.lower(F.trim(name))]


def turn_features(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, body, marker, feature): the text without its marker, and what the model sees of it."""
    text = F.coalesce("text", F.lit(""))
    prefix = F.regexp_extract(text, MARKER, 1)
    body = F.regexp_replace(text, MARKER, "")
    size = F.least(F.floor(F.log2(F.length(body) + 1)), F.lit(15))
    lines = F.least(F.size(F.split(body, "\n")), F.lit(4)) - 1
    asks = F.rtrim(body).endswith("?").cast("int")
    return turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), body.alias("body"),
        F.coalesce(role_named(F.col("role")), role_named(prefix), F.lit(-1)).alias("marker"),
        (size * 8 + lines * 2 + asks).cast("int").alias("feature"),
    )


def fit_model(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(log transitions, log emissions); row 3 of the transitions holds the start of a conversation."""
    known = features.where("marker >= 0").select("conv_id", "turn", "marker", "feature")
    # Turns that share a number are counted by marker first, so a turn meets at most three rows.
    turns = known.groupBy("conv_id", "turn", "marker").agg(F.count("*").alias("n"))
    after = turns.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("marker").alias("before"), F.col("n").alias("ways"))
    pairs = F.sum(F.col("n") * F.coalesce("ways", F.lit(1))).alias("pairs")
    steps, seen = np.ones((4, 3)), np.full((3, 128), 0.1)
    for r in turns.join(after, ["conv_id", "turn"], "left").groupBy("before", "marker").agg(pairs).collect():
        steps[3 if r["before"] is None else r["before"], r["marker"]] += r["pairs"]
    for r in known.groupBy("marker", "feature").count().collect():
        seen[r["marker"], r["feature"]] += r["count"]
    return np.log(steps / steps.sum(axis=1, keepdims=True)), np.log(seen / seen.sum(axis=1, keepdims=True))


def viterbi(markers: np.ndarray, features: np.ndarray, steps: np.ndarray, seen: np.ndarray, starts: bool) -> np.ndarray:
    """The likeliest roles of consecutive turns."""
    wrong = np.log((1 - TRUST) / 2)
    score = seen[:, features].T + np.where(markers[:, None] < 0, 0, np.where(markers[:, None] == range(3), np.log(TRUST), wrong))
    back = np.zeros((len(score), 3), int)
    total = score[0] + (steps[3] if starts else 0)
    for i in range(1, len(score)):
        ways = total[:, None] + steps[:3]
        back[i] = ways.argmax(axis=0)
        total = ways.max(axis=0) + score[i]
    path = [int(total.argmax())]
    for i in range(len(score) - 1, 0, -1):
        path.append(back[i, path[-1]])
    return np.array(path[::-1])


def chat_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, rendered): each turn with its recovered role, and its canonical form."""
    features = turn_features(turns)
    steps, seen = fit_model(features)
    stretch = F.floor(F.coalesce("turn", F.lit(0)) / STRETCH)
    near = lambda by: F.floor((F.coalesce("turn", F.lit(0)) + by) / STRETCH)

    @F.pandas_udf("array<int>")
    def roles(own: pd.Series, rows: pd.Series) -> pd.Series:
        out = []
        for stretch, each in zip(own, rows):
            path = viterbi(
                np.array([r["marker"] for r in each]), np.array([r["feature"] for r in each]), steps, seen, stretch == 0
            )
            out.append([int(p) for p, r in zip(path, each) if r["home"] == stretch])
        return pd.Series(out)

    # Bodies stay out of the decoded rows and are zipped back to them in the same order.
    order = [F.col("turn"), F.xxhash64("body").alias("mark")]
    dealt = features.withColumn("home", stretch).withColumn(
        "stretch", F.explode(F.array_distinct(F.array(F.col("home"), near(-MARGIN), near(MARGIN))))
    )
    row = F.struct(*order, "marker", "feature", "home", F.when(F.col("home") == F.col("stretch"), F.col("body")).alias("body"))
    grouped = dealt.groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    slim = F.transform("rows", lambda r: F.struct(r["marker"].alias("marker"), r["feature"].alias("feature"), r["home"].alias("home")))
    own = F.filter("rows", lambda r: r["home"] == F.col("stretch"))
    name = F.element_at(F.array(*map(F.lit, ROLES)), F.col("r.path") + 1)
    return (
        grouped.withColumn("path", roles("stretch", slim))
        .select("conv_id", F.explode(F.arrays_zip(own.alias("own"), "path")).alias("r"))
        .select("conv_id", F.col("r.own.turn").alias("turn"), name.alias("role"), F.trim("r.own.body").alias("text"))
        .withColumn("rendered", F.concat(
            F.lit("<|im_start|>"), "role", F.lit("\n"), F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "< |$1| >"),
            F.lit("<|im_end|>\n"),
        ))
    )
