import random

import numpy as np

from dwellkit.llm.hashing import shingles, word_hashes
from dwellkit.llm.near_duplicates import components, near_duplicate_groups, shared_runs
from tests.llm.texts import ODD, frame, lower, sentence, with_extra_columns


def runs(text):
    w = [x for x in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in lower(text or "")).split(" ") if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def brute(docs):
    sets = {d: runs(t) for d, t in docs}
    ids = sorted(sets)
    links = [
        (a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    root = smallest_reachable(ids, links)
    return {d: (len(sets[d]), root[d]) for d in ids}


def with_copies(seed, groups, copies):
    """Made-up texts, each with changed copies of it that differ in a few words."""
    rng, texts = random.Random(seed), list(ODD) + ["one two three", "One two\nthree"]
    for _ in range(groups):
        base = sentence(rng, rng.randint(20, 200)).split(" ")
        for _ in range(rng.randint(1, copies)):
            own = list(base)
            for _ in range(rng.randint(0, 1 + len(own) // 60)):
                own[rng.randrange(len(own))] = rng.choice(["new", "other", ""])
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return [(5 * i + 2, t) for i, t in enumerate(texts)]


def test_same_as_brute_force(spark):
    docs = with_copies(4, 40, 8) + [(100_000 + i, t) for i, (_, t) in enumerate(with_copies(9, 1, 60))]
    got = near_duplicate_groups(with_extra_columns(frame(spark, docs))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(docs)


def changed(rng, base, n):
    """A made-up copy of a text with ``n`` new words at equal distances."""
    own, step = list(base), len(base) // n
    for i in range(n):
        own[i * step + rng.randrange(step - 5)] = f"new{rng.getrandbits(60)}"
    return own


def test_copies_that_resemble_only_their_original(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(404)]
    docs = [(i, " ".join(changed(rng, base, 8) if i != 1234 else base)) for i in range(4000)]
    assert {r.component_id for r in near_duplicate_groups(frame(spark, docs)).collect()} == {0}


def test_pairs_hidden_among_texts_with_the_same_boilerplate(spark):
    rng = random.Random(6)
    shared = [f"w{i}" for i in range(330)]
    docs = []
    for i in range(500):
        own = shared + [f"own{i}x{j}" for j in range(70)]
        docs += [(2 * i, " ".join(own)), (2 * i + 1, " ".join(changed(rng, own, 10)))]
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(frame(spark, docs)).collect()}
    assert got == {d: d // 2 * 2 for d, _ in docs}


def test_shared_runs_same_as_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, top, 60).astype(np.uint64)) for top in [80] * 40 + [2000] * 60]
    want = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    off = ~np.eye(len(sets), dtype=bool)
    assert np.array_equal(shared_runs(sets)[off], np.array(want)[off])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(frame(spark, links, "a bigint, b bigint")).collect()}
    want = smallest_reachable({x for link in links for x in link}, links)
    assert got == {a: b for a, b in want.items() if a != b}


def test_empty_table(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_hashes_do_not_depend_on_the_batch():
    texts = [(t or "").encode() for t in ODD] + [b"a b c d e f", b" A  b\tc d e F "]
    whole, firsts = shingles(*word_hashes(texts))
    for i, t in enumerate(texts):
        assert np.array_equal(whole[firsts[i]:firsts[i + 1]], shingles(*word_hashes([t]))[0])
    assert np.array_equal(whole[firsts[-3]:firsts[-2]], whole[firsts[-2]:])
