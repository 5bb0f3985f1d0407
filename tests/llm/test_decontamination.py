from dwellkit.llm.decontamination import contamination, postings, proximity_matches
from tests.llm.texts import corpus, frame, sentence, with_extra_columns, words
import random

RNG = random.Random(5)
ITEMS = [(i, sentence(RNG, n)) for i, n in enumerate([30, 12, 10, 10, 4, 1])]
ITEMS += [(90, ITEMS[0][1]), (91, None), (92, ""), (93, "the the the the the the the the the the the the")]


def brute(docs, items, size=10):
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for k in range(max(1, len(v) - size + 1) if v else 0):
                p = v[k:k + size]
                for s in range(len(w) - len(p) + 1):
                    if w[s:s + len(p)] == p:
                        hit.update(range(s, s + len(p)))
                        found.add(item_id)
        out[doc_id] = (len(w), len(hit), tuple(sorted(found)))
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in df.collect()}


def test_same_as_brute_force(spark):
    docs = corpus(1, 60, [t for _, t in ITEMS[:4]])
    got = result(contamination(with_extra_columns(frame(spark, docs)), frame(spark, ITEMS, "item_id bigint, text string")))
    assert got == brute(docs, ITEMS)
    assert sum(n > 0 for _, n, _ in got.values()) > 10


def test_empty_tables(spark):
    docs, items = frame(spark, [(1, "a b c")]), frame(spark, [], "item_id bigint, text string")
    assert result(contamination(docs, items)) == {1: (3, 0, ())}
    assert contamination(docs.limit(0), frame(spark, ITEMS, "item_id bigint, text string")).count() == 0


def test_proximity(spark):
    docs = frame(spark, [(1, "x b . . a y c"), (2, "a " + "z " * 20 + "b c"), (3, "c c c b z z z a")])
    groups = frame(spark, [(7, "a"), (7, "b"), (7, "c"), (8, "a")], "group_id int, term string")
    index = postings(docs, groups.select("term").distinct())
    found = {(r.doc_id, r.group_id) for r in proximity_matches(index, groups, 6).collect()}
    assert found == {(1, 7), (3, 7), (1, 8), (2, 8), (3, 8)}
    assert not [r for r in proximity_matches(index, groups, 4).collect() if r.group_id == 7 and r.doc_id == 3]


def test_many_terms_give_the_same_index_without_shuffling_texts(spark):
    docs = frame(spark, corpus(2, 20, [ITEMS[0][1]]))
    terms = frame(spark, [(w,) for w in sorted(set(words(ITEMS[0][1])))], "term string")
    few, many = postings(docs, terms), postings(docs, terms, max_broadcast=0)
    rows = lambda df: sorted(map(repr, df.select("term", "doc_id", "pos", "n_words", "first", "around").collect()))
    assert rows(few) == rows(many) and few.count() > 20
    plan = many._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    shuffled = plan.children().apply(0).output().mkString(" ").split()
    assert sorted(name.split("#")[0] for name in shuffled) == ["around", "doc_id", "first", "n_words", "pos", "term"]
