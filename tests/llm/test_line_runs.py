import time
from collections import defaultdict

from dwellkit.llm.jobs import repeated_line_removal
from dwellkit.llm.line_runs import LineRuns, drop_repeated_lines, line_hashes
from tests.llm.texts import corpus, frame, lower, sha, with_extra_columns


def brute(docs):
    lines = {d: (t or "").split("\n") for d, t in docs}
    holders = defaultdict(set)
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    for d, each in lines.items():
        for x in each:
            holders[key(x)].add(d)
    cut = lambda d, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and d != max(holders[key(x)])
    return {d: (len(each), sum(cut(d, x) for x in each), "\n".join(x for x in each if not cut(d, x))) for d, each in lines.items()}


def test_same_as_brute_force(spark):
    shared = ["\nThis line stands in many texts. \n", "\n THIS LINE stands in many texts.\n", "\nshort one\n", "\nAnother long line, É or é.\n"]
    docs = corpus(3, 80, shared)
    got = drop_repeated_lines(with_extra_columns(frame(spark, docs)))
    want = brute(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 20


def test_levels_merge_and_keep_counts(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), fan_out=2)
    for i in range(7):
        runs.add(line_hashes(frame(spark, [(i, "a line that every batch holds\nline of batch number %d only" % i)])))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert [r.last_doc for r in runs.repeated(7).collect()] == [6]
    assert runs.repeated(8).count() == 0


def test_empty_table_and_missing_ids(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0
    rows = [(None, "the same long line here again")] * 3 + [(1, "the same long line here again")]
    assert {r.n_dropped for r in drop_repeated_lines(frame(spark, rows)).collect()} == {0}


def test_a_text_of_many_lines(spark):
    """100,000 lines, every other one repeated, take seconds; the texts are made up."""
    lines = [f"line number {i} of a very long text" for i in range(100_000)]
    rows = [(0, "\n".join(lines[1::2])), (1, "\n".join(lines)), (2, "\n".join(lines))]
    start = time.monotonic()
    got = {r.doc_id: tuple(r) for r in drop_repeated_lines(frame(spark, rows)).collect()}
    assert time.monotonic() - start < 60
    assert got == {0: (0, "", 50_000, 50_000), 1: (1, "\n".join(lines[::2]), 100_000, 50_000), 2: (*rows[2], 100_000, 0)}


def test_batches_are_matched_with_earlier_runs(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), fan_out=9)
    for i in (5, 7, 2):
        runs.add(line_hashes(frame(spark, [(i, "a line that every batch holds")])))
    counts = [spark.read.parquet(p).first() for p in runs.levels[0]]
    assert [(r.docs, r.last_doc) for r in counts] == [(1, 5), (2, 7), (3, 7)]


def test_job_digests(spark, tmp_path):
    docs = corpus(8, 60, ["\nThis line stands in many texts. \n", "\nAnother long line, É or é.\n"])
    frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_line_removal(spark, str(tmp_path)).collect()}
    assert got == {d: (n, cut, sha(text)) for d, (n, cut, text) in brute(docs).items()}
