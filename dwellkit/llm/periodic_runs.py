"""Find stretches of words that repeat with a period, with a dictionary of basic factors.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) that
is at least ``max(MIN_WORDS, MIN_PERIODS * q)`` words long and that no neighbouring word extends.

The dictionary names every factor of 1, 2, 4, ... words: a longer factor is the pair of the names
of its halves. Inside a run of period q, a factor of L words with L / 2 < q <= L starts again
exactly q words later, so the places whose next equal factor lies that far away follow each other
without a gap. Each such series is one run with its full extent, and each run appears at one length only.
Factors that occur once in a text are dropped, because no longer factor around them recurs.

Texts are taken whole. NULL and empty texts have no words and no runs. Each row has its own result, so repeated rows and
NULL or repeated ids need no care, and other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_PERIODS = 4
#: Bytes of text whose words are ranked together.
BLOCK_BYTES = 8_000_000

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the runs in many texts at once, by start and period.

    ``words`` holds a number for each word; no number is shared by two texts. ``longest`` is
    the number of words of the longest text.
    """
    found = [np.zeros((3, 0), np.int64)]
    at, names, factor = np.arange(len(words)), words, 1
    while len(at) and factor < 2 * (longest // MIN_PERIODS):
        order = np.argsort(names, kind="stable")
        sorted_names, places = names[order], at[order]
        again = sorted_names[1:] == sorted_names[:-1]
        gap = np.diff(places)
        near = again & (gap <= factor) & (2 * gap > factor)
        starts, periods = places[:-1][near], gap[near]
        by_start = np.argsort(starts)
        starts, periods = starts[by_start], periods[by_start]
        if len(starts):
            first = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(periods) != 0)))
            last = np.append(first[1:], len(starts)) - 1
            period = periods[first]
            length = starts[last] - starts[first] + period + factor
            long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([starts[first], length, period])[:, long])
        # Name the factors that recur, then pair each with the one that follows it.
        recurs = np.append(again, False) | np.append(False, again)
        name = np.full(len(words) + factor, -1)
        name[places[recurs]] = np.cumsum(np.append(True, ~again))[recurs]
        at = np.sort(places[recurs])
        at = at[name[at + factor] >= 0]
        names = name[at] * (len(words) + 1) + name[at + factor]
        factor *= 2
    runs = np.concatenate(found, axis=1)
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _block(ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
    """The result of some texts."""
    split = [t.split() for t in texts]
    numbers = []
    for words in split:
        seen: dict[bytes, int] = {}
        base = numbers[-1].max(initial=-1) + 1 if numbers else 0
        own = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64) + base
        numbers.append(own if len(own) else np.array([base], np.int64))
    sizes = np.array([len(x) for x in numbers])
    firsts = np.cumsum(sizes) - sizes
    start, length, period = find_runs(np.concatenate(numbers), int(sizes.max()))
    text = np.searchsorted(firsts, start, "right") - 1
    # A word goes if any run covers it after that run's first period.
    total = int(sizes.sum())
    cover = np.bincount(start + period, minlength=total + 1) - np.bincount(start + length, minlength=total + 1)
    kept = np.cumsum(cover)[:total] == 0
    collapsed = [
        b" ".join(words if kept[a:a + len(words)].all() else [w for w, k in zip(words, kept[a:].tolist()) if k])
        for words, a in zip(split, firsts)
    ]
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - firsts[text], length, period)], fields=list(_RUN))
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(w) for w in split], pa.int64()), pa.ListArray.from_arrays(offsets, runs),
         pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append((text.as_py() or "").encode())
            held += len(texts[-1])
            if held >= BLOCK_BYTES:
                yield _block(ids, texts)
                ids, texts, held = [], [], 0
    if ids:
        yield _block(ids, texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every row of ``docs``.

    ``runs`` is ordered by start and period. ``collapsed`` is the text with one period left of
    each run, its words joined by single spaces.
    """
    return docs.select("doc_id", "text").mapInArrow(_runs, RUNS)
