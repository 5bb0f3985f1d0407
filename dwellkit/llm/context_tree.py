"""Score texts with context-tree weighting over bytes, and with a word model to compare.

A byte is coded as eight binary decisions. Each decision has a Krichevsky-Trofimov estimate
in every context, from no byte before it up to DEPTH bytes. The tree weighs all
depths for each decision: a context's own estimate and those of its longer contexts
share the weight according to how well each codes the training texts. Where a text leaves the contexts
that occur in training, the last of them takes the remaining weight, so probabilities sum to one.

Nothing is capped, and no task holds the model. Its counts are a table with one row for each run of
DEPTH + 1 bytes in the texts. Contexts that end in the same TOP + 1 bytes form a part of the tree of bounded
size, and parts are weighed apart; only what lies above them, at most 256 ** TOP contexts, is
weighed on the driver and sent to the tasks. Texts come in blocks. The distinct runs and words
of each block go to the slots that hold their values, and the values come back to the block's texts.

NULL is treated as the empty text. Every text ends with an end mark, which is scored too. Rows with
NULL or repeated ids are scored like others; rows whose ``training`` is NULL are not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.llm.common import staged
from dwellkit.llm.hashing import word_hashes

DEPTH = 5
#: Depth of the contexts that are weighed on the driver.
TOP = 2
#: Bytes of text whose distinct runs and words are looked up together, and that are worked on at once.
BLOCK_BYTES = 16_000_000
STEP_BYTES = 1_000_000
#: The most bytes of blocks that a worker is sent at once, beyond one row.
BATCH_BYTES = 4_000_000
#: Runs whose part of the tree is weighed at once, beyond whole parts.
PART_RUNS = 500_000
#: Keys whose values a task holds to answer blocks.
SLOT_KEYS = 100_000

#: Marks the keys of words; those of byte runs are smaller.
_WORD = np.uint64(1 << 63)

#: A block is one row with its keys (piece KEYS), then rows with some of its texts each.
BLOCKS = "block bigint, piece int, ids array<bigint>, texts array<string>, keys array<bigint>, trained array<bigint>"
KEYS, VALUES = -2, -1
SCORES = "doc_id bigint, n_bytes bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(run of DEPTH + 1 bytes that ends at each byte and each end mark, first run of each text)."""
    data = np.frombuffer(b"".join(bytes(DEPTH) + t + b"\0" for t in texts), np.uint8).astype(np.uint64)
    runs = np.zeros(max(len(data) - DEPTH, 0), np.uint64)
    for i in range(DEPTH + 1):
        runs = (runs << np.uint64(8)) | data[i:len(data) - DEPTH + i]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    firsts = np.cumsum(sizes) - sizes
    return runs[np.arange(int(sizes.sum())) + np.repeat(starts - firsts, sizes)], firsts


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(key of each word, first word of each text and the number of all words)."""
    words, firsts = word_hashes(texts)
    return words | _WORD, firsts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def steps(texts: list[bytes]) -> Iterator[slice]:
    """Slices of ``texts`` of about STEP_BYTES each."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + DEPTH + 1
        if size >= STEP_BYTES:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if size:
        yield slice(begin, len(texts))


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks, with the steps between the distinct keys of each block and how often training texts hold them."""
    kinds = [pa.int64(), pa.int32(), *(pa.list_(k) for k in (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
    names = ["block", "piece", "ids", "texts", "keys", "trained"]
    row = lambda *values: pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(values, kinds)], names)

    def block(number: int, rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        found = []
        for trained in (True, False):
            texts = [t for _, t, train in rows if train == trained]
            for part in steps(texts):
                for keys in (byte_runs(texts[part])[0], word_keys(texts[part])[0]):
                    each, counts = np.unique(keys, return_counts=True)
                    found.append((each, counts * trained))
        keys, counts = summed(*(np.concatenate(x) for x in zip(*found)))
        yield row(number, KEYS, None, None, widths(keys), counts)
        texts = [t for _, t, _ in rows]
        for i, part in enumerate(steps(texts)):
            yield row(number, i, [r[0] for r in rows[part]], [t.decode() for t in texts[part]], None, None)

    rows, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text, train in zip(*(batch.column(i) for i in range(3))):
            rows.append((doc_id.as_py(), (text.as_py() or "").encode(), train.as_py()))
            size += len(rows[-1][1])
            if size >= BLOCK_BYTES:
                yield from block(number, rows)
                rows, size, number = [], 0, number + 1
    if rows:
        yield from block(number, rows)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x > 0, by Stirling's series beyond 8."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def low_bits(x: np.ndarray, bits: int) -> np.ndarray:
    return x & np.uint64((1 << bits) - 1)


#: For each node: the estimates mixed so far, the weight left for longer contexts, and the chance of a 1 if the path ends.
Entry = tuple[np.ndarray, np.ndarray, np.ndarray]


class Level:
    """The nodes of one depth for one bit: contexts with the bits of the next byte before it.

    ``n`` and ``ones`` count the decisions there and those for a 1; ``deeper`` is the log
    probability that the longer contexts give them, None at full depth.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None):
        self.keys, self.n, self.ones, self.estimate = keys, n, ones, (ones + 0.5) / (n + 1)
        own = log_gamma(ones + 0.5) + log_gamma(n - ones + 0.5) - log_gamma(n + 1.0) - np.log(np.pi)
        self.weighted = own if deeper is None else np.logaddexp(own, deeper) - np.log(2)
        self.own = np.ones(len(n)) if deeper is None else np.exp(own - np.log(2) - self.weighted)

    def shorter(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes one byte of context above, whose keys have ``bits`` bits, and the place of each node's own."""
        return np.unique(low_bits(self.keys, bits), return_inverse=True)

    def above(self, bits: int) -> "Level":
        """The level above, summed up from this one."""
        keys, place = self.shorter(bits)
        return Level(keys, *(np.bincount(place, x, len(keys)) for x in (self.n, self.ones, self.weighted)))

    def passed(self, entry: Entry) -> Entry:
        """What decisions have gathered after this level, given what they had before; unseen contexts add nothing."""
        mixed, rest, final = entry
        final = np.where(self.n > 0, mixed + rest * self.estimate, final)
        return mixed + rest * self.own * self.estimate, rest * (1 - self.own), final


def descend(levels: list[Level], entry: Entry, bits: int) -> Entry:
    """Pass ``entry``, which belongs to the nodes of the first level, through all levels; keys of the first have ``bits`` bits."""
    entry = levels[0].passed(entry)
    for i, level in enumerate(levels[1:]):
        up = np.searchsorted(levels[i].keys, low_bits(level.keys, bits + 8 * i))
        entry = level.passed(tuple(x[up] for x in entry))
    return entry


def part_levels(runs: np.ndarray, counts: np.ndarray, bit: int) -> tuple[list[Level], np.ndarray]:
    """Levels TOP + 1 to DEPTH of whole parts of the tree, and each run's place in the last."""
    keys, place = np.unique(runs >> np.uint64(8 - bit), return_inverse=True)
    ones = counts * ((runs >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64)
    levels = [Level(keys, np.bincount(place, counts, len(keys)), np.bincount(place, ones, len(keys)), None)]
    for depth in range(DEPTH - 1, TOP, -1):
        levels.append(levels[-1].above(8 * depth + bit))
    return levels[::-1], place


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(runs, counts) of whole parts of the tree, from rows (part, run, n) ordered by part."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.array([batch.column(i).to_numpy() for i in range(3)]))
        if sum(x.shape[1] for x in held) >= PART_RUNS:
            rows = np.concatenate(held, axis=1)
            end = np.searchsorted(rows[0], rows[0, -1])
            if end:
                yield rows[1, :end].astype(np.uint64), rows[2, :end]
            held = [rows[:, end:]]
    if held:
        rows = np.concatenate(held, axis=1)
        yield rows[1].astype(np.uint64), rows[2]


def part_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the parts of the tree add to the contexts of TOP bytes above them."""
    for runs, counts in parts(batches):
        for bit in range(8):
            first = part_levels(runs, counts, bit)[0][0]
            keys, place = first.shorter(8 * TOP + bit)
            n, ones, deeper = (np.bincount(place, x, len(keys)) for x in (first.n, first.ones, first.weighted))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), bit)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(ones.astype(np.int64)), pa.array(deeper)],
                ["bit", "node", "n", "ones", "deeper"],
            )


def run_values(counts: DataFrame) -> DataFrame:
    """(key, value): the log10 probability of the last byte of each run of ``counts`` after the others."""
    part = F.expr(f"(key >> 8) & {(1 << 8 * (TOP + 1)) - 1} AS part")
    runs = counts.where("key >= 0").select(part, "key", "n").repartition("part").sortWithinPartitions("part")
    tops = runs.mapInArrow(part_tops, "bit bigint, node bigint, n bigint, ones bigint, deeper double").groupBy("bit", "node").agg(
        *[F.sum(c).alias(c) for c in ("n", "ones", "deeper")]
    ).toArrow().sort_by([("bit", "ascending"), ("node", "ascending")])
    bits, nodes, *sums = (tops[c].to_numpy() for c in tops.column_names)
    entries = []
    for bit in range(8):
        own = bits == bit
        levels = [Level(nodes[own].astype(np.uint64), *(x[own] for x in sums))]
        for depth in range(TOP - 1, -1, -1):
            levels.append(levels[-1].above(8 * depth + bit))
        start = len(levels[-1].keys)
        entries.append((levels[0].keys, descend(levels[::-1], (np.zeros(start), np.ones(start), np.full(start, 0.5)), bit)))
    shared = counts.sparkSession.sparkContext.broadcast(entries)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, counts in parts(batches):
            total = np.zeros(len(runs))
            for bit, (keys, entry) in enumerate(shared.value):
                levels, place = part_levels(runs, counts, bit)
                up = np.searchsorted(keys, low_bits(levels[0].keys, 8 * TOP + bit))
                one = descend(levels, tuple(x[up] for x in entry), 8 * (TOP + 1) + bit)[2][place]
                total += np.log10(np.where((runs >> np.uint64(7 - bit)) & np.uint64(1), one, 1 - one))
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(total)], ["key", "value"])

    return runs.mapInArrow(values, "key bigint, value double")


ANSWERS = "slot bigint, block bigint, steps array<bigint>, values array<float>"


def widths(keys: np.ndarray) -> np.ndarray:
    """Sorted keys as steps from one to the next, which take less room; their running sum gives them back."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.int64)


def key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, trained) for every distinct key of every block."""
    for batch in batches:
        for keys, trained in zip(*(batch.column(i) for i in range(2))):
            yield pa.RecordBatch.from_arrays([pa.array(np.cumsum(keys.values.to_numpy())), trained.values], ["key", "trained"])


def in_slots(block: int, keys: np.ndarray, values: np.ndarray | None, limits: np.ndarray) -> pa.RecordBatch:
    """One row for each slot that holds some of the sorted ``keys``; slots are the ranges between ``limits``."""
    bounds = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
    used = np.flatnonzero(np.diff(bounds))
    offsets = np.append(bounds[used], len(keys)).astype(np.int32)
    steps = widths(keys)
    steps[offsets[:-1]] = keys[offsets[:-1]].view(np.int64)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(steps)), pa.nulls(len(used), pa.list_(pa.float32()))]
    if values is not None:
        lists[1] = pa.ListArray.from_arrays(offsets, pa.array(values))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), block)), *lists], ["slot", "block", "steps", "values"])


def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The values that blocks ask for, from rows ordered by slot with those that hold values first."""
    slot, held, keys, values = None, [], None, None
    for batch in batches:
        for row in range(batch.num_rows):
            here, block = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            own = np.cumsum(batch.column(2)[row].values.to_numpy()).view(np.uint64)
            if here != slot:
                slot, held, keys = here, [], None
            if block < 0:
                held.append((own, batch.column(3)[row].values.to_numpy()))
                continue
            if keys is None:
                keys, values = (np.concatenate(x) for x in zip(*held))
                order = np.argsort(keys)
                keys, values = keys[order], values[order]
            found = pa.array([values[np.searchsorted(keys, own)]], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([slot]), found], ["block", "slot", "values"])


def looked_up(blocks: DataFrame, values: DataFrame) -> DataFrame:
    """(block, slot, values): the values of each block's keys, which follow each other slot by slot.

    Keys travel in arrays, one for each block and slot. A slot is a range of about SLOT_KEYS keys, so
    there are as many as the table needs. Values have single precision.
    """
    shares = np.linspace(0, 1, values.count() // SLOT_KEYS + 8)[1:-1]
    cuts = values.approxQuantile("key", shares.tolist(), 0.01 / len(shares))
    limits = np.unique(np.array(cuts).astype(np.int64).view(np.uint64))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys in zip(*(batch.column(i) for i in range(2))):
                yield in_slots(block.as_py(), np.cumsum(keys.values.to_numpy()).view(np.uint64), None, limits)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()))
            size += batch.num_rows
            if size >= PART_RUNS:
                yield sorted_slots(held)
                held, size = [], 0
        if size:
            yield sorted_slots(held)

    def sorted_slots(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, own = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(keys)
        return in_slots(-1, keys[order], own[order].astype(np.float32), limits)

    rows = blocks.select("block", "keys").mapInArrow(ask, ANSWERS).unionAll(values.mapInArrow(hold, ANSWERS))
    return rows.repartition("slot").sortWithinPartitions("slot", "block").mapInArrow(answers, "block bigint, slot bigint, values array<float>")


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``score`` is the log10 probability of the text and its end under the tree, ``base_score`` that
    of its words under their counts plus 0.5. Both models learn from the rows where ``training`` holds.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("train"))
    blocks = staged(rows.mapInArrow(text_blocks, BLOCKS), "text-blocks", "zstd", large_rows=True)
    keys = blocks.where(F.col("piece") == KEYS)
    each = keys.select("keys", "trained").mapInArrow(key_counts, "key bigint, trained bigint")
    counts = staged(each.groupBy("key").agg(F.sum("trained").alias("n")), "key-counts")
    ends = rows.where("train").count()
    n, v = counts.where("key < 0").select(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    n, v = n + ends, v + (ends > 0)
    words = counts.where("key < 0").select("key", F.col("n").cast("double").alias("value"))
    values = staged(run_values(counts).unionAll(words), "key-values")
    found = staged(looked_up(keys, values), "block-values", batch_bytes=BATCH_BYTES).withColumn("piece", F.lit(VALUES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = lambda c: np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
        keys, held = None, []
        for batch in batches:
            for piece, ids, texts, widths, values in zip(*(batch.column(i) for i in range(5))):
                if piece.as_py() == KEYS:
                    keys, held = np.cumsum(widths.values.to_numpy()).view(np.uint64), []
                elif piece.as_py() == VALUES:
                    held.append(values.values.to_numpy())
                else:
                    held = [np.concatenate(held)]
                    known = lambda x: held[0][np.searchsorted(keys, x)].astype(float)
                    texts = [t.encode() for t in texts.values.to_pylist()]
                    runs, first_runs = byte_runs(texts)
                    words, first_words = word_keys(texts)
                    counts = known(words)
                    add = lambda x: np.diff(np.append(0, np.cumsum(x))[first_words])
                    yield pa.RecordBatch.from_arrays(
                        [ids.values, pa.array([len(t) for t in texts], pa.int64()), pa.array(np.diff(first_words) + 1, pa.int64()),
                         pa.array(add(counts > 0) + int(ends > 0), pa.int64()), pa.array(add(base(counts)) + base(ends), pa.float64()),
                         pa.array(np.add.reduceat(known(runs), first_runs))],
                        ["doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "score"],
                    )

    # A block's keys come first, then their values in the order of slots, then its texts. There are as many
    # partitions as blocks, so a task sorts a few blocks however many there are.
    partitions = max(keys.count(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lines = blocks.drop("trained").unionByName(found, allowMissingColumns=True)
    scores = (
        lines.repartition(partitions, "block").sortWithinPartitions("block", "piece", "slot").select("piece", "ids", "texts", "keys", "values")
        .mapInArrow(score, SCORES).withColumn("train_tokens", F.lit(n).cast("long"))
    )
    return staged(scores, "text-scores", batch_bytes=BATCH_BYTES)
