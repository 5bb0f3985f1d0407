"""Encode texts into the ids of a byte-pair piece vocabulary, and decode them.

Merging pairs step by step is replaced by a table over prefixes. For each prefix of
a text there is just one last piece that the merges can leave there. A piece that
ends at the prefix (the automaton lists them) is that one if it is compatible with the
last piece of the rest: merging the two pieces' own characters gives back just
these two. When the table is full, the ids are read off backwards. The work grows in
proportion to the text, also for words of any length.

No piece reaches from a word into the white space after it, so a text is encoded
word by word, and repeated words are looked up. Characters outside the vocabulary
become byte pieces. NULL is treated as the empty text, which has no ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
#: Words and piece pairs remembered by a task; a full table is emptied, which only costs time.
REMEMBERED = 500_000
#: Characters of text encoded before a task hands over what it has.
CHUNK_CHARS = 4_000_000


def read_pieces(model_file: str) -> tuple[list[tuple[str, float, int]], dict[int, int]]:
    """(piece, score, id) of the mergeable pieces, and the id of each byte, from a model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    other = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    pieces = [(model.id_to_piece(i), model.get_score(i), i) for i in ids if not other(i)]
    return pieces, {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}


class PieceCoder:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float, int]], byte_ids: dict[int, int]):
        self.scores = {piece: score for piece, score, _ in pieces}
        pack = lambda i: i.to_bytes(4, "little")
        self.packed: dict[str | bytes, bytes] = {piece: pack(i) for piece, _, i in pieces}
        self.packed |= {bytes([b]): pack(i) for b, i in byte_ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if len(piece) > 1:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.texts = {i: piece.replace(SPACE, " ").encode() for piece, _, i in pieces}
        self.texts |= {i: bytes([b]) for b, i in byte_ids.items()}
        by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)
        by_line = not any("\n" in piece and len(piece) > 1 for piece in self.scores)
        ends = (SPACE if by_word else "") + ("\n" if by_line else "")
        start = f"{SPACE}*" if by_word else ""
        self.word = re.compile(f"{start}[^{ends}]+|{SPACE}+|\n" if ends else "(?s:.+)")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours one by one, best score first, then leftmost: for short texts only."""
        parts = list(text)
        while len(parts) > 1:
            found = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(found)
            if best == -np.inf:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters gives just them; with no left piece, whether it builds the right one."""
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            if left and self.last_merge(left) and self.last_merge(right):
                self.pairs[pair] = self.stay_apart(left, right)
            else:
                self.pairs[pair] = self.merged(left + right) == ([left, right] if left else [right])
        return self.pairs[pair]

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts a piece is built from; None if a part's score is not above the piece's own."""
        if piece not in self.halves:
            parts = ("", "")
            for cut in range(1, len(piece)):
                a, b = piece[:cut], piece[cut:]
                if (len(a) == 1 or a in self.scores) and (len(b) == 1 or b in self.scores) and self.merged(a) == [a] \
                        and self.merged(b) == [b] and self.compatible_before(a, b, self.scores[piece]):
                    parts = (a, b)
                    break
            whole = [p for p in parts if len(p) > 1]
            fine = len(piece) == 1 or parts[0] and all(self.last_merge(p) and self.scores[p] > self.scores[piece] for p in whole)
            self.halves[piece] = parts if fine else None
        return self.halves[piece]

    def compatible_before(self, a: str, b: str, score: float) -> bool:
        """Whether merging ``a + b`` step by step passes through just these two parts."""
        parts = list(a + b)
        while len(parts) > 2:
            found = [self.scores.get(x + y, -np.inf) for x, y in zip(parts, parts[1:])]
            best = max(found)
            if best < score:
                return False
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [a, b]

    def stay_apart(self, left: str, right: str) -> bool:
        """Undo the merges beside the border, latest first: none may have been worse than one across the border."""
        scores, limit, tie = self.scores, -np.inf, False
        while True:
            across = scores.get(left + right)
            if across is not None and (across > limit or across == limit and tie):
                return False
            a = scores[left] if len(left) > 1 else np.inf
            b = scores[right] if len(right) > 1 else np.inf
            if a == b == np.inf:
                return True
            if a < b:  # the left piece was built last; of equal scores the leftmost goes first
                left, limit, tie = self.halves[left][1], a, False
            else:
                right, limit, tie = self.halves[right][0], b, True

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are already marked; unknown characters stand alone."""
        last = [1] * (len(text) + 1)  # length of the last piece of each prefix
        pairs, settled = self.pairs, 0
        for end, length in self.automaton.iter(text):  # by rising end, the longest piece first
            end += 1
            if end != settled:
                start = end - length
                left, right = text[start - last[start]:start] if start else "", text[start:end]
                fits = pairs.get((left, right))
                if self.compatible(left, right) if fits is None else fits:
                    last[end], settled = length, end
        parts, end = [], len(text)
        while end:
            parts.append(text[end - last[end]:end])
            end -= last[end]
        return parts[::-1]

    def word_ids(self, word: str) -> bytes:
        """The ids of one marked word, as packed 32-bit integers."""
        packed, parts = self.packed, self.split(word)
        try:
            return b"".join([packed[part] for part in parts])
        except KeyError:  # a character outside the vocabulary
            return b"".join([packed.get(p) or b"".join([packed[bytes([b])] for b in p.encode()]) for p in parts])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.zeros(0, dtype="<i4")
        marked = SPACE + text.replace(" ", SPACE)
        words = self.word.findall(marked)
        known = self.known
        for word in set(words).difference(known):
            if len(known) >= REMEMBERED:
                self.known = known = {w: known[w] for w in words if w in known}
            known[word] = self.word_ids(word)
        return np.frombuffer(b"".join([known[w] for w in words]), dtype="<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        texts = self.texts
        return b"".join([texts[i] for i in ids.tolist()]).removeprefix(b" ").decode(errors="replace")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, decoded): the ids of every whole text, and the text that they decode to.

    The vocabulary, read once where the job is planned, has a fixed size and goes
    to every executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(*shared.value)

        def out(ids: list, found: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), lists, pa.array(map(coder.decode, found), pa.string())],
                ["doc_id", "ids", "decoded"],
            )

        for batch in batches:
            ids, found, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                ids.append(doc_id.as_py())
                found.append(coder.encode(text))
                size += len(text)
                if size >= CHUNK_CHARS:
                    yield out(ids, found)
                    ids, found, size = [], [], 0
            if ids:
                yield out(ids, found)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, decoded string")
