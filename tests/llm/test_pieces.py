import os
import random

import sentencepiece

from dwellkit.llm.pieces import PieceCoder, encode_documents, read_pieces
from tests.llm.texts import ODD, corpus, frame, with_extra_columns

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_and_texts_as_the_library(spark):
    docs = corpus(6, 50, ["The quick brown fox, "])
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r for r in encode_documents(with_extra_columns(frame(spark, docs)), MODEL).collect()}
    for doc_id, text in docs:
        want = library.encode(text or "")
        assert (got[doc_id].ids, got[doc_id].decoded) == (want, library.decode(want))
    assert encode_documents(frame(spark, []), MODEL).count() == 0


def test_odd_character_sequences():
    coder, library = PieceCoder(*read_pieces(MODEL)), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(2)
    parts = ["▁", " ", "  ", " " * 17, "a", "the", "ing", "\n", "\t", "é", "😀", "<s>", "<0x41>", "\x00", "​", "中文", "2024", "."]
    for text in ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + [t or "" for t in ODD]:
        assert coder.encode(text).tolist() == library.encode(text), repr(text)
        assert coder.decode(coder.encode(text)) == library.decode(library.encode(text))
