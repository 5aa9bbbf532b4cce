"""SentencePiece ids equal the library's, whatever the text, and decode as the library decodes them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm import pieces

# Made-up texts: runs of spaces, characters without a piece, the space sign itself, texts like special tokens.
ODD = [None, "", " ", "  two  spaces ", "line\n\n x\t", "ÉÀ ß 漢字 Σας ﬁ ａ 😀😀", "<s> </s> <0x41>", "a▁b▁▁", "\x00 c", "word " * 3000, "x" * 5000, " " * 5000 + "ab", "=" * 77, "same", "same"]


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=model_file())
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(ODD)], "doc_id long, text string, ids int, n_tokens string")
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in pieces.decode(pieces.encode(docs.repartition(3), model_file()), model_file()).collect()}
    expected = {k: library.encode(t or "", add_eos=True) for k, t in enumerate(ODD)}
    assert got == {k: (ids, library.decode(ids)) for k, ids in expected.items()}
    assert pieces.encode(docs.limit(0), model_file()).count() == 0


@pytest.mark.parametrize("letters", ["aeinorsth ", "ab ", "aA \n\t.", "0123456789.,- ", "=-_ #*", "éèñ漢字のa "])
def test_joining_many_words_at_once_equals_the_library(letters):
    library = SentencePieceProcessor(model_file=model_file())
    merger, rng = pieces.Merger(library), random.Random(letters)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(1000)]
    words = [merger.words.findall(library.normalize(t)) for t in texts]
    ids = iter(merger([w for text in words for w in text]))
    assert [np.frombuffer(b"".join(next(ids) for _ in text), "<i4").tolist() for text in words] == library.encode(texts)
