"""Token counts against encoding each text in one piece."""

import os
import random

import pytest

from scalehouse.llm.token_counts import Subwords, count_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs TOKENIZER_DIR")

TEXTS = [
    None, "", " ", "one", "<s>marks</s> <unk>", "a▁b  \n\tc", "日本語 𝒳 é", "x" * 700, " " * 900, "no space " * 200, "　" * 300,
    "word " * 50 + "y" * 500 + " word" * 50,
]


def test_splicing_never_changes_the_count():
    words = Subwords(MODEL)
    pick = random.Random(5)
    made = ["".join(pick.choices("ab e\n  t日é𝒳.1", k=pick.randrange(1, 900))) for _ in range(150)]
    for text in [t for t in TEXTS if t] + made:
        for chunk, overlap in ((16, 4), (64, 8), (200, 200)):
            assert words.count(text, chunk, overlap) == len(words.model.encode(text)), (text, chunk)


def test_every_row_is_counted(spark):
    rows = [(i % 9, t, "x") for i, t in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    whole = Subwords(MODEL).model
    expected = sorted((i, len((t or "").encode()), len(whole.encode(t or ""))) for i, t, _ in rows)
    assert sorted(map(tuple, count_tokens(docs, MODEL).collect())) == expected
    assert count_tokens(docs.limit(0), MODEL).collect() == []
