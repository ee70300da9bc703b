"""Chunked encoding equals the tokenizer on whole texts, wherever cuts fall."""

import os
import random

import pytest

from starmart.llm.chunked_bpe import cuts, encode_and_decode
from starmart.llm.tokens import load, tokenizer_spec

SCHEMA = "doc_id long, text string, ids int, content_key string"


def _texts():
    rng = random.Random(3)
    words = ["alpha", "don't", "Übermut", "x,y", "...", "42", "日本語", "été", "<|endoftext|>", "I'LL", "=="]
    passage = " ".join(rng.choices(words, k=900))
    texts = [rng.choice([" ", "\n", "  ", " \t"]).join(rng.choices(words, k=rng.randrange(1, 700)))
             for _ in range(40)]
    texts += [texts[0] + " " + passage, passage + texts[1], passage, passage]
    return [*texts, "", None, " ", "a", "nospace" * 3000, "日本" * 4000, "\n\n a  b \n"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_equals_whole_text_encoding(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = _texts()
    out = encode_and_decode(spark.createDataFrame(
        [(i, t, 7, None) for i, t in enumerate(texts)], SCHEMA), tokenizer=path).collect()
    tokenizer = load(tokenizer_spec(path))
    assert len(out) == len(texts)
    for row in out:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(row.ids) == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_cuts_follow_content():
    passage = " ".join(_texts()[:20]).encode()
    alone = set(cuts(passage)[0][:-1].tolist())
    moved = {c - 9 for c in cuts(b"Something" + passage)[0][:-1].tolist()}
    assert len(alone) > 10 and {c for c in alone if c > 16} == {c for c in moved if c > 16}


def test_empty_table(spark):
    assert encode_and_decode(spark.createDataFrame([], SCHEMA)).count() == 0
