"""Tokens by line agree with offsets found one token at a time."""

import os

from tokenizers import Tokenizer

from starmart.llm import token_counts
from starmart.llm.token_counts import tokens_by_line

SCHEMA = "doc_id long, text string, line string, start int"


def _expected(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    lines = (text or "").splitlines(keepends=True) or [""]
    ends = [sum(map(len, lines[:i + 1])) for i in range(len(lines))]
    counts = [0] * len(lines)
    for start, end in tokenizer.encode(text or "", add_special_tokens=False).offsets:
        share = [min(end, e) - max(start, e - len(line)) for e, line in zip(ends, lines, strict=True)]
        counts[share.index(max(share))] += 1
    return list(zip(ends, counts, strict=True))


def test_equals_offsets(spark):
    texts = ["one line", "a\nb c\n", "x\n\n\n\n  y\n \n z", "\n", "", None, "hot " * 30000 + "\nend", "a \n\n\n\n\n b", "<|endoftext|>\nx"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a\nb", None, None), (0, "one line", "x", 1)]
    out = tokens_by_line(spark.createDataFrame(rows, SCHEMA)).collect()
    for i, text in enumerate(texts[1:], 1):
        own = sorted((r.line, r.end, r.n_tokens) for r in out if r.doc_id == i)
        assert [(e, n) for _, e, n in own] == _expected(text), text
        assert {r.doc_tokens for r in out if r.doc_id == i} == {sum(n for *_, n in own)}
    assert sum(r.doc_id == 0 for r in out) == 2 and sum(r.doc_id is None for r in out) == 2


def test_characters_and_empty_table(spark):
    out = tokens_by_line(spark.createDataFrame([(1, "é😀\n日本", "x", 1)], SCHEMA)).collect()
    assert [(r.start, r.end) for r in out] == [(0, 3), (3, 5)]
    assert tokens_by_line(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_white_space(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b"), (2, "a" + " " * 60_000 + "b")], "doc_id long, text string")
    out = {r.doc_id: r for r in tokens_by_line(docs).collect()}
    assert out[1].end == 2_000_002 and out[1].n_tokens > 1000
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.BYTE_RANKS), "rb") as file:
        encoding, _ = token_counts._encoding(file.read(), token_counts.SPLIT_PATTERN)
    assert out[2].n_tokens == len(encoding.encode_ordinary("a" + " " * 60_000 + "b"))
