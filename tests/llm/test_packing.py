"""Packing: every token in exactly one place, sequences full, odd rows defined."""

import zlib

import numpy as np

from starmart.llm.cutting_stock import cut
from starmart.llm.packing import pack_documents
from starmart.llm.tokens import TextEncoder, load, tokenizer_spec

SCHEMA = "doc_id long, text string, part string, length int"


def test_word_by_word_encoding_equals_whole_texts():
    texts = ["a<|endoftext|>b c <|STARTOFTEXT|>", "don't I'LL 'S 's it", "ΣΑΣ  é ́x İ ½ 12",
             "日本 語\x1cx\x85y\xa0z", "", " \n\t ", "\x01 a\x01b", "x" * 5000, "ﬁ \x00 ,,. a"]
    spec = tokenizer_spec()
    found = TextEncoder(spec).encode([t.encode() for t in texts])
    expected = [t.ids for t in load(spec).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == expected


def test_plan_uses_every_item_once():
    sizes, demand = np.array([3, 5, 7, 10]), np.array([11, 4, 9, 2])
    plan = cut(sizes, demand, 10)
    assert (sum(column * times for column, times in plan) == demand).all()
    assert all(column @ sizes <= 10 for column, _ in plan)


def test_sequences_hold_every_token_once(spark):
    rows = [(i, "the quick brown fox " * (i % 37 + 1) * 3, "x", 0) for i in range(300)]
    rows += [(1000, "word " * 5000, "x", 0), (1001, None, None, None), (1002, "", "x", 1),
             (None, "a b", "x", 1), (5, rows[5][1], "x", 0)]
    out = pack_documents(spark.createDataFrame(rows, SCHEMA), with_ids=True).collect()
    tokenizer = load(tokenizer_spec())
    expected = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t, *_ in rows}
    assert len([r for r in out if r.doc_id == 5]) == 2
    by_doc: dict = {}
    for r in sorted(out, key=lambda r: r.start):
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length * 4 == len(r.ids)
        if r.doc_id != 5:
            by_doc.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    assert by_doc == {d: ids for d, ids in expected.items() if d != 5}
    sequences: dict = {}
    for r in sorted(out, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= sum(sequences.values()) / 2048 * 1.02 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
