"""Tokenizer helpers shared by the operators that count, encode or pack tokens.

A tokenizer is named by the path of its ``tokenizers`` JSON file, read once
where the job is built and sent to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a task keeps besides those of the current texts, about 30 MB of them.
MAX_CACHED_WORDS = 200_000
#: Words encoded by one call; a call costs more than a word.
WORDS_PER_CALL = 500
#: A control character that stands between them; words that hold it are encoded alone.
MARK = "\x01"


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file's text. ``path`` defaults to the word tokenizer in
    the folder that the environment variable TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


def load(spec: str) -> Tokenizer:
    """The whole-text tokenizer, without truncation or padding. Tasks already
    use every core, so its own threads are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(spec: str) -> bool:
    """Whether texts can be encoded word by word: the tokenizer turns white
    space into plain spaces, then keeps only matches of a pattern that has no
    white space, so no token depends on text beyond the next space."""
    config = json.loads(spec)
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and steps[1]["pattern"] == {"Regex": "\\s+"} and steps[1]["content"] == " "
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["behavior"] == "Removed" and splits[0]["invert"]
        and "[^\\s\\p{L}\\p{N}]+" in splits[0]["pattern"].get("Regex", "")
        and not splits[1]["add_prefix_space"] and config.get("post_processor") is None
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or len(t["content"].split()) != 1
                    for t in config.get("added_tokens", []))
    )


def small_batches(batches: Iterator[pa.RecordBatch], text_at: int = 1,
                  max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(group)), strict=True):
            yield batch.slice(int(start), int(end - start))


class TextEncoder:
    """Encodes whole UTF-8 texts to little-endian 32-bit ids.

    Natural text repeats its words, so where the tokenizer allows it each
    distinct word is encoded once and looked up afterwards. When the word table
    reaches its bound, only the words of the current texts stay: frequent words
    are among them, and most others never occur again.
    """

    def __init__(self, spec: str):
        self.tokenizer = load(spec)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.by_word = drops_white_space(spec) and len(mark) == 1
        self.mark_id = mark[0] if mark else None
        self.special = [t["content"].lower().encode() for t in json.loads(spec).get("added_tokens", [])]
        self.words: dict[bytes, bytes] = {}
        self.joins_tokens = json.loads(spec).get("decoder") is None
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words, many to a call, with a mark between them."""
        odd = [w for w in words if MARK.encode() in w]
        self.words.update(zip(odd, self._ids([w.decode("utf-8", "replace") for w in odd]), strict=True))
        plain = [w for w in words if w not in self.words]
        for start in range(0, len(plain), WORDS_PER_CALL):
            some = plain[start:start + WORDS_PER_CALL]
            text = f" {MARK} ".join([w.decode("utf-8", "replace") for w in some])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                           dtype="<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
            raw, begin = ids.tobytes(), 0
            for word, end in zip(some, ends.tolist(), strict=True):
                self.words[word] = raw[begin:end]
                begin = end + 4

    def _lower(self, text: bytes) -> bytes:
        """The tokenizer lower-cases all but special tokens; doing so first leaves fewer distinct words."""
        lower = text.lower()
        return text if any(t in lower for t in self.special) else lower

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text; a missing text counts as empty."""
        if not self.by_word:
            return self._ids([(t or b"").decode("utf-8", "replace") for t in texts])
        split = [self._lower(t or b"").split() for t in texts]
        distinct = set().union(*split)
        if len(self.words) > MAX_CACHED_WORDS:
            self.words = {w: ids for w, ids in self.words.items() if w in distinct}
        self._learn([w for w in distinct if w not in self.words])
        find = self.words.__getitem__
        return [b"".join(map(find, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of one document's ids, special tokens included. A tokenizer
        without a decoder puts a space between its tokens."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self.joins_tokens:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@functools.lru_cache(maxsize=1)
def shared_encoder(spec: str) -> TextEncoder:
    """One encoder per Python worker, so later tasks find its words."""
    return TextEncoder(spec)
