"""Tokenizers inside Spark tasks, loaded once per worker from a vocabulary file's content.

The driver reads the file and broadcasts its bytes (about a megabyte), so the
executors need no copy of it.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct

import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PIECES = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters outside these ranges may have another Unicode class in another
#: library's tables.
UNSTABLE = re.compile(r"[^\x00-՗‐-‧‰-⁞ぁ-ゖァ-ヺ一-鿪]")


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class VocabularyIds:
    """Token ids of a ``tokenizers`` vocabulary file, as ``Tokenizer.encode`` gives them.

    A byte-level BPE vocabulary whose merges are ranked by id gives the same
    ids in ``tiktoken``, four times faster, so plain texts are encoded there.
    Texts with special tokens or characters of uncertain class are not.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.fast = None
        if (spec["normalizer"] is None and pre.get("type") == "ByteLevel"
                and pre.get("use_regex", True) and not pre.get("add_prefix_space")):
            merges = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
                      for m in model["merges"]]
            if merges == sorted(set(merges)):
                letters = _byte_letters()
                self.fast = tiktoken.Encoding(
                    "byte-level", pat_str=BYTE_LEVEL_PIECES, special_tokens={},
                    mergeable_ranks={bytes(letters[c] for c in token): i
                                     for token, i in model["vocab"].items()
                                     if token not in self.special})

    def ids(self, text: str) -> list[int]:
        if self.fast and not UNSTABLE.search(text) and not any(s in text for s in self.special):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class SentencePieceIds:
    """Token ids of a SentencePiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def ids(self, text: str) -> list[int]:
        return self.processor.encode(text, num_threads=1)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


_loaded: dict[str, VocabularyIds | SentencePieceIds] = {}


def load(content: bytes, version: str) -> VocabularyIds | SentencePieceIds:
    """The tokenizer in a vocabulary file's content; ``version`` is the content's digest."""
    if version not in _loaded:
        _loaded[version] = (VocabularyIds(content.decode()) if content.lstrip()[:1] == b"{"
                            else SentencePieceIds(content))
    return _loaded[version]


def broadcast_vocabulary(spark: SparkSession, path: str) -> tuple[Broadcast, str]:
    """Broadcast a vocabulary file; returns the broadcast and the digest that versions it."""
    with open(path, "rb") as file:
        content = file.read()
    return spark.sparkContext.broadcast(content), hashlib.sha256(content).hexdigest()
