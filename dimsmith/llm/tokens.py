"""Token ids of texts, for tokenizers that split at white space and drop it."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KNOWN_WORDS = 1_000_000
LONG_WORD = 50  # characters; longer words are encoded each time, so that those remembered need little memory
TEXTS_AT_ONCE = 200
END = "\0"
MARKED_CAPITAL = re.compile("İ[^\0-\u02ff]")


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a byte-level BPE tokenizer's tokens, as bytes with ``END`` for the end of a word, and of its special tokens."""
    with open(path) as file:
        found = json.load(file)
    # The vocabulary spells each byte as a printable character: itself, or one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in printable}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    suffix, ranks = found["model"]["end_of_word_suffix"], {}
    for token, i in found["model"]["vocab"].items():
        if token not in special:
            stem = token.removesuffix(suffix or "")
            ranks[bytes(map(spelled.__getitem__, stem)) + END.encode() * (stem != token)] = i
    return ranks, special


class LatinWords:
    """Ids of lower-case words of Latin letters, all words in one call.

    The tokenizer's word ends are written as a zero byte, which no such word
    has. Its vocabulary must be in the order of its merges.
    """

    def __init__(self, path: str):
        ranks, _ = byte_vocabulary(path)
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[i for token, i in ranks.items() if token[-1] == 0 and len(token) > 1]] = True
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def has(word: str) -> bool:
        return word.isalpha() and max(word) < "\u0250" and word.islower()

    def encode(self, words: list[str]) -> list[bytes]:
        ids = self.encoding.encode_to_numpy(END.join([*words, ""])).astype("<u4")
        ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


class WordEncoder:
    """Encodes texts word by word and remembers the words, which saves most of a corpus's encoding time.

    The tokenizer must ignore letter case, drop white space, and separate
    letters and digits from punctuation. Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.latin = LatinWords(path)
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, words: list[str]) -> None:
        plain = [w for w in words if self.latin.has(w)]
        self.known.update(zip(plain, self.latin.encode(plain)))
        words = [w for w in words if w not in self.known]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encodes new words; closing punctuation is encoded apart, so that it doesn't make a new word of its stem."""
        split, new = {}, []
        for word in words:
            stem = word.rstrip(string.punctuation)
            if stem and stem != word and stem[-1].isalnum() and stem[-1] != "İ" and not any(t in word for t in self.special):
                split[word] = (stem, word[len(stem) :])
            else:
                new.append(word)
        parts = {p for pair in split.values() for p in pair if p not in self.known}
        self._encode([*new, *parts.difference(new)])
        for word, (stem, end) in split.items():
            self.known[word] = self.known[stem] + self.known[end]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens that the text doesn't hold itself."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        rows = [self._plain(t).split(" ") for t in texts]
        new = set().union(*rows).difference(self.known)
        self._learn(new)
        ids = [b"".join(map(self.known.__getitem__, row)) for row in rows]
        for word in new:
            if len(word) > LONG_WORD:
                for part in (word, word.rstrip(string.punctuation)):
                    self.known.pop(part, None)
        self.known[""] = b""
        return ids

    @staticmethod
    def _plain(text: str) -> str:
        """Lower case, where that doesn't depend on a letter's place in its word or the marks after it; line breaks as spaces."""
        text = text.replace("\n", " ")
        return text if "Σ" in text or "İ" in text and MARKED_CAPITAL.search(text) else text.lower()


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``ids`` (binary, with ``end_id`` last) and ``tokens`` (their number) of every row; a null text is empty."""
    end = array("I", [end_id]).tobytes()

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                ids = [x + end for x in encoder(tokenizer).encode(texts[i : i + TEXTS_AT_ONCE])]
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[i : i + TEXTS_AT_ONCE].to_numpy(), "ids": ids})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInPandas(batches, f"doc_id {kind}, ids binary")
    return rows.withColumn("tokens", (F.length("ids") / 4).cast("long"))
