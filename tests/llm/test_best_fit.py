"""Vector best-fit packing against the tokenizer, one-at-a-time best-fit and its limits, on made-up rows."""

import collections
import math
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimsmith.llm import best_fit

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    "", None, "A word.", " two  spaces\n\n and\ttabs \n", "it's 12,5 % of Straße, 漢字 & émigrés", "x" * 3000, "<|endoftext|> spelled out",
    "no space" * 20_000, "tail  ", "İΣ  ", *(" ".join(f"w{i * j % 97}" for j in range(i * 7)) for i in range(120)),
]


@pytest.mark.parametrize("limits", [{}, {"max_documents": 3}, {"max_attention": 300_000, "max_documents": 9}])
def test_sequences(spark, limits):
    rows = [*((i, t, "x") for i, t in enumerate(TEXTS)), (0, "", "x")]  # the first row is there twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    pieces = best_fit.best_fit_sequences(docs, PATH, 2, 1024, **limits).collect()
    tokenizer, documents, sequences = Tokenizer.from_file(PATH), collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        assert len(r.ids) == 4 * r.length
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert len(documents.pop(0)) == 2
    for i, found in documents.items():
        found.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in found] == list(enumerate(np.cumsum([0, *(r.length for r in found)])[:-1]))
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        assert b"".join(r.ids for r in found) == np.array(ids, "<u4").tobytes()
        assert len({r.length for r in found[1:]}) <= 1
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        assert [r.offset for r in found] == np.cumsum([0, *(r.length for r in found)])[:-1].tolist()
        assert sum(r.length for r in found) <= 1024
        assert len(found) <= limits.get("max_documents", 1024)
        assert sum(r.length**2 for r in found) <= limits.get("max_attention", 1024**2)
    if not limits:
        assert len(sequences) <= 1.02 * math.ceil(sum(r.length for r in pieces) / 1024) + 1


@pytest.mark.parametrize("limits", [(64, 64, 4096), (64, 4, 4096), (64, 9, 900)])
def test_fill_equals_best_fit_one_at_a_time(limits):
    lengths = np.random.default_rng(3).integers(1, 30, 700).tolist()
    weights = (1.0, 0.3, 0.2)
    room = []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length * length])
        fits = [i for i, r in enumerate(room) if (r >= need).all()]
        if not fits:
            room.append(np.array(limits))
            fits = [len(room) - 1]
        best = min(fits, key=lambda i: (((room[i] - need) / np.array(limits)) ** 2 * weights).sum())
        room[best] = room[best] - need
    runs = best_fit.fill(collections.Counter(lengths), limits, weights)
    used = collections.Counter()
    for length, count in collections.Counter(lengths).items():
        own = runs[runs[:, 0] == length]
        for low, high, (_, _, first, each, _) in zip(own[:, 1], [*own[1:, 1], count], own):
            for rank in range(high - low):
                used[first + rank // each] += length
    assert sorted(used.values()) == sorted(limits[0] - r[0] for r in room)


def test_no_documents(spark):
    assert best_fit.best_fit_sequences(spark.createDataFrame([], "doc_id long, text string"), PATH, 2).count() == 0


def test_impossible_limits():
    with pytest.raises(ValueError):
        best_fit.fill({9: 1}, (8, 8, 64))
