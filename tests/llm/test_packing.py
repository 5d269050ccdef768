import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from starhouse.llm import packing
from starhouse.llm.bin_completion import best_fit_decreasing, pack_lengths


def fewest_bins(items, capacity):
    best = len(items)

    def go(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(items):
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= items[at]:
                rooms[i] -= items[at]
                go(at + 1, rooms)
                rooms[i] += items[at]
        go(at + 1, [*rooms, capacity - items[at]])

    go(0, [])
    return best


def check_packing(packed, counts, capacity):
    used = Counter()
    for items, times in packed:
        assert sum(items) <= capacity and times > 0
        for x in items:
            used[x] += times
    assert used == +Counter(counts)
    return sum(times for _, times in packed)


def test_small_packings_are_optimal():
    rng = random.Random(6)
    for _ in range(150):
        capacity = rng.choice([10, 20, 50])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randrange(9))), reverse=True)
        assert check_packing(pack_lengths(Counter(items), capacity), Counter(items), capacity) == fewest_bins(items, capacity)


def test_never_worse_than_best_fit_and_near_the_bound():
    rng = random.Random(7)
    counts = Counter(rng.randint(1, 1024) for _ in range(30_000))
    bins = check_packing(pack_lengths(counts, 1024), counts, 1024)
    assert bins <= check_packing(best_fit_decreasing(counts, 1024), counts, 1024)
    assert bins <= 1.01 * sum(x * n for x, n in counts.items()) / 1024
    assert check_packing(pack_lengths({1: 5000}, 1024), {1: 5000}, 1024) == 5


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_hold_all_ids_and_sequences_are_gapless(odd_docs, no_docs, folder):
    pieces = packing.tokenised_pieces(odd_docs, os.path.join(folder, packing.VOCABULARY))
    rows = packing.pack(pieces).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    wanted = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    sequences = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == wanted[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(ids) == r["length"] <= 1024 and (r["piece"] == 0 or r["length"] == 1024)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert sum(r["length"] for r in rows) == sum(len(wanted[r["doc_id"]]) for r in odd_docs.collect())
    assert packing.pack(pieces.limit(0)).count() == 0


def test_lengths_out_of_range_are_refused(spark):
    with pytest.raises(ValueError, match="1 to 10"):
        packing.pack(spark.createDataFrame([(11,)], "length int"), 10)


def test_encodings_agree_on_special_text(folder):
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own = packing.encoding(os.path.join(folder, packing.VOCABULARY))
    for a, b in product(["", " ", "it's", "\n\n", "<|endoftext|>", "ÀÉ", "漢字", "\u0085", "​", "🙂", "١٢"], repeat=2):
        assert own.encode(a + b, allowed_special="all") == tokenizer.encode(a + b, add_special_tokens=False).ids


def test_documents_are_packed(spark, sf001):
    rows = packing.packed_documents(spark, sf001).collect()
    assert len({r["doc_id"] for r in rows}) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert len({r["sequence_id"] for r in rows}) <= 1.02 * sum(r["length"] for r in rows) / 1024 + 1
    assert any(r["ids_crc32"] == zlib.crc32(np.array([2], "<u4").tobytes()) or r["length"] > 1 for r in rows)


def test_texts_with_very_long_runs_of_blanks_are_encoded_whole():
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, packing.VOCABULARY)
    whole = os.path.join(folder, "byte_bpe_50k.json")
    text = "a" + " " * 1_500_000 + "\n\n b <|endoftext|>"
    ids = packing.token_ids(text, ranks, whole)
    assert ids.tolist() == Tokenizer.from_file(whole).encode(text, add_special_tokens=False).ids
    assert packing.token_ids("a  b", ranks, whole).dtype == ids.dtype
