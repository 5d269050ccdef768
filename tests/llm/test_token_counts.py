import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starhouse.llm import token_counts


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_parts_count_as_much_as_the_whole(folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rng = random.Random(9)
    for _ in range(300):
        text = "".join(rng.choice(["a", "the", " ", "  ", "▁", "\n", "é", "漢", " x", "<s>"]) for _ in range(rng.randrange(60)))
        parts = token_counts.safe_parts(text, 5)
        assert sum(len(model.encode(p)) for p in parts) == len(model.encode(text)), repr(text)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_rows_count_as_the_library_does(odd_docs, no_docs, folder, name):
    path = os.path.join(folder, name)
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        encode = lambda text: Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    wanted = {i: (len(t.encode()), len(encode(t))) for i, t in texts.items()}
    rows = token_counts.count_tokens(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r["n_bytes"], r["n_tokens"]) == wanted[r["doc_id"]] and r["over_limit"] == (r["n_tokens"] > 4096)
    assert token_counts.count_tokens(no_docs, path).count() == 0
