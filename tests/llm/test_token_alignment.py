import os
from collections import Counter, defaultdict
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starhouse.llm import token_alignment


def byte_alphabet():
    """The character that a byte-level vocabulary writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    found = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    assert set(found) == set(ByteLevel.alphabet())
    return found


def expected(texts):
    """All measures, token by token."""
    folder, alphabet = os.environ["TOKENIZER_DIR"], byte_alphabet()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, held = [], Counter()
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        wanted = b" " + (text or "").encode()
        if not text or any(b"".join(t for _, t in side) != wanted for side in (a, b)):
            a = b = []
        spans, ends = [], []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
            ends.append({end for _, _, end in own})
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        groups, last = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(i) for i, s, e in side if last <= s and e <= end) for side in spans))
            last = end
        held.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(held[x] == highest[x[0]] for x in links), sum(held[x] for x in links),
             sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, links, groups in rows]


def align(docs):
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(docs, tuple(os.path.join(folder, n) for n in token_alignment.PATHS))


def test_matches_alignment_token_by_token(spark, monkeypatch):
    """Made-up texts with characters of several bytes, text that looks like special tokens, and U+2581 itself."""
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 300)
    words = ["Größe", "naïve", "数据 处理", "🙂🙃", "<|endoftext|>", "</s>", "don't", "  two", "\n\n\t", "1234567", "\x00\x7f", "ﬁ"]
    texts = [None, "", " ", "a", "▁", "x▁y", *words, *[" ".join(words[i:] + words[:i] * 3) for i in range(12)], "a", "don't"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in align(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_blanks_at_the_ends_of_texts_stay_apart(spark):
    texts = [" ", "data", "data  ", "  data", " \n", "x ▁", "▁ x", "end\n", " ", "\u00a0", " s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r[0]: tuple(r[1:]) for r in align(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_counts_that_do_not_fit_are_read_again(spark, monkeypatch):
    texts = [f"item {i} of {i % 7} sold" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", 20)
    monkeypatch.setattr(token_alignment, "HELD_BYTES", 100)
    found = {r[0]: tuple(r[1:]) for r in align(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_odd_rows(odd_docs, no_docs):
    rows = align(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["n_links"] >= max(r["n_a"], r["n_b"]) >= r["n_groups"] for r in rows)
    assert {r["n_a"] for r in rows if r["doc_id"] in (0, 1)} == {0}
    assert align(no_docs).count() == 0


def test_text_too_blank_for_the_fast_encoder(spark):
    encode, pieces = token_alignment.byte_tokenizer(*[os.path.join(os.environ["TOKENIZER_DIR"], n) for n in token_alignment.PATHS[:2]])
    text = " " * 1_200_000 + "<|endoftext|>"
    assert b"".join(pieces[i] for i in encode(text)) == text.encode()
