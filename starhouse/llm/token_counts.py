"""Token counts of whole texts, as a tokenizer library gives them.

Texts go through the tokenizer in Arrow functions that return lengths only.
Texts are encoded in batches of about equal bytes, so one call never holds
many long texts, and a long text is itself cut where no token can cross.
Both file kinds are read: ``.model`` by sentencepiece, ``.json`` by tokenizers.

The safe place to cut for a sentencepiece model is a space after a character
that is no space: its pieces hold a space only at their front, and encoding the
rest alone puts the removed space back as the usual prefix.  For any other
model and for ``.json`` files, whose added tokens may hold spaces, texts stay whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.texts import read, starts_of, text_blocks

PART_CHARS = 100_000
BATCH_BYTES = 1_000_000
CONTEXT_TOKENS = 4096
SPACES = " ▁"  # sentencepiece writes a space as U+2581, so a text's own U+2581 counts as one


def safe_parts(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """``text`` cut before spaces that follow a character other than a space; the cut space is dropped.

    Parts hold at least ``part_chars`` characters but for the last; a text without such a space stays whole.
    """
    parts, start, look = [], 0, part_chars
    while (cut := text.find(" ", start + look)) != -1 and cut + 1 < len(text):
        if text[cut - 1] in SPACES:
            look = cut + 1 - start
            continue
        parts.append(text[start:cut])
        start, look = cut + 1, part_chars
    return [*parts, text[start:]]


@lru_cache(maxsize=4)
def counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function giving the token counts of texts, and whether texts may be cut at spaces."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        inner = any("▁" in p.lstrip("▁") for p in map(model.id_to_piece, range(model.get_piece_size())))
        prefixed = model.encode("a b", out_type=str) == model.encode("a", out_type=str) + model.encode("b", out_type=str)
        keeps_spaces = len(model.encode("a   ", out_type=str)) > len(model.encode("a", out_type=str))
        return (lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)],
                prefixed and keeps_spaces and not inner)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], False


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every row; other columns are not read.

    A NULL text counts as an empty one; repeated rows and ids each get their row.
    The tokenizer file goes to the executors with the job.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        count, may_cut = counter(SparkFiles.get(name))
        for block in text_blocks(batches, max_bytes=BATCH_BYTES):
            texts = [t or "" for t in block.column("text").to_pylist()]
            parts = [safe_parts(t) if may_cut and len(t) > PART_CHARS else [t] for t in texts]
            flat, found, size, batch = [p for ps in parts for p in ps], [], 0, []
            for part in flat:
                batch.append(part)
                size += len(part)
                if size >= BATCH_BYTES:
                    found += count(batch)
                    size, batch = 0, []
            found += count(batch) if batch else []
            ends = starts_of(np.array([len(ps) for ps in parts]))
            totals = np.concatenate(([0], np.cumsum(found, dtype=np.int64)))[ends]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(np.diff(totals))],
                names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.select(counted["id"].alias(id_col), "n_bytes", "n_tokens",
                          (counted["n_tokens"] > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document by the 32k piece model, and whether they exceed a 4,096-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
