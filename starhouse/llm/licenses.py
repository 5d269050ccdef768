"""Licence notices in texts, found by conditional compression and confirmed by their wording.

A text that repeats a notice compresses far better when the compressor already
knows the notice.  Around each word that hints at a licence, the text is
compressed alone and with every known notice as a raw dictionary.  Notices that
make it much smaller are ranked by the bytes they save and compared in that order word by
word, up to the first that stands there exactly.  The one with the fewest
differences is the result if they are few and none of them tells licences apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.license_texts import NOTICES
from starhouse.llm.texts import read, text_blocks

HINTS = re.compile(r"licen[sc]e|copyright|permission (?:is hereby|to use)|redistribution and use|into the public domain", re.IGNORECASE)
WORD = re.compile(r"\w+")
LEAST_REDUCTION = 0.3
MOST_DIFFERENT = 0.15
LEVEL = 3
# A notice without one of these words, or with one more, belongs to another licence; so does another version number.
TELLING = frozenset(("mit apache gnu lesser library affero mozilla bsd nc nd sa noncommercial commercial noderivatives noderivs "
                     "derivatives derivs sharealike alike endorse promote advertising appear").split())
VERSIONED = re.compile(r"-\d+\.\d+$")
VERSION = re.compile(r"v?[1-9]\d*")


class Notice(NamedTuple):
    first: int
    end: int
    license: str
    reduction: float
    missing_words: list[str]
    added_words: list[str]


class Template:
    """A notice ready to compress others with."""

    def __init__(self, license: str, text: str) -> None:
        self.license, self.size = license, len(text)
        self.words = [w.lower() for w in WORD.findall(text)]
        self.hint = HINTS.search(text).start()
        known = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = compressor(known)


def compressor(known: zstandard.ZstdCompressionDict | None = None) -> zstandard.ZstdCompressor:
    """Writes no frame headers beyond the least, so that sizes of short texts can be compared."""
    form = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=form)


@lru_cache(maxsize=1)
def templates() -> list[Template]:
    return [Template(name, text) for name, texts in NOTICES.items() for text in texts]


def find_notices(text: str) -> list[Notice]:
    """All notices in ``text`` in order; none overlap."""
    found: list[Notice] = []
    plain, done = compressor(), 0
    for hint in HINTS.finditer(text):
        if hint.start() < done:
            continue
        good: list[tuple[float, int, Notice]] = []
        exact = 0  # bytes saved by a notice that stands there word for word; one that saves less cannot be longer
        for saved, reduction, template in ranked_templates(text, done, hint.start(), plain):
            if saved < exact:
                break
            share, size, notice = compare(text, done, hint.start(), template, reduction)
            here = notice.first <= hint.start() < notice.end  # one further on is found by a hint of its own
            if here and share <= MOST_DIFFERENT and not is_other_license(notice):
                good.append((share, -size, notice))
                exact = exact if share else saved
        if good:
            found.append(min(good, key=lambda x: x[:2])[2])
            done = found[-1].end
    return found


def ranked_templates(text: str, done: int, hint: int, plain: zstandard.ZstdCompressor) -> list[tuple[int, float, Template]]:
    """(bytes saved, share of them, notice) for all notices that make the text around a hint much smaller, the best first."""
    found = []
    for template in templates():
        first = max(done, hint - template.hint)
        block = text[first:first + template.size].lower().encode()
        alone = len(plain.compress(block))
        saved = alone - len(template.compressor.compress(block))
        if saved >= LEAST_REDUCTION * alone:
            found.append((saved, saved / alone, template))
    return sorted(found, key=lambda x: -x[0])


def is_other_license(notice: Notice) -> bool:
    """Whether a differing word is one that tells licences or their versions apart."""
    differing = [*notice.missing_words, *notice.added_words]
    versioned = VERSIONED.search(notice.license)
    return any(w in TELLING or (versioned and VERSION.fullmatch(w)) for w in differing)


def compare(text: str, done: int, hint: int, template: Template, reduction: float) -> tuple[float, int, Notice]:
    """The share of words that differ, the notice's number of words, and the notice as it stands in ``text``."""
    first = max(done, hint - 2 * template.hint - 20)
    found = list(WORD.finditer(text, first, hint + 2 * template.size))
    words = [m.group().lower() for m in found]
    same = [b for b in SequenceMatcher(None, words, template.words, autojunk=False).get_matching_blocks() if b.size]
    if not same:
        return 1.0, 0, Notice(hint, hint, template.license, reduction, template.words, [])
    start, end = same[0].a, same[-1].a + same[-1].size
    in_text = {i for b in same for i in range(b.a, b.a + b.size)}
    in_notice = {i for b in same for i in range(b.b, b.b + b.size)}
    added = [words[i] for i in range(start, end) if i not in in_text]
    missing = [w for i, w in enumerate(template.words) if i not in in_notice]
    notice = Notice(found[start].start(), found[end - 1].end(), template.license, reduction, missing, added)
    return (len(added) + len(missing)) / len(template.words), len(template.words), notice


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice found: its id, place in the text, SPDX name, size reduction and differing words.

    ``first`` and ``end`` count characters from 0.  Texts without a notice, NULL and empty ones have no
    rows; repeated rows are each searched.  Other columns are not read.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    strings = pa.list_(pa.string())
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), strings, strings)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [(i, *notice) for i, text in enumerate(block.column("text").to_pylist()) if text for notice in find_notices(text)]
            owner, *columns = zip(*found, strict=True) if found else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner, pa.int32())), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["id", *Notice._fields])

    schema = (f"id {kind}, first bigint, end bigint, license string, reduction double, "
              "missing_words array<string>, added_words array<string>")
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return scan_licenses(read(spark, data_dir, "documents"))
