"""Near-duplicate text detection with MinHash and banded locality-sensitive hashing.

Texts become sets of word 3-shingles, each kept as a 64-bit hash, so what is stored
and shuffled is not several times the text.  Texts with exactly the same shingle set
are grouped first by a fingerprint, so copies cost one signature, not one each.
Each distinct set gets ``bands * rows`` MinHash values computed with built-in
hash functions and ``min`` aggregates; two sets become candidates when all ``rows`` values of some band
agree, which happens with probability ``1 - (1 - J**rows)**bands`` for Jaccard
similarity J.  Candidates are then checked with the Jaccard similarity of their whole
sets, so only recall depends on the banding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.storage import shared_root

SHINGLE_WORDS = 3


def words(text: Column) -> Column:
    """Lower-cased pieces of ``text`` between white space."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def shingles(word_list: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of ``k`` consecutive words of a word array (NULL below ``k`` words).

    The array is zipped with copies of itself shifted by 1..k-1, so each run is
    built from its own zipped element and the word array is read a fixed number
    of times per text, not once per word.
    """
    n = F.size(word_list)
    shifted = [F.slice(word_list, i + 1, F.greatest(n - i, F.lit(0))) for i in range(k)]
    zipped = F.arrays_zip(*shifted)
    names = [str(i) for i in range(k)]
    full = F.filter(zipped, lambda z: z[names[-1]].isNotNull())
    runs = F.transform(full, lambda z: F.concat_ws(" ", *[z[name] for name in names]))
    return F.when(n >= k, F.array_distinct(runs))


def minhash_signatures(sets: DataFrame, id_col: str, set_col: str, n: int) -> DataFrame:
    """(id, _sig): ``n`` MinHash values per set of hashes, the ``i``-th being the least xxhash64(element, i).

    The sets are exploded and reduced with ``n`` ``min`` aggregates: plain
    generated code with map-side partial aggregation, one row per set after it.
    """
    elements = sets.select(id_col, F.explode(set_col).alias("_h"))
    mins = elements.groupBy(id_col).agg(*[F.min(F.xxhash64("_h", F.lit(i))).alias(f"_m{i}") for i in range(n)])
    return mins.select(id_col, F.array(*[F.col(f"_m{i}") for i in range(n)]).alias("_sig"))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.7,
                         bands: int = 10, rows: int = 5) -> DataFrame:
    """(a, b, similarity) for distinct ids a < b whose shingle sets have Jaccard >= threshold."""
    shared_root(docs.sparkSession)
    tokens = docs.select(F.col(id_col).alias("_id"), words(F.col(text_col)).alias("_w"))
    hashed = F.array_sort(F.array_distinct(F.transform(shingles(F.col("_w")), lambda e: F.xxhash64(e))))
    sets = tokens.select("_id", hashed.alias("_sh")).where(F.col("_sh").isNotNull())
    keyed = sets.select("_id", "_sh", F.sha2(F.array_join(F.col("_sh").cast("array<string>"), ","), 256).alias("_fp"))
    keyed = keyed.checkpoint()
    members = keyed.select("_id", "_fp")
    # One row per distinct shingle set, materialised once: signatures, bands and
    # the exact check all read it.  The row id is stable on checkpointed data.
    distinct_sets = keyed.groupBy("_fp").agg(F.first("_sh").alias("_sh")).checkpoint()
    distinct_sets = distinct_sets.withColumn("_doc", F.monotonically_increasing_id())
    signed = minhash_signatures(distinct_sets, "_doc", "_sh", bands * rows)
    banded = signed.select(
        "_doc",
        F.posexplode(F.array(*[
            F.xxhash64(F.slice("_sig", b * rows + 1, rows)) for b in range(bands)
        ])).alias("_band", "_bucket"),
    )
    left = banded.select(F.col("_doc").alias("_da"), "_band", "_bucket")
    right = banded.select(F.col("_doc").alias("_db"), "_band", "_bucket")
    candidates = left.join(right, ["_band", "_bucket"]).where(F.col("_da") < F.col("_db")).select(
        "_da", "_db"
    ).distinct()
    sa = distinct_sets.select(F.col("_doc").alias("_da"), F.col("_fp").alias("_fa"), F.col("_sh").alias("_sa"))
    sb = distinct_sets.select(F.col("_doc").alias("_db"), F.col("_fp").alias("_fb"), F.col("_sh").alias("_sb"))
    scored = candidates.join(sa, "_da").join(sb, "_db").select(
        "_fa", "_fb",
        (F.size(F.array_intersect("_sa", "_sb")) / F.size(F.array_union("_sa", "_sb"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)
    ma = members.select(F.col("_id").alias("_ia"), F.col("_fp").alias("_fa"))
    mb = members.select(F.col("_id").alias("_ib"), F.col("_fp").alias("_fb"))
    across = scored.join(ma, "_fa").join(mb, "_fb").select("_ia", "_ib", "similarity")
    within = ma.join(mb, ma["_fa"] == mb["_fb"]).where(F.col("_ia") < F.col("_ib")).select(
        "_ia", "_ib", F.lit(1.0).alias("similarity")
    )
    both = across.unionByName(within)
    return both.select(
        F.least("_ia", "_ib").alias("a"), F.greatest("_ia", "_ib").alias("b"), "similarity"
    ).where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
