"""Candidate pruning for documents that collide in a MinHash bucket only because they quote the same passage.

Shingles are ordered globally by ascending document frequency. Near duplicates differ in few shingles, so their first
shared shingle appears early in both. These are the prefix and positional filters of Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection" (2008). They produce no false negatives, and ignore a frequently quoted passage
unless it makes up nearly all of a document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitbook.llm.minhash import SimilarityConfig, hashed_shingles
from visitbook.operators.joins import join_lookup, join_sparse
from visitbook.workspace import frees_scratch, materialize


@frees_scratch
def rare_passage_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign documents to candidate buckets so that near duplicates in different components share a bucket.

    Expects ``doc_id``, ``component`` and ``text``. Returns ``bucket``, ``doc_id``, ``component`` and ``count``, an
    upper bound on the bucket size. A document with no bucket has no near duplicate in another component.
    """

    def can_meet_threshold(union_size: Column) -> Column:
        return 100 * F.col("overlap") >= similarity.min_percent * union_size

    # The overlap of two documents is bounded by their rarest shared passage plus all more frequent passages.
    frequency_window = Window.partitionBy("doc_id", "n_shingles").orderBy(
        F.desc("holders"), "bucket"
    )
    passages = _find_shared_passages(docs, similarity).withColumn(
        "overlap", F.sum("size").over(frequency_window)
    )
    prefixes = materialize(passages.filter(can_meet_threshold(F.col("n_shingles"))))

    # Positional filter: the other document's rarer shingles are unmatched, so they add to the union.
    n_rarer = F.greatest(F.col("n_shingles") - F.col("overlap"), F.lit(0))
    buckets = materialize(
        prefixes.groupBy("bucket").agg(
            F.min(n_rarer).alias("fewest_rarer"), F.count("*").alias("count")
        )
    )
    members = join_lookup(prefixes, buckets, ["bucket"], "inner", buckets)
    candidates = members.filter(
        (F.col("count") > 1)
        & can_meet_threshold(F.col("n_shingles") + F.col("fewest_rarer"))
    )
    return candidates.select("bucket", "doc_id", "component", "count")


def _find_shared_passages(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the passages that each document shares with other components.

    ``size`` is a passage's shingle count and ``holders`` is its document frequency. Shingles are grouped into one
    passage, and one ``bucket``, if they have the same document frequency and the same minimum and maximum component.
    """
    shingle_sets = materialize(
        docs.select(
            "doc_id",
            "component",
            hashed_shingles(similarity.shingle_words).alias("shingles"),
        )
    )
    shingles = shingle_sets.selectExpr(
        "doc_id", "component", "size(shingles) AS n_shingles", "shingles"
    )
    shingles = shingles.withColumn("shingle", F.explode_outer("shingles")).drop(
        "shingles"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
    )
    shared = shingle_stats.filter("first < last").selectExpr(
        "shingle", "count", "xxhash64(count, first, last) AS bucket"
    )
    matched = join_sparse(
        shingles, materialize(shared), ["shingle"], "inner"
    ).withColumnRenamed("count", "holders")
    return matched.groupBy(
        "doc_id", "component", "n_shingles", "holders", "bucket"
    ).agg(F.count("*").alias("size"))
