"""Cluster near-duplicate documents: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

To avoid an all-pairs comparison, each iteration selects a few *pivots* per bucket, compares them with the members of
other components, and then removes them from the bucket. A bucket is resolved once its remaining members all belong to
one component. A large cluster of near duplicates therefore costs only a few comparisons per member, while any two
documents that share a bucket still end up either in the same component or proven dissimilar.

Buckets left unresolved by the first iteration mostly hold dissimilar documents that quote a common passage. The second
iteration therefore buckets by rare passages instead, which resolves all documents with enough unique text. Before any
text is joined in, pairs are pruned using an exact bound from the parity sketches, which scale with document size.
"""

import operator
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitbook.llm.corpus import select_texts, uniform
from visitbook.llm.minhash import (
    PARITY_WORDS,
    SimilarityConfig,
    shingle_set,
    sketch_documents,
)
from visitbook.llm.rare_passages import rare_passage_buckets
from visitbook.operators.components import connected_components
from visitbook.operators.joins import (
    join_lookup,
    join_sparse,
    estimate_key_counts,
    split_by_bloom_filter,
)
from visitbook.workspace import frees_scratch, materialize, get_shuffle_partitions

# Iteration 1 uses one pivot per bucket and iteration 3 about this many. The count then grows by this factor each time.
PIVOT_GROWTH = 64
MEMBERS_PER_SHARD = 1_000
# Maximum comparisons for resolving a document by its rare passages. Documents that need more stay in their LSH buckets.
RARE_PASSAGE_CANDIDATE_THRESHOLD = 256


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    Two documents share an edge if their shingle sets meet the Jaccard threshold, and groups are the connected
    components. A null text or one without words has no shingles and no edges. Texts are compared in full, regardless
    of length. Rows with the same id share a group and are kept or dropped together. A row with a null id is kept and
    has no group. Other columns are ignored, and empty input returns no rows.
    """
    docs = select_texts(docs)
    sketches = materialize(sketch_documents(docs, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = materialize(_find_identical_shingle_sets(valid_sketches))
    groups = _cluster_documents(
        docs,
        join_sparse(valid_sketches, duplicates, ["doc_id"], "left_anti"),
        similarity,
    )

    duplicates = join_lookup(
        duplicates, groups.withColumnRenamed("doc_id", "original"), ["original"]
    )
    components = groups.unionByName(
        duplicates.selectExpr(
            "doc_id", "coalesce(component_id, original) AS component_id"
        )
    )
    components = components.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id")
    )
    labelled = sketches.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return labelled.withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by keeping the rows with the smallest id in each ``near_duplicate_groups`` group, with all columns."""
    duplicate_ids = materialize(
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return join_sparse(keyed_docs, duplicate_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each ``doc_id`` that has the same shingle set as a smaller id to the smallest such id (``original``)."""
    digest_counts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("count")
    )
    duplicate_digests = materialize(digest_counts.filter("count > 1"))
    duplicates = join_lookup(
        sketches.select("digest", "doc_id"),
        duplicate_digests,
        ["digest"],
        "inner",
        duplicate_digests,
    )
    return duplicates.filter("doc_id != original").select("doc_id", "original")


@frees_scratch
def _cluster_documents(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each sketched document that has a near duplicate."""
    profiles = _find_bucket_collisions(sketches)
    texts = materialize(
        join_sparse(
            docs, materialize(profiles.select("doc_id")), ["doc_id"], "left_semi"
        )
    )
    members = profiles.select(F.explode("buckets").alias("bucket"), "doc_id", "mates")
    labels = docs.limit(0).selectExpr("doc_id", "doc_id AS component")
    pivot_quotas = chain([0], (PIVOT_GROWTH**power for power in count(1)))
    for iteration in count(1):
        labelled_members = members.join(labels, "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )
        buckets = materialize(_find_unresolved_buckets(labelled_members))
        if buckets.isEmpty():
            break
        if iteration == 2:
            flagged_members = materialize(
                _rebucket_by_rare_passages(labelled_members, buckets, texts, similarity)
            )
            members = members.join(
                flagged_members.filter("NOT is_pivot"), "doc_id", "left_semi"
            )
        else:
            flagged_members = materialize(
                _with_pivots(labelled_members, buckets, next(pivot_quotas))
            )
            members = flagged_members.filter("NOT is_pivot").select(members.columns)
        pairs = materialize(_candidates(flagged_members, profiles, similarity))
        if not pairs.isEmpty():
            edges = _confirmed(pairs, texts, similarity)
            labels = connected_components(labels.union(edges)).toDF(
                "doc_id", "component"
            )

    component_ids = materialize(
        labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return join_lookup(labels, component_ids, ["component"]).select(
        "doc_id", "component_id"
    )


@frees_scratch
def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return sketches of documents that share a bucket, with only those ``buckets`` and their total size (``mates``)."""
    members = sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    per_document = join_sparse(members, shared_buckets, ["bucket"], "inner").groupBy(
        "doc_id"
    )
    colliding_docs = per_document.agg(
        F.collect_set("bucket").alias("buckets"), F.sum("count").alias("mates")
    )
    return colliding_docs.join(
        sketches.select("doc_id", "n_shingles", "parity"), "doc_id"
    )


def _find_unresolved_buckets(labelled_members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components.

    ``main`` is the bucket's largest component, and ``strays`` counts the members outside it. ``centre`` is the member
    with the most bucket collisions, which in a cluster of near duplicates is closest to the common text.
    """
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.max(F.struct("mates", "doc_id")).alias("centre")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("count"),
        F.max_by(
            "component",
            F.struct("size", -F.col("centre.mates"), F.bitwise_not("centre.doc_id")),
        ).alias("main"),
        (F.sum("size") - F.max("size")).alias("strays"),
        F.max("centre")["doc_id"].alias("centre"),
    )
    return buckets.filter("strays > 0")


def _with_pivots(
    labelled_members: DataFrame, buckets: DataFrame, quota: int
) -> DataFrame:
    """Return the members of unresolved buckets with an ``is_pivot`` flag.

    The pivots are each bucket's centre and a sample of about ``quota`` members outside its largest component.
    """
    is_sampled = (F.col("component") != F.col("main")) & (
        uniform("doc_id") * F.col("strays") < quota
    )
    return join_lookup(labelled_members, buckets, ["bucket"], "inner", buckets).select(
        *labelled_members.columns,
        "count",
        (is_sampled | (F.col("doc_id") == F.col("centre"))).alias("is_pivot"),
    )


def _rebucket_by_rare_passages(
    labelled_members: DataFrame,
    buckets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Rebucket the members of unresolved buckets by rare passage, flagging those with few candidates as pivots."""
    unresolved_docs = (
        join_lookup(labelled_members, buckets, ["bucket"], "left_semi", buckets)
        .select("doc_id", "component")
        .distinct()
    )
    num_candidates = F.sum("count").over(Window.partitionBy("doc_id"))
    members = rare_passage_buckets(
        join_sparse(texts, materialize(unresolved_docs), ["doc_id"], "inner"),
        similarity,
    )
    return members.withColumn(
        "is_pivot", num_candidates <= RARE_PASSAGE_CANDIDATE_THRESHOLD
    )


def _candidates(
    contest: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each pivot with its bucket's members from other components, pruning pairs that the sketches rule out."""
    num_shards = F.least(
        F.ceil(F.col("count") / MEMBERS_PER_SHARD),
        F.lit(get_shuffle_partitions(contest.sparkSession)),
    )
    member_sketches = contest.withColumn("shards", num_shards).join(
        profiles.select("doc_id", "n_shingles", "parity"), "doc_id"
    )
    members = member_sketches.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), "shards")
    )
    pivots = member_sketches.filter("is_pivot").withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    pairs = members.alias("member").join(pivots.alias("pivot"), ["bucket", "shard"])
    pairs = pairs.filter(
        "member.component != pivot.component AND NOT (member.is_pivot AND member.doc_id < pivot.doc_id)"
    )
    return (
        pairs.filter(_is_candidate_pair(similarity))
        .selectExpr("pivot.doc_id AS pivot", "member.doc_id AS member")
        .distinct()
    )


def _is_candidate_pair(similarity: SimilarityConfig) -> Column:
    """Return a predicate that is false only if shingle counts or parity sketches prove a pair is below the threshold."""
    member_size = F.col("member.n_shingles")
    pivot_size = F.col("pivot.n_shingles")
    parities = F.col("member.parity"), F.col("pivot.parity")
    min_length, max_length = (
        func(*map(F.size, parities)) for func in (F.least, F.greatest)
    )

    def is_within_threshold(distance: Column) -> Column:
        return distance * (100 + similarity.min_percent) <= (
            member_size + pivot_size
        ) * (100 - similarity.min_percent)

    def add_folded_bit_count(acc: Column, index: Column) -> Column:
        words = (
            F.coalesce(F.get(parity, offset), F.lit(0))
            for parity in parities
            for offset in (index, index + min_length)
        )
        return acc + F.bit_count(
            reduce(lambda left, right: left.bitwiseXOR(right), words)
        )

    # Most parity sketches have the minimum size, for which an unrolled sum is much faster than F.aggregate.
    bit_counts = (
        F.expr(f"bit_count(member.parity[{index}] ^ pivot.parity[{index}])")
        for index in range(PARITY_WORDS)
    )
    folded_distance = F.aggregate(
        F.sequence(F.lit(0), min_length - 1),
        F.lit(0).cast("long"),
        add_folded_bit_count,
    )
    hamming_distance = (
        F.when(max_length == PARITY_WORDS, reduce(operator.add, bit_counts))
        .when(max_length <= 2 * min_length, folded_distance)
        .otherwise(0)
    )
    return is_within_threshold(F.abs(member_size - pivot_size)) & is_within_threshold(
        hamming_distance
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, computed on the exact shingles rather than their hashes."""
    id_columns = pairs.columns

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.shingle_words)
        )

        def is_similar(*pair: pa.Scalar) -> bool:
            left, right = (get_shingles(text.as_py() or b"") for text in pair)
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= similarity.min_percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            mask = map(
                is_similar, *(batch[f"{id_column}_text"] for id_column in id_columns)
            )
            yield batch.select(id_columns).filter(pa.array(mask, pa.bool_()))

    pairs_with_text = pairs
    for id_column in id_columns:
        keyed_texts = texts.select(
            F.col("doc_id").alias(id_column),
            F.col("text").cast("binary").alias(f"{id_column}_text"),
        )
        candidate_texts, _ = split_by_bloom_filter(keyed_texts, pairs, [id_column])
        pairs_with_text = join_lookup(
            pairs_with_text,
            candidate_texts,
            [id_column],
            "inner",
            estimate_key_counts(pairs, [id_column]),
        )
    return pairs_with_text.mapInArrow(verify_pairs, pairs.schema)
