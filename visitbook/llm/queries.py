"""Queries that run the operators with production settings on the ``documents``, ``labels``, ``pages`` and
``embeddings`` tables in an input directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal, null_as_false
from visitbook.llm.alignment import Alignment, align_tokenizers
from visitbook.llm.collision_counting import (
    LshConfig,
    find_nearest_neighbours,
    compute_recall_by_query,
)
from visitbook.llm.corpus import read_quality_labels, read_table, select_texts
from visitbook.llm.line_templates import drop_template_lines
from visitbook.llm.mixing import MixConfig, sample_mix
from visitbook.llm.near_duplicates import near_duplicate_groups
from visitbook.llm.packing import chunk_documents, pack_documents, pack_chunks
from visitbook.llm.page_differencing import extract_main_text
from visitbook.llm.quality_classifier import train_classifier
from visitbook.llm.quality_rules import fit_quality_rules
from visitbook.llm.token_files import (
    read_token_files,
    write_packed_files,
    write_token_files,
)
from visitbook.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from visitbook.llm.top_k import top_k_search
from visitbook.llm.vectors import filter_finite_vectors, quantize
from visitbook.llm.whitening import (
    fit_whitening,
    load_whitening,
    scaled_square_distance,
)
from visitbook.workspace import resolve_output_folder, temporary_table

MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_share=1.5, max_copies=2)
NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
QUERY_STRIDE = 50
TOP_K = 5
NEIGHBOUR_QUERY_STRIDE = 100
NUM_NEIGHBOURS = 10
WHITENED_COMPONENTS = 16
# For whitening, a component x is quantized to a long: floor(QUANTIZATION_LEVELS_PER_UNIT * x) + QUANTIZATION_ZERO_POINT.
QUANTIZATION_LEVELS_PER_UNIT = 64
QUANTIZATION_ZERO_POINT = 1_000_000
_MAX_QUANTIZATION_LEVEL = float(1 << 62)


def packing_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Return the encoder (tokenizer and end-of-document token id) used for sequence packing."""
    return DocumentEncoder(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )


def _read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_finite_vectors(
        read_table(spark, input_dir, "embeddings").selectExpr(
            "vec_id", "embedding AS vector"
        )
    )


def _read_queries_and_vectors(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors = _read_embeddings(spark, input_dir).filter(
        F.exists("vector", lambda component: component != 0)
    )
    return vectors.filter(F.col("vec_id") % NEIGHBOUR_QUERY_STRIDE == 0), vectors


def _build_alignment(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None
) -> Alignment:
    paths = (
        get_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return align_tokenizers(read_table(spark, input_dir, "documents"), *paths)


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the document to keep in each group."""
    return near_duplicate_groups(read_table(spark, input_dir, "documents"))


def tokenized_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    output_path = resolve_output_folder(spark, output_dir).path
    encoder = DocumentEncoder(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_token_files(read_table(spark, input_dir, "documents"), encoder, output_path)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed 1,024-token sequences, with a checksum instead of its ids."""
    chunks = chunk_documents(
        read_table(spark, input_dir, "documents"), packing_encoder(tokenizer_dir)
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed, padded 1,024-token sequences with attention masks, and return the manifest."""
    encoder = packing_encoder(tokenizer_dir)
    sequences = pack_documents(read_table(spark, input_dir, "documents"), encoder)
    return write_packed_files(
        sequences, encoder, resolve_output_folder(spark, output_dir).path
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    return sample_mix(read_table(spark, input_dir, "documents"), MIX_CONFIG)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained without the labels of the ``held_out`` fold (1 of 5)."""
    docs = read_table(spark, input_dir, "documents")
    held_out = null_as_false(F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0)
    scores = train_classifier(
        docs, read_quality_labels(spark, input_dir).filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, input_dir, "pages"))


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by inner product after quantization."""
    vectors = _read_embeddings(spark, input_dir).withColumn(
        "vector", quantize("vector")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, TOP_K
    )


def documents_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and count the dropped lines per document."""
    return drop_template_lines(
        select_texts(read_table(spark, input_dir, "documents")),
        count_as="n_dropped_lines",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    docs = read_table(spark, input_dir, "documents")
    rule_results = fit_quality_rules(
        docs, read_quality_labels(spark, input_dir)
    ).assess(docs)
    return rule_results.drop("n_lines", "n_upper_words", "n_letter_words")


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return 16 whitened principal components per quantized embedding, fitted on the ``n`` distinct vectors.

    The result has one row per embedding and ``component``, with the embedding's ``deviation`` from the mean (``n``
    squared times its squared distance), the component's ``explained`` variance ratio and the model's
    ``identity_error``. Quantization levels are clamped to +/- 2 ** 62 to fit in a long. A deviation that overflows a
    long is null, and is returned as the decimal ``large_deviation`` instead if it has at most 38 digits.
    """

    def to_long(level: Column) -> Column:
        return (
            F.greatest(
                F.least(level, F.lit(_MAX_QUANTIZATION_LEVEL)),
                F.lit(-_MAX_QUANTIZATION_LEVEL),
            ).cast("long")
            + QUANTIZATION_ZERO_POINT
        )

    quantized = F.transform(quantize("vector", QUANTIZATION_LEVELS_PER_UNIT), to_long)
    vectors = _read_embeddings(spark, input_dir).withColumn("vector", quantized)
    with temporary_table(
        vectors.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    ) as distinct_vectors:
        whitening = fit_whitening(distinct_vectors, WHITENED_COMPONENTS)
        deviation, decimal_deviation = scaled_square_distance(
            distinct_vectors, whitening.count
        )
        identity_error = whitening.identity_error(distinct_vectors)
    whitened = whitening.transform(vectors).withColumn("deviation", deviation)
    whitened = whitened.withColumn(
        "large_deviation", F.when(F.isnull("deviation"), decimal_deviation)
    )
    # A non-outer explode would make Spark whiten every row twice, once just to check that the array is not empty.
    exploded_components = F.posexplode_outer("whitened").alias("place", "whitened")
    components = whitened.select(
        "vec_id", "deviation", "large_deviation", exploded_components
    )
    return components.filter(F.isnotnull("place")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        typed_literal(whitening.explained.tolist(), "array<double>")[
            F.col("place")
        ].alias("explained"),
        F.lit(identity_error).alias("identity_error"),
        "large_deviation",
    )


def save_whitening(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    components: int = WHITENED_COMPONENTS,
) -> DataFrame:
    """Fit and save a whitening model on the raw embeddings, and return each component's explained variance ratio."""
    whitening = fit_whitening(_read_embeddings(spark, input_dir), components)
    whitening.save(spark, model_dir)
    return spark.createDataFrame(
        enumerate(whitening.explained.tolist(), 1), "component int, explained double"
    )


def apply_whitening(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Whiten the embeddings with a saved model, returning ``vec_id`` and ``embedding`` for the search queries."""
    whitened = load_whitening(spark, model_dir).transform(
        _read_embeddings(spark, input_dir)
    )
    return whitened.selectExpr("vec_id", "whitened AS embedding")


def approximate_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by LSH collision counting, excluding zero vectors."""
    return find_nearest_neighbours(
        *_read_queries_and_vectors(spark, input_dir), NUM_NEIGHBOURS
    )


def neighbour_recall(
    spark: SparkSession, input_dir: str, projections: int = LshConfig.projections
) -> DataFrame:
    """Return the overall recall and the worst per-query recall of LSH collision counting."""
    per_query = compute_recall_by_query(
        *_read_queries_and_vectors(spark, input_dir),
        NUM_NEIGHBOURS,
        LshConfig(projections),
    )
    recall_exprs = (
        "sum(n_found) / sum(n_true) AS recall",
        "min(n_found / n_true) AS worst",
    )
    return per_query.selectExpr("count(*) AS queries", *recall_exprs)


def tokenizer_alignment(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level to SentencePiece alignment metrics, with a digest of its alignment groups."""
    alignment = _build_alignment(spark, input_dir, tokenizer_dir)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digests = alignment.groups().select("text_key", digest.alias("groups_sha256"))
    return alignment.per_document(alignment.measures().join(digests, "text_key"))


def vocabulary_map(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each SentencePiece id to the byte-level ids it overlaps in the documents, with weights that sum to 1."""
    return _build_alignment(spark, input_dir, tokenizer_dir).vocabulary_map()
