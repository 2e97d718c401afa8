"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. See each stage's
operator for how it handles null, empty and very long texts, duplicate rows and empty tables. Ties are broken by the
smallest document id. The first four stages preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.llm.corpus import read_quality_labels, read_table
from visitbook.llm.line_templates import TemplateRules, drop_template_lines
from visitbook.llm.mixing import mix_documents
from visitbook.llm.near_duplicates import drop_near_duplicates
from visitbook.llm.packing import pack_documents
from visitbook.llm.quality_rules import QualityRules, fit_quality_rules
from visitbook.llm.queries import MIX_CONFIG, packing_encoder
from visitbook.workspace import frees_scratch, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return fit_quality_rules(docs, read_quality_labels(spark, sf_dir)).filter(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, then drop documents left too short.

    Keeping the first occurrence leaves one document intact in a large near-duplicate cluster. The others are reduced
    to fragments and dropped by the quality rules' minimum word count. ``n_chars`` is recomputed if present.
    """
    cleaned = drop_template_lines(
        docs, TemplateRules(keep_first=True), min_words_left=QualityRules.min_words
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the source weights. Upsampled copies keep their id."""
    return mix_documents(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return shuffled sequences of 1,024 little-endian 16-bit ``ids``, with their ``doc_ids`` and ``offsets``."""
    return pack_documents(docs, packing_encoder())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
