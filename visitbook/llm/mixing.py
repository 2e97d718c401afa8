"""Mix sources to target weights using Pareto order sampling.

The method follows Rosén, "On Sampling with Probability Proportional to Size" (1997). Each document first gets one copy
for every full pass over its source that fits in the target. To fill the remaining word budget, a source's documents are
ranked by random odds divided by inclusion odds, and the prefix whose word count is closest to that budget is sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal, null_as_false, nulls_last_key
from visitbook.llm.corpus import uniform
from visitbook.llm.words import word_count
from visitbook.operators.groups import with_running_total
from visitbook.operators.joins import join_lookup
from visitbook.workspace import frees_scratch, materialize


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling parameters for a data mix. Sizes are measured in words.

    ``weights`` is either a mapping from source to weight (0 if omitted) or a sequence that is cycled over the sources
    in code point order, nulls last. A budget of ``total_share`` times the corpus size is allocated by weight. Each
    source is capped at ``max_copies`` times its own size, and the excess is redistributed to the others. A document's
    inclusion probability scales with its size to the power of ``size_exponent``.
    """

    weights: Mapping[str, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 2
    size_exponent: float = 0.5
    seed: int = 0


def sample_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``.

    Documents are never truncated, so a source deviates from its target by at most half a document. Null texts have
    size 0, and zero-size documents get only the guaranteed copies. A null source is treated as its own source.
    Sampling depends only on ids and sizes, so it is deterministic, and rows with the same id and size get the same
    result. Columns other than ``doc_id``, ``source`` and ``text`` are ignored, and empty input returns no rows.
    """
    sizes = materialize(_with_word_counts(docs).drop("row"))
    copy_counts = _with_copy_counts(sizes, _build_sampling_plan(sizes, recipe), recipe)
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Build the mixed corpus by repeating each row, with all its columns, as many times as ``sample_mix`` selects it."""
    sized = _with_word_counts(docs)
    copy_counts = _with_copy_counts(
        sized, _build_sampling_plan(materialize(sized.drop("row")), recipe), recipe
    )
    return copy_counts.selectExpr("row", "explode(array_repeat(0, copies))").select(
        "row.*"
    )


def _with_word_counts(docs: DataFrame) -> DataFrame:
    return docs.select(
        nulls_last_key(F.col("source").cast("string")).alias("source"),
        F.col("doc_id").cast("long"),
        word_count().alias("size"),
        F.struct("*").alias("row"),
    )


def _with_copy_counts(
    sized: DataFrame, plan: DataFrame, recipe: MixConfig
) -> DataFrame:
    is_sampled = null_as_false(
        (F.col("size") > 0) & (_pareto_rank(recipe) <= F.col("cutoff"))
    )
    docs_with_plan = join_lookup(sized, plan, ["source"], counts=plan)
    return docs_with_plan.withColumn(
        "copies", (F.col("certain") + is_sampled.cast("int")).cast("int")
    )


@frees_scratch
def _build_sampling_plan(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copy count (``certain``) and maximum sampled rank (``cutoff``)."""
    non_empty_docs = sized.filter("size > 0")
    sources = materialize(
        _with_scale(_with_targets(sized, recipe), non_empty_docs, recipe)
    )

    ranked = join_lookup(non_empty_docs, sources, ["source"], "inner", sources).filter(
        "wanted > 0"
    )
    ranked = ranked.select(
        "source", "size", "wanted", _pareto_rank(recipe).alias("rank")
    )
    sample = with_running_total(ranked, "source", "rank", F.col("size")).filter(
        "running - size / 2 <= wanted"
    )
    return sources.join(
        sample.groupBy("source").agg(F.max("rank").alias("cutoff")), "source", "left"
    )


def _pareto_rank(recipe: MixConfig) -> Column:
    """Return a document's sort key within its source. Documents with inclusion probability 1 sort first."""
    inclusion_prob = F.least(
        F.col("scale") * F.pow("size", recipe.size_exponent), F.lit(1.0)
    )
    random_value = uniform("doc_id", F.lit(recipe.seed))
    odds_ratio = F.try_divide(
        random_value * (1 - inclusion_prob), (1 - random_value) * inclusion_prob
    )
    return F.struct(
        odds_ratio.alias("odds_ratio"), random_value.alias("draw"), F.col("size")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        mapped_weight = F.try_element_at(
            typed_literal(dict(weights), "map<string, double>"), "source.value"
        )
        return sources.withColumn("weight", F.coalesce(mapped_weight, F.lit(0.0)))
    indexed_sources = with_running_total(
        sources.withColumn("corpus", F.lit(0)), "corpus", "source", F.lit(1)
    )
    weight = typed_literal(list(weights), "array<double>")[
        ((F.col("running") - 1) % len(weights)).cast("int")
    ]
    return indexed_sources.select(*sources.columns, weight.alias("weight"))


def _with_targets(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``certain``) and remaining words (``wanted``)."""
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    sources = materialize(_with_weights(sources, recipe.weights))
    weight = F.col("weight")
    max_words = recipe.max_copies * F.col("source_size")

    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = recipe.total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight

    targets = sources.withColumn(
        "target", F.least(weight * words_per_weight, max_words)
    )
    full_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return targets.withColumns(
        {
            "certain": full_copies,
            "wanted": F.col("target") - full_copies * F.col("source_size"),
        }
    )


def _with_scale(
    sources: DataFrame, non_empty_docs: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Add the ``scale`` at which inclusion probabilities, capped at 1, give an expected sample of ``wanted`` words.

    Each distinct size gives a candidate scale by assuming that all larger documents have probability 1. An incorrect
    assumption underestimates the scale, so the maximum candidate is the solution.
    """
    words_by_size = non_empty_docs.groupBy("source", "size").agg(
        F.sum("size").alias("words")
    )
    size_window = Window.partitionBy("source").orderBy("size")
    cumulative_totals = words_by_size.select(
        "source",
        F.sum("words").over(size_window).alias("words"),
        F.sum(F.col("words") * F.pow("size", recipe.size_exponent))
        .over(size_window)
        .alias("words_per_scale"),
    )
    scale = F.expr("max((wanted - (source_size - words)) / words_per_scale) AS scale")
    return (
        sources.join(cumulative_totals, "source", "left")
        .groupBy(sources.columns)
        .agg(scale)
    )
