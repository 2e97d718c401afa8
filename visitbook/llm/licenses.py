"""Detect each file's licence from its own notice, falling back to the nearest ancestor folder's licence file.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors. No Python UDFs are used.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import (
    ColumnOrName,
    any_of,
    typed_literal,
    null_as_false,
)
from visitbook.llm.license_templates import FAMILY_NAMES, ALL_RIGHTS_RESERVED, TEMPLATES
from visitbook.operators.columns import with_column_no_pushdown
from visitbook.operators.joins import join_lookup, estimate_key_counts
from visitbook.workspace import materialize

MIN_COSINE = 0.6
UNRECOGNISED = "NOASSERTION"
# A passage is a candidate notice if it contains one of these keywords. Every template contains at least one.
LICENSE_KEYWORDS = ("licen", "copyright", "released", "reserved", "domain", "cc0")
# Match an explicit declaration of any licence, and a negated declaration through to the end of its clause.
_EXPLICIT_NOTICE_PATTERN = r"spdx-license-identifier|licen[cs]ed\s+under|(?:released|distributed)\s+under[^.]{1,80}licen[cs]e"
_NEGATION_PATTERN = r"(?:\bnot|n't|never|no longer)\s+(?:be\s+)?(?:licen[cs]ed|released|distributed)\s+under(?:[^.,;]++|\.\d)*+"
# Terms are words, numbers, clause counts (e.g. "3-clause") and full SPDX identifiers.
_TERM_PATTERN = r"(?<=identifier:\s{0,4})[\w.-]*\w|\d-clause|\p{L}+|\d+(?:\.\d+)?"
_LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``origin``, ``cosine`` and ``license_path``. ``origin`` is ``own`` (found
    in the file's text), ``inherited`` (from the licence file at ``license_path``) or ``none``, in which case
    ``license``, ``cosine`` and ``license_path`` are null. A licence file or explicit notice that matches no template
    yields ``NOASSERTION``, since its terms override those of ancestor folders. So does a negated notice. A notice
    matches a template only if it states the same licence family and version.

    The full text is scanned, regardless of length. If a file has several notices, or a folder several licence files,
    the one with the most matching text is chosen, with ties broken by name. Any licence takes precedence over a bare
    "all rights reserved". A null or empty text can only inherit a licence, and a null path cannot inherit. Rows with
    the same id and path are treated as one file. Other columns are ignored, and empty input returns no rows.
    """
    path_parts = F.filter(
        F.split(F.col("path").cast("string"), "/"), lambda part: ~part.isin("", ".")
    )
    files = files.select(
        F.struct("doc_id", "path").alias("file"),
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("folder"),
        null_as_false(F.col("path").rlike(_LICENSE_FILE_PATTERN)).alias(
            "is_license_file"
        ),
        F.col("text").cast("string"),
    )
    matches = materialize(
        _find_best_matches(
            _extract_candidate_passages(files, keywords), templates, min_cosine
        )
    )
    file_metadata = files.drop("text")
    fallback_match = F.when(F.col("is_license_file"), _build_unrecognised_match())
    own_match = F.coalesce("own", fallback_match).withField(
        "license_path", F.col("file.path")
    )
    scanned = file_metadata.join(matches, "file", "left").withColumn("own", own_match)

    declared_licenses = materialize(
        scanned.filter("is_license_file")
        .groupBy("folder")
        .agg(F.min("own").alias("inherited"))
    )
    folder_licenses = materialize(
        _resolve_folder_licenses(
            file_metadata.select("folder").distinct(), declared_licenses
        )
    )
    resolved = join_lookup(
        scanned,
        folder_licenses,
        ["folder"],
        counts=estimate_key_counts(file_metadata, ["folder"]),
    )
    origin = (
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    file_licenses = resolved.select(
        "file", F.coalesce("own", "inherited").alias("match"), origin.alias("origin")
    )
    return file_licenses.select(
        "file.*", "match.license", "origin", "match.cosine", "match.license_path"
    )


def _build_match(score: Column, license_name: Column, cosine: Column) -> Column:
    """Build a licence match struct. Higher-scoring matches sort first."""
    return F.struct(
        (-score).alias("order"),
        license_name.alias("license"),
        cosine.cast("double").alias("cosine"),
    )


def _build_unrecognised_match() -> Column:
    """Build a ``NOASSERTION`` match, which ranks below any licence but above a bare "all rights reserved" notice."""
    return _build_match(F.lit(0.0), F.lit(UNRECOGNISED), F.lit(None))


def _extract_candidate_passages(files: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Extract the comment blocks, paragraphs, lines, sentences and whole licence files that contain a keyword."""

    def has_keyword(text: Column) -> Column:
        return any_of(text.contains(keyword) for keyword in keywords)

    normalized = with_column_no_pushdown(files, "lowered", F.lower("text")).filter(
        has_keyword(F.col("lowered"))
    )
    normalized = with_column_no_pushdown(
        normalized,
        "lowered",
        F.regexp_replace("lowered", _NEGATION_PATTERN, "licensed under other terms"),
    )
    segments = [
        F.split("lowered", delimiter)
        for delimiter in (r"\n[ \t\r]*\n", r"\n[ \t\r#*/;-]*\n", r"\n", r"\n|(?<=\.) ")
    ]
    full_text = F.array(F.when(F.col("is_license_file"), F.col("lowered")))
    candidates = F.array_distinct(F.filter(F.concat(full_text, *segments), has_keyword))
    passages = normalized.select("file", F.explode(candidates).alias("text"))
    return passages.withColumn(
        "is_explicit", F.col("text").rlike(_EXPLICIT_NOTICE_PATTERN)
    )


def _with_term_frequencies(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``terms``, an array of each distinct ``term`` and its sublinear term frequency ``tf``.

    ``v2.0`` is normalized to ``2``. Terms are counted by run length in the sorted word array to avoid a shuffle.
    """
    normalized = F.regexp_replace(
        F.lower("text"), r"v(?=\d)|(?<=\d)\.0\b|\b(?:19|20)\d\d\b|-only|-or-later", " "
    )
    words = F.regexp_extract_all(
        F.replace(normalized, F.lit("licenc"), F.lit("licens")), F.lit(_TERM_PATTERN), 0
    )

    def get_run_end(word: Column, index: Column) -> Column:
        return F.when(~word.eqNullSafe(F.get("words", index + 1)), index + 1)

    def compute_term_frequency(run_end: Column, run_index: Column) -> Column:
        term_count = run_end - F.coalesce(F.get("ends", run_index - 1), F.lit(0))
        return F.struct(
            F.get("words", run_end - 1).alias("term"),
            (1 + F.log(term_count)).alias("tf"),
        )

    tokenized = with_column_no_pushdown(texts, "words", F.sort_array(words))
    tokenized = with_column_no_pushdown(
        tokenized, "ends", F.array_compact(F.transform("words", get_run_end))
    )
    return with_column_no_pushdown(
        tokenized, "terms", F.transform("ends", compute_term_frequency)
    ).drop("text", "words", "ends")


def _idf(doc_freq: Column, num_licenses: int) -> Column:
    """Compute inverse document frequency across licences. Out-of-vocabulary terms get the maximum weight."""
    return F.log1p(num_licenses / F.coalesce(doc_freq, F.lit(1)))


def _get_identifying_terms(name: str) -> list[str]:
    """Return the terms that distinguish similarly worded licences: the identifier, its numbers, and family names."""
    identifier = name.lower().removesuffix(".0")
    return [
        identifier,
        *re.findall(r"(?<=-)(?:\d-clause|[\d.]+)", identifier),
        *FAMILY_NAMES,
    ]


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], num_licenses: int
) -> DataFrame:
    """Build an inverted index from each ``term`` to its licence count (``holders``) and template postings (``uses``).

    Each posting has the term's L2-normalized weight (``unit``), whether a match requires the term (``is_needed``),
    and the template's number of required terms (``needed``).
    """
    entries = [
        {"license": name, "text": text, "identifying": _get_identifying_terms(name)}
        for name, text in templates
    ]
    entries_array = typed_literal(
        entries,
        "array<struct<license: string, text: string, identifying: array<string>>>",
    )
    texts = (
        spark.range(1)
        .select(F.posexplode(entries_array).alias("template", "entry"))
        .select("template", "entry.*")
    )
    terms = _with_term_frequencies(texts.coalesce(1)).select(
        "template", "license", "identifying", F.inline("terms")
    )
    terms = terms.withColumn(
        "is_needed", F.array_contains("identifying", F.col("term"))
    )
    terms = terms.withColumn(
        "holders", F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    weight = F.col("tf") * _idf(F.col("holders"), num_licenses)
    window = Window.partitionBy("template")
    unit_weight = weight / F.sqrt(F.sum(weight * weight).over(window))
    num_required = F.count_if("is_needed").over(window)
    posting = F.struct("template", "license", "unit", "is_needed", "needed")
    weighted_terms = terms.withColumns({"unit": unit_weight, "needed": num_required})
    return weighted_terms.groupBy("term", "holders").agg(
        F.collect_list(posting).alias("uses")
    )


def _build_candidate_vectors(
    passages: DataFrame, index: DataFrame, num_licenses: int, min_cosine: float
) -> DataFrame:
    """Return explicit or potentially matching passages with their ``norm`` and in-vocabulary weights (``known``)."""
    terms_by_doc_freq = index.groupBy("holders").agg(F.collect_list("term")).collect()

    def compute_tf_idf(entry: Column) -> Column:
        doc_freq = F.coalesce(
            *[
                F.when(entry.term.isin(terms), count)
                for count, terms in terms_by_doc_freq
            ],
            F.lit(None)
        )
        weight = entry.tf * _idf(doc_freq, num_licenses)
        return F.struct(entry.term.alias("term"), weight.alias("weight"))

    def sum_by(entries: ColumnOrName, value_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            entries, F.lit(0.0), lambda acc, entry: acc + value_fn(entry)
        )

    vocabulary = [term for _, terms in terms_by_doc_freq for term in terms]
    known_weights = F.transform(
        F.filter("terms", lambda entry: entry.term.isin(vocabulary)), compute_tf_idf
    )
    known_sum_sq = sum_by("known", lambda entry: entry.weight * entry.weight)
    oov_tf_sum_sq = sum_by(
        "terms",
        lambda entry: F.when(entry.term.isin(vocabulary), 0.0).otherwise(
            entry.tf * entry.tf
        ),
    )
    norm = F.sqrt(known_sum_sq + oov_tf_sum_sq * _idf(F.lit(None), num_licenses) ** 2)
    vectors = with_column_no_pushdown(
        with_column_no_pushdown(
            _with_term_frequencies(passages), "known", known_weights
        ),
        "norm",
        norm,
    )
    # The in-vocabulary norm divided by the full norm is an upper bound on cosine similarity to any template.
    return vectors.filter(
        F.col("is_explicit") | (F.sqrt(known_sum_sq) >= min_cosine * F.col("norm"))
    ).drop("terms")


def _find_best_matches(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the best match (``own``) for each ``file`` with an explicit notice or a passage that matches a template.

    Notices are deduplicated first, so each is scored once regardless of how many files contain it.
    """
    num_licenses = len({name for name, _ in templates})
    # The index is built from the caller's templates, so its size is independent of the number of files.
    index = materialize(
        _build_template_index(passages.sparkSession, templates, num_licenses)
    )
    vectors = _build_candidate_vectors(passages, index, num_licenses, min_cosine)
    vectors = materialize(vectors.withColumn("notice", F.xxhash64("norm", "known")))

    notices = vectors.groupBy("notice", "norm", "known").count()
    term_matches = notices.select("notice", "count", "norm", F.inline("known")).join(
        F.broadcast(index), "term"
    )
    per_template = term_matches.select("*", F.inline("uses")).groupBy(
        "notice", "count", "norm", "template", "license"
    )
    has_required_terms = (F.count_if("is_needed") == F.max("needed")).alias("agrees")
    dot_products = per_template.agg(
        F.sum(F.col("weight") * F.col("unit")).alias("dot"), has_required_terms
    ).filter("agrees")
    cosine = F.round(F.col("dot") / F.col("norm"), 6)
    score = F.when(F.col("license") == ALL_RIGHTS_RESERVED, -1.0).otherwise(
        F.round("dot", 6)
    )
    per_notice = dot_products.filter(cosine >= min_cosine).groupBy("notice", "count")
    best_matches = materialize(
        per_notice.agg(
            F.min(_build_match(score, F.col("license"), cosine)).alias("own")
        )
    )

    matches = join_lookup(
        vectors.select("file", "notice", "is_explicit"),
        best_matches,
        ["notice"],
        "left",
        best_matches,
    )
    matches = matches.withColumn(
        "own",
        F.coalesce("own", F.when(F.col("is_explicit"), _build_unrecognised_match())),
    )
    return (
        matches.filter(F.isnotnull("own"))
        .groupBy("file")
        .agg(F.min("own").alias("own"))
    )


def _resolve_folder_licenses(
    folders: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Resolve each ``folder`` to its own declared licence or its nearest ancestor's. The root is the empty string."""
    path_parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(path_parts))
    ancestor_paths = F.transform(
        depths, lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/")
    )
    ancestors = folders.filter("folder IS NOT NULL").select(
        "folder", F.posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    ancestor_licenses = join_lookup(
        ancestors,
        declared_licenses.withColumnRenamed("folder", "ancestor"),
        ["ancestor"],
        "inner",
    )
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("inherited", "depth").alias("inherited")
    )
