"""Remove boilerplate lines whose template recurs across documents, such as ``Posted by <*> on <*>``.

Lines are grouped in a fixed-depth tree, as in He et al., "Drain: An Online Log Parsing Approach with Fixed Depth
Tree" (2017): first by token count, then by leading tokens. Variable fields are identified from token frequencies
within each leaf, so the templates do not depend on input order. No Python UDFs are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.operators.columns import with_column_no_pushdown
from visitbook.operators.joins import join_lookup, join_sparse
from visitbook.workspace import frees_scratch, materialize

WILDCARD = "<*>"
# Email addresses, URLs and tokens containing a digit are variable fields regardless of position.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class TemplateRules:
    """Rules for classifying lines as boilerplate.

    Lines can share a template only if they have the same token count and the same first ``leading_tokens`` tokens. At
    least ``constant_percent`` percent of a line's tokens are kept as constants. A template is dropped once it occurs in
    ``min_documents`` distinct texts, so exact duplicates of a document do not trigger removal. With ``keep_first``,
    the document with the smallest id keeps its lines, as do its exact duplicates.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    constant_percent: int = 60
    keep_first: bool = False


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    count_as: str | None = None,
    min_words_left: int = 0,
) -> DataFrame:
    """Remove boilerplate lines from ``text``. ``count_as`` names an optional column for the number of lines removed.

    Lines are split on ``\\n``. Blank lines are always kept, and retained text is unchanged, regardless of length. Null
    text stays null. A row is dropped if it loses lines and fewer than ``min_words_left`` words remain. Duplicate rows
    are treated identically, as are rows with a null id. Other columns are preserved, and empty input returns no rows.
    """
    keyed_docs = docs.select(*_row_key(), F.struct("*").alias("row"))
    flagged = join_sparse(keyed_docs, _find_lines_to_drop(docs, rules), _ROW_KEY)
    is_changed = F.isnotnull("dropped")
    flagged = with_column_no_pushdown(
        flagged, "lines", F.when(is_changed, F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    cleaned = with_column_no_pushdown(
        flagged, "rest", F.when(is_changed, cleaned_text).otherwise(F.col("row.text"))
    )
    if min_words_left:
        cleaned = cleaned.filter(
            ~is_changed | F.col("rest").rlike(rf"\A(?:\s*+\S++){{{min_words_left}}}")
        )
    row = F.col("row").withField("text", F.col("rest"))
    if count_as:
        row = row.withField(
            count_as, F.when(is_changed, F.size("dropped")).otherwise(0).cast("long")
        )
    return cleaned.select(row.alias("row")).select("row.*")


@frees_scratch
def recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` removes and the number of distinct texts containing it."""
    lines = _get_lines_in_frequent_leaves(docs, rules)
    templates = _extract_templates(lines, rules)
    recurring = _find_recurring_templates(_with_template_ids(lines, templates), rules)
    return (
        templates.join(recurring, "template_id")
        .select("template", "n_documents")
        .distinct()
    )


def _row_key() -> list[Column]:
    return [
        F.expr(f"coalesce(bigint(doc_id), {(1 << 63) - 1}) AS doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


@frees_scratch
def _find_lines_to_drop(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the key of each row that has lines to remove, with the line indices in ``dropped``."""
    lines = _get_lines_in_frequent_leaves(docs, rules)
    lines = materialize(_with_template_ids(lines, _extract_templates(lines, rules)))
    recurring = materialize(_find_recurring_templates(lines, rules))
    lines_to_drop = join_lookup(lines, recurring, ["template_id"], "inner")
    if rules.keep_first:
        lines_to_drop = lines_to_drop.filter("text_hash != first_text")
    return lines_to_drop.groupBy(_ROW_KEY).agg(F.collect_set("number").alias("dropped"))


def _mask_variable_tokens(line: Column) -> Column:
    """Normalize whitespace and mask variable tokens with wildcards. Masking is skipped if no letter would remain."""
    normalized = F.trim(F.regexp_replace(line, r"\s+", " "))
    masked = F.regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, WILDCARD)
    is_plain = ~(
        line.contains("  ") | line.contains("://") | line.rlike(r"[\t-\r0-9@]")
    )
    return (
        F.when(is_plain, F.trim(line))
        .when(masked.rlike(r"\p{L}"), masked)
        .otherwise(normalized)
    )


@frees_scratch
def _get_lines_in_frequent_leaves(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return lines whose ``leaf`` is large enough for a template to recur, without shuffling other lines' text."""
    keyed_docs = docs.select(*_row_key(), "text")
    lines = keyed_docs.select(
        *_ROW_KEY, F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    lines = (
        with_column_no_pushdown(lines, "line", _mask_variable_tokens(F.col("raw")))
        .filter("line != ''")
        .drop("raw")
    )
    num_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    lines = lines.withColumn(
        "leaf",
        F.xxhash64(num_spaces, F.substring_index("line", " ", rules.leading_tokens)),
    )
    frequent_leaves = materialize(
        lines.groupBy("leaf").count().filter(F.col("count") >= rules.min_documents)
    )
    return join_sparse(lines, frequent_leaves, ["leaf"], "left_semi").withColumn(
        "line_id", F.xxhash64("line")
    )


@frees_scratch
def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Extract the ``template`` of each distinct line.

    A token's support is the number of distinct lines in the leaf that have it at the same position. Each line keeps
    its top ``constant_percent`` percent of tokens by support, including ties. The rest are replaced with wildcards.
    """
    distinct_lines = materialize(lines.select("leaf", "line_id", "line").distinct())
    tokens = distinct_lines.select(
        "leaf", "line_id", F.posexplode(F.split("line", " ")).alias("position", "token")
    )
    fields = tokens.select(
        "line_id", "position", F.xxhash64("leaf", "position", "token").alias("field")
    )
    shared_fields = materialize(fields.groupBy("field").count().filter("count > 1"))
    # Most tokens in prose occur only once per leaf and position, so avoid shuffling them again.
    per_line = join_sparse(fields, shared_fields, ["field"], "inner").groupBy("line_id")
    sorted_supports = F.sort_array(
        F.collect_list(F.struct("count", "position")), asc=False
    )
    line_stats = distinct_lines.join(
        per_line.agg(sorted_supports.alias("supports")), "line_id", "left"
    )

    line_stats = with_column_no_pushdown(line_stats, "tokens", F.split("line", " "))
    num_constants = F.ceil(
        F.size("tokens").cast("long") * rules.constant_percent / 100
    ).cast("int")
    line_stats = with_column_no_pushdown(
        line_stats, "needed", F.get("supports", num_constants - 1)["count"]
    )
    constant_positions = F.filter(
        "supports", lambda support: support["count"] >= F.col("needed")
    )["position"]
    template = F.when(F.isnull("needed"), F.col("line")).otherwise(
        _with_wildcards(F.col("tokens"), constant_positions)
    )
    templates = line_stats.select("line_id", "leaf", template.alias("template"))
    return templates.select(
        "line_id", "template", F.xxhash64("leaf", "template").alias("template_id")
    )


def _with_wildcards(tokens: Column, constant_positions: Column) -> Column:
    """Join the tokens into a line, with a wildcard at every position not in ``constant_positions``."""

    def with_position(position: Column, token: Column) -> Column:
        return F.struct(position.alias("position"), token.alias("token"))

    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size(tokens) - 1), constant_positions
    )
    constants = F.transform(
        constant_positions, lambda position: with_position(position, tokens[position])
    )
    wildcards = F.transform(
        variable_positions, lambda position: with_position(position, F.lit(WILDCARD))
    )
    return F.array_join(F.sort_array(F.concat(constants, wildcards))["token"], " ")


def _with_template_ids(lines: DataFrame, templates: DataFrame) -> DataFrame:
    return join_lookup(
        lines.select("line_id", *_ROW_KEY, "number"),
        templates.drop("template"),
        ["line_id"],
        "inner",
    )


def _find_recurring_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    per_text = lines.groupBy("template_id", "text_hash").agg(
        F.min("doc_id").alias("doc_id")
    )
    per_template = per_text.groupBy("template_id").agg(
        F.count("*").alias("n_documents"),
        F.min(F.struct(_ROW_KEY))["text_hash"].alias("first_text"),
    )
    return per_template.filter(F.col("n_documents") >= rules.min_documents)
