"""Pre-release checks that the list of withheld fields is effective and complete."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import null_as_false
from visitbook.functions.codes import CHECKBOX_SEPARATOR, field_of
from visitbook.functions.numbers import read_number
from visitbook.functions.text import is_filled, concat_non_blank
from visitbook.operators.columns import cells, name_at, union_by_name
from visitbook.operators.joins import flag_matching_keys
from visitbook.operators.profile import create_labels_table
from visitbook.plans.release.instruments import RELEASED_COLUMNS
from visitbook.protocol import MAX_OPEN_TIER_AGE
from visitbook.sources.tables import DATASETS, RELEASED_DATASETS, StudyTables

_MONTH_PATTERN = (
    "(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?|sep(?:t|tember)?|oct(?:ober)?"
    "|nov(?:ember)?|dec(?:ember)?)"
)
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_YEAR = r"(?:\d{4}|'?\d\d)"
_GAP = r"[^\p{L}\p{N}]"
# Exact date formats. Numeric dates may use any separator, as long as both separators are the same.
_DATE_PATTERNS = (
    rf"\d{{4}}(?<first>{_GAP})\d\d?\k<first>\d\d?",
    rf"\d\d?(?<second>{_GAP})\d\d?\k<second>\d{{4}}",
    r"\d\d?(?<third>[-/.])\d\d?\k<third>\d\d",
    r"(?<![\p{L}.])(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])",
    rf"\b{_MONTH_PATTERN}{_GAP}{{0,2}}{_DAY}{_GAP}{{1,2}}{_YEAR}",
    rf"{_DAY}(?: of)?{_GAP}{{0,2}}{_MONTH_PATTERN}{_GAP}{{0,3}}{_YEAR}",
    rf"\d{{4}}{_GAP}?{_MONTH_PATTERN}{_GAP}{{0,2}}{_DAY}",
)
_EXACT_DATE_PATTERN = rf"(?i)(?<!\d)(?:{'|'.join(_DATE_PATTERNS)})(?!\d)"

_AGE_COLUMN_PATTERN = re.compile(r"(^|_)age($|_)")
_NUMBER_PATTERN = r"(?<![\d.])(\d++(?:\.\d++)?+)"
# Patterns for an age in years. Each has a single capture group, which holds the number.
_AGE_PATTERNS = (
    rf"(?i)\b(?:aged?|turn(?:s|ed)?)(?: is| was| of)?[ :=]*{_NUMBER_PATTERN}(?! ?(?:months?|weeks?|days?)\b)",
    rf"(?i){_NUMBER_PATTERN}(?:st|nd|rd|th)?[ -]?(?:years?|yrs?|y[./]?o|birthday)\b",
)

# Words after which a capitalised word is most likely a person's name: titles, relatives and companions.
_NAME_PREFIX_PATTERN = (
    "by|examiner|called|named|name|dr|prof|mr|mrs|ms|miss|nurse"
    "|(?:grand|step|god)?(?:mother|father|parent|daughter|son|child|sister|brother)(?:-in-law)?|mom|mum|dad|grandma"
    "|grandpa|sibling|twin|aunt|uncle|cousin|niece|nephew|wife|husband|spouse|partner|fianc[eé]e?"
    "|(?:boy|girl)?friend|neighbou?r|guardian|caregiver|carer|teacher"
)
_PREFIXED_NAME_PATTERN = rf"\b(?i:{_NAME_PREFIX_PATTERN})[.,:]? +\(?\p{{Lu}}\p{{Ll}}"
_FULL_NAME_PATTERN = (
    r"(?<!\p{L})\p{Lu}[\p{Ll}\p{M}]++ (?:\p{Lu}\. )?\p{Lu}['’]?\p{Lu}?\p{Ll}"
)
_WORD_PATTERN = r"[\p{L}\p{M}]+"
# Shorter tokens are matched to examiner names case-sensitively, so that "An" does not flag every "an".
_MIN_CASE_INSENSITIVE_LENGTH = 3
_TITLES = ("dr", "jr", "md", "mr", "mrs", "ms", "phd", "prof", "sr")

_FINDING_LABELS = {
    "date_cells": "exact dates",
    "high_age_cells": "ages above 90",
    "name_cells": "names",
}


def _field_name() -> Column:
    return F.substring_index("column_name", CHECKBOX_SEPARATOR, 1).alias("field_name")


def release_policy_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the columns and cells that each withheld field removes. An ``unmatched`` field is probably misspelt."""
    tables = StudyTables(spark, input_dir)
    dataset_dfs = []
    for dataset in DATASETS:
        df = tables.dataset(dataset)
        names = tables.dictionary.withheld_columns(dataset, df.columns)
        columns_df = create_labels_table(spark, "column_name", names).withColumn(
            "is_column", F.lit(True)
        )
        non_blank_df = (
            cells(df, [], names)
            .filter(is_filled("value"))
            .selectExpr("column_name", "false AS is_column")
        )
        dataset_dfs.append(
            columns_df.unionByName(non_blank_df).withColumn("dataset", F.lit(dataset))
        )
    by_field = union_by_name(dataset_dfs).groupBy("dataset", _field_name())
    counts_df = by_field.agg(
        F.count_if("is_column").alias("matched_columns"),
        F.count_if(~F.col("is_column")).alias("filled_cells"),
    )
    withheld_df = (
        tables["data_dictionary"]
        .filter("withheld = 'y'")
        .select("dataset", "field_name")
    )
    audit_df = withheld_df.join(counts_df, withheld_df.columns, "left").fillna(0)
    return audit_df.withColumn("unmatched", F.expr("matched_columns = 0"))


def _get_open_tier_text(tables: StudyTables) -> dict[str, tuple[DataFrame, list[str]]]:
    """Map each dataset to its raw DataFrame and the string columns that would be published in the open tier."""
    sources = {name: tables.dataset(name) for name in RELEASED_DATASETS}
    sources |= {
        name: tables["test_records"].filter(F.col("source") == name)
        for name in ("cognitive", "task")
    }
    sources["battery_items"] = tables["battery_items"]
    open_text = {}
    for dataset, df in sources.items():
        released_columns = set(RELEASED_COLUMNS.get(dataset, df.columns))
        released_columns -= set(
            tables.dictionary.withheld_columns(dataset, released_columns)
        )
        open_text[dataset] = df, [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and name in released_columns
        ]
    return open_text


def _count_by_value(open_text: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Count each non-blank ``value`` per ``position``, the column's index across all datasets."""
    cell_dfs, offset = [], 0
    for df, names in open_text.values():
        cell_dfs.append(
            cells(df, [], names).select(
                (F.col("position") + offset).alias("position"), "value"
            )
        )
        offset += len(names)
    return (
        union_by_name(cell_dfs)
        .filter(is_filled("value"))
        .groupBy("position", "value")
        .count()
    )


def _tokenize(column_name: str) -> Column:
    def normalize_case(word: Column) -> Column:
        return F.when(F.length(word) < _MIN_CASE_INSENSITIVE_LENGTH, word).otherwise(
            F.lower(word)
        )

    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(column_name, F.lit(_WORD_PATTERN), 0), normalize_case
        )
    )


def _get_examiner_name_tokens(examiners_df: DataFrame) -> DataFrame:
    """Split examiner names into ``word`` tokens of any length. Drop titles, initials and particles unless alone."""
    names_df = examiners_df.distinct().select(_tokenize("examiner").alias("words"))
    word = F.col("word")
    is_stopword = F.lower(word).isin(*_TITLES) | word.rlike(
        r"\A(?:\p{Lu}|\p{Ll}{1,2})\z"
    )
    return names_df.withColumn("word", F.explode("words")).filter(
        ~is_stopword | (F.size("words") == 1)
    )


def _contains_high_age(text: Column) -> Column:
    ages = F.concat(
        *[F.regexp_extract_all(text, F.lit(pattern), 1) for pattern in _AGE_PATTERNS]
    )
    return F.exists(ages, lambda age: age.cast("double") > MAX_OPEN_TIER_AGE)


def _flag_identifiers(
    values_df: DataFrame, is_age: Column, is_note: Column, examiners_df: DataFrame
) -> DataFrame:
    """Return each value's ``position`` and ``count``, with a flag for each type of identifier."""
    value = F.col("value")
    flags = {
        "date_cells": value.rlike(_EXACT_DATE_PATTERN),
        "high_age_cells": null_as_false(
            is_age & (read_number(value) > MAX_OPEN_TIER_AGE)
        )
        | _contains_high_age(value),
        "name_cells": value.rlike(_PREFIXED_NAME_PATTERN)
        | (is_note & value.rlike(_FULL_NAME_PATTERN)),
    }
    flagged_df = values_df.withColumns({"value_id": F.md5(value), **flags})
    tokens_df = flagged_df.withColumn("word", F.explode_outer(_tokenize("value"))).drop(
        "value"
    )
    flagged_tokens_df = flag_matching_keys(
        tokens_df, _get_examiner_name_tokens(examiners_df), ["word"], "is_staff"
    )
    by_value = flagged_tokens_df.groupBy("position", "value_id", "count", *flags)
    return by_value.agg(F.max("is_staff").alias("is_staff")).withColumn(
        "name_cells", F.expr("name_cells OR is_staff")
    )


def open_tier_identifier_screen(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan all open-tier text for exact dates, ages above 90 and names, and propose fields to withhold.

    Returns one row per dataset and non-empty column, with counts only, so that the report leaks no identifiers. A name
    is an examiner's name, a capitalised word after a prefix such as "by" or "cousin", or two consecutive capitalised
    words in a notes field. All raw rows are scanned, since a row excluded from this release may be in the next. The
    patterns are evaluated once per distinct value.

    To apply a proposal, mark its dataset and field as withheld in the data dictionary.
    """
    tables = StudyTables(spark, input_dir)
    open_text = _get_open_tier_text(tables)
    datasets, columns = zip(
        *[
            (dataset, name)
            for dataset, (_, names) in open_text.items()
            for name in names
        ]
    )
    is_age = F.col("position").isin(
        [
            i
            for i, name in enumerate(columns)
            if _AGE_COLUMN_PATTERN.search(field_of(name))
        ]
    )
    note_fields = {
        (field.dataset, field.name)
        for field in tables.dictionary.fields
        if field.kind == "notes"
    }
    note_positions = [
        i
        for i, key in enumerate(zip(datasets, columns))
        if key in note_fields or "note" in key[1]
    ]
    is_note = F.col("position").isin(note_positions)
    flags_df = _flag_identifiers(
        _count_by_value(open_text),
        is_age,
        is_note,
        tables["test_records"].select("examiner"),
    )
    counts_df = flags_df.groupBy(
        name_at(datasets).alias("dataset"), name_at(columns).alias("column_name")
    ).agg(
        F.sum("count").alias("filled_cells"),
        *[
            F.sum(F.col(name).cast("int") * F.col("count")).alias(name)
            for name in _FINDING_LABELS
        ],
    )
    reason = concat_non_blank(
        ", ",
        *[F.when(F.col(name) > 0, label) for name, label in _FINDING_LABELS.items()],
    )
    proposal = F.isnotnull(reason).alias("withhold"), reason.alias("reason")
    return counts_df.select(
        "dataset",
        _field_name(),
        "column_name",
        "filled_cells",
        *_FINDING_LABELS,
        *proposal,
    )
