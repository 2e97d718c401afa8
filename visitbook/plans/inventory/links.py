"""Record linkage between ids: aliases of the same person and members of the same family."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.text import tidy, trim_whitespace
from visitbook.operators.columns import union_by_name
from visitbook.operators.components import connected_components
from visitbook.operators.joins import join_lookup, estimate_key_counts
from visitbook.plans.inventory.roster import build_combined_roster
from visitbook.protocol import ADULT, ID_PREFIXES, YOUTH
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize, materialize_if_large, guard_broadcast

# Person and family nodes share one graph, so they are prefixed to prevent id collisions.
_PERSON, _FAMILY = "p:", "f:"


def _load_alias_pairs(tables: StudyTables) -> DataFrame:
    """Load and trim the manually maintained id pairs, excluding those with a ``not_alias`` correction."""
    pairs = tables.crosswalk("alias").select(
        trim_whitespace("left_id").alias("left_id"),
        trim_whitespace("right_id").alias("right_id"),
    )
    excluded_ids = materialize_if_large(
        tables.corrections("not_alias").select("subject").distinct()
    )
    valid_pairs = pairs
    for id_column in pairs.columns:
        valid_pairs = join_lookup(
            valid_pairs,
            excluded_ids.toDF(id_column),
            [id_column],
            "left_anti",
            estimate_key_counts(pairs, [id_column]),
        )
    return valid_pairs


def get_cross_study_aliases(tables: StudyTables) -> DataFrame:
    """Return distinct ``adult_id`` and ``youth_id`` pairs. ``youth_id`` is null if a pair has no youth-study id."""

    def get_study_id(study: str) -> Column:
        candidates = F.col("right_id"), F.col("left_id")
        return F.coalesce(
            *[
                F.when(candidate.contains(ID_PREFIXES[study]), candidate)
                for candidate in candidates
            ]
        )

    aliases = _load_alias_pairs(tables).select(
        get_study_id(ADULT).alias("adult_id"), get_study_id(YOUTH).alias("youth_id")
    )
    return aliases.filter(F.isnotnull("adult_id")).distinct()


def with_alias(
    df: DataFrame, tables: StudyTables, id_column: str, study: str, output_column: str
) -> DataFrame:
    """Add the person's minimum id in the other study as ``output_column``. ``id_column`` is their id in ``study``."""
    source_column, target_column = (
        ("adult_id", "youth_id") if study == ADULT else ("youth_id", "adult_id")
    )
    aliases = (
        get_cross_study_aliases(tables)
        .groupBy(F.col(source_column).alias(id_column))
        .agg(F.min(target_column).alias(output_column))
    )
    return join_lookup(df, materialize_if_large(aliases), [id_column])


def _load_family_entries(tables: StudyTables) -> DataFrame:
    entries = tables.crosswalk("family")
    return entries.select(
        tidy("left_id").alias("pseudo_guid"), tidy("right_id").alias("family_id")
    ).dropna()


def with_family(roster: DataFrame, tables: StudyTables) -> DataFrame:
    """Add each subject's minimum ``family_id`` and the number of distinct ``families`` the subject maps to."""
    per_person = _load_family_entries(tables).groupBy("pseudo_guid")
    families = per_person.agg(
        F.min("family_id").alias("family_id"),
        F.count_distinct("family_id").alias("families"),
    )
    return join_lookup(roster, families, ["pseudo_guid"]).fillna({"families": 0})


def alias_crosswalk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map adult ids to the same person's id in the youth study. ``youth_ids`` above 1 indicates a conflict."""
    aliases = materialize_if_large(
        get_cross_study_aliases(StudyTables(spark, input_dir))
    )
    return join_lookup(
        aliases,
        aliases.groupBy("adult_id").agg(F.count("youth_id").alias("youth_ids")),
        ["adult_id"],
    )


def family_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one family id per subject, the family's size, and the number of families the subject maps to."""
    tables = StudyTables(spark, input_dir)
    subjects = materialize(
        with_family(build_combined_roster(tables), tables).select(
            "subject", "family_id", "families"
        )
    )
    family_sizes = subjects.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return join_lookup(subjects, family_sizes, ["family_id"]).select(
        *subjects.columns, "family_size"
    )


def person_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of the alias graph and assign each component's minimum id as ``person_id``."""
    edges = _load_alias_pairs(StudyTables(spark, input_dir)).filter(
        "left_id != '' AND right_id != ''"
    )
    nodes = connected_components(edges)
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("id_count")
    )
    return join_lookup(nodes, clusters, ["component"]).selectExpr(
        "node AS id", "person_id", "id_count"
    )


def family_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster subjects connected by parents, aliases or family ids. ``family_ids`` above 1 indicates a split family."""
    tables = StudyTables(spark, input_dir)
    roster = materialize(
        build_combined_roster(tables).select("subject", "parent_at_v1", "pseudo_guid")
    )

    def make_node_id(prefix: str, id_column: str) -> Column:
        return F.concat(F.lit(prefix), F.col(id_column))

    def build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
        return df.select(src.alias("one"), dst.alias("other")).dropna()

    # Linking every subject to each family of its pseudo_guid would be quadratic when many share a pseudo_guid.
    # Linking both subjects and families to its minimum family id (the anchor) yields the same components.
    family_entries = _load_family_entries(tables)
    min_family_ids = family_entries.groupBy("pseudo_guid").agg(
        F.min("family_id").alias("anchor")
    )
    anchors = materialize_if_large(
        min_family_ids.join(
            guard_broadcast(roster.select("pseudo_guid").distinct()), "pseudo_guid"
        )
    )
    anchor_node = make_node_id(_FAMILY, "anchor")
    aliases = _load_alias_pairs(tables).filter("left_id != '' AND right_id != ''")
    edges = union_by_name(
        [
            build_edges(
                aliases,
                make_node_id(_PERSON, "left_id"),
                make_node_id(_PERSON, "right_id"),
            ),
            build_edges(
                roster,
                make_node_id(_PERSON, "subject"),
                make_node_id(_PERSON, "parent_at_v1"),
            ),
            build_edges(
                join_lookup(roster, anchors, ["pseudo_guid"], "inner"),
                make_node_id(_PERSON, "subject"),
                anchor_node,
            ),
            build_edges(
                join_lookup(family_entries, anchors, ["pseudo_guid"], "inner"),
                make_node_id(_FAMILY, "family_id"),
                anchor_node,
            ),
        ]
    )
    subjects = roster.select("subject", make_node_id(_PERSON, "subject").alias("node"))
    nodes = connected_components(edges).join(subjects, "node", "full")
    nodes = materialize_if_large(
        nodes.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("subject").alias("cluster_id"),
        F.count("subject").alias("members"),
        F.count_if(F.col("node").startswith(_FAMILY)).alias("family_ids"),
    )
    clustered = join_lookup(
        nodes.filter(F.isnotnull("subject")), clusters, ["component"]
    )
    return clustered.select("subject", "cluster_id", "members", "family_ids")
