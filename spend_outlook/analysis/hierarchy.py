"""Integrity checks for the business unit hierarchy, and the cost impact of the issues found.

The roll-up uses only explicitly listed pairs. This module traverses them as edges of a directed graph, which may be
deep and may contain cycles. Each iteration is checkpointed to an intermediate table, so query plans stay short and
losing an executor recomputes at most part of one iteration.

The data can be skewed: one unit may have a third of all edges. Spark splits a skewed key when joining to a stored
table, but not when joining to an aggregate on that key, so per-unit results are materialized before joining to edges.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spend_outlook.analysis.rollup import is_receiving, own_totals, receiving_pairs
from spend_outlook.columns import exact_sum
from spend_outlook.settings import OPEN_MONTH, Source
from spend_outlook.sources import read_costs, read_table
from spend_outlook.storage import scratch_folder, temporary_folder

_PAIR_KEYS = ["root_bu_id", "bu_id"]
_PATHS_SCHEMA = "root_bu_id BIGINT, bu_id BIGINT, hops INT"


def hierarchy_audit(spark: SparkSession, tables: Source) -> DataFrame:
    """Find hierarchy pairs that drop or misattribute cost in the roll-up, with one row per pair and issue."""
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")

    unit_id = F.col("fo_business_unit_id")
    root = F.col("root_bu_id")
    member = F.col("bu_id")
    in_catalog = (F.col("is_all_bu") | is_receiving()).eqNullSafe(True)
    issues = F.array(
        F.when(root.isNull() | member.isNull(), "null_id"),
        F.when(F.col("pair_rows") > 1, "repeated"),
        F.when(root.isNotNull() & F.col("root_in_catalog").isNull(), "unlisted_root"),
        F.when(
            member.isNotNull() & F.col("member_is_listed").isNull(), "unlisted_member"
        ),
        F.when(~F.col("root_in_catalog"), "excluded_root"),
    )
    invalid_pairs = (
        hierarchy.groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("pair_rows"))
        .join(
            units.select(
                unit_id.alias("root_bu_id"), in_catalog.alias("root_in_catalog")
            ),
            "root_bu_id",
            "left",
        )
        .join(
            units.select(unit_id.alias("bu_id"), F.lit(True).alias("member_is_listed")),
            "bu_id",
            "left",
        )
        .select(F.explode(issues).alias("issue"), *_PAIR_KEYS, "pair_rows")
        .filter(F.col("issue").isNotNull())
    )
    return invalid_pairs.union(
        _missing_self_pairs(units, hierarchy).select(
            F.lit("no_self_pair"), *_PAIR_KEYS, F.lit(0)
        )
    )


def _missing_self_pairs(units: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the missing self pairs that receiving units need for the roll-up to include their own cost."""
    self_pairs = (
        hierarchy.filter(F.col("root_bu_id") == F.col("bu_id"))
        .select("bu_id")
        .distinct()
    )
    receiving_units = units.filter(is_receiving()).select(
        F.col("fo_business_unit_id").alias("bu_id")
    )
    return receiving_units.join(self_pairs, "bu_id", "left_anti").select(
        F.col("bu_id").alias("root_bu_id"), "bu_id"
    )


def hierarchy_closure(spark: SparkSession, tables: Source) -> DataFrame:
    """Compute the hierarchy's transitive closure, including self pairs, with the minimum hop count for each pair."""
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    self_pairs = (
        hierarchy.dropna()
        .withColumn("unit", F.explode(F.array(*_PAIR_KEYS)))
        .groupBy("unit")
        .agg(F.bool_or(F.col("root_bu_id") == F.col("bu_id")).alias("is_listed"))
        .select("unit", "unit", F.lit(0), "is_listed")
    )
    return (
        shortest_paths(hierarchy)
        .withColumn("is_listed", F.col("hops") == 1)
        .union(self_pairs)
    )


def missed_rollup_spend(
    spark: SparkSession, tables: Source, open_month: str = OPEN_MONTH
) -> DataFrame:
    """Compute the spend missing from each unit's roll-up because indirect members or its self pair are not listed."""
    charges = read_costs(spark, tables)
    units = read_table(spark, tables, "business_units")
    hierarchy = read_table(spark, tables, "bu_hierarchy")

    indirect_pairs = receiving_pairs(
        shortest_paths(hierarchy).filter(F.col("hops") > 1), units
    )
    return (
        own_totals(charges, open_month)
        .join(indirect_pairs.union(_missing_self_pairs(units, hierarchy)), "bu_id")
        .groupBy("csp", F.col("root_bu_id").alias("bu_id"), "month")
        .agg(
            F.count("*").alias("missed_members"),
            exact_sum(F.col("cost")).alias("missed_cost"),
        )
    )


def shortest_paths(hierarchy: DataFrame) -> DataFrame:
    """Compute the shortest path length (``hops``) from each unit to every other unit reachable from it.

    The search depth doubles each iteration, so depth d takes log2(d) iterations. Any shortest path longer than n hops
    starts with a shortest path of exactly n hops. Only those paths (the frontier) are extended, and new candidates are
    checked only against the known paths from the frontier's roots.
    """
    spark = hierarchy.sparkSession
    work_dir = scratch_folder(hierarchy.sparkSession, "chains")
    not_self_pair = F.col("root_bu_id") != F.col("bu_id")
    new_paths = hierarchy.filter(not_self_pair).distinct().withColumn("hops", F.lit(1))
    checkpoints = []
    depth = 1
    while True:
        checkpoints.append(f"{work_dir}/{depth}")
        new_paths.write.parquet(checkpoints[-1])
        known_paths = spark.read.schema(_PATHS_SCHEMA).parquet(*checkpoints)
        frontier = (
            spark.read.schema(_PATHS_SCHEMA)
            .parquet(checkpoints[-1])
            .filter(F.col("hops") == depth)
        )
        if frontier.isEmpty():
            return known_paths

        candidates = (
            frontier.select("root_bu_id", F.col("bu_id").alias("via"))
            .join(known_paths.withColumnRenamed("root_bu_id", "via"), "via")
            .filter(not_self_pair)
            .groupBy(*_PAIR_KEYS)
            .agg((F.min("hops") + depth).alias("hops"))
        )
        # In the first iteration every edge is on the frontier, so there is no need to filter by root.
        if depth > 1:
            frontier.select("root_bu_id").distinct().write.parquet(
                f"{work_dir}/roots-{depth}"
            )
            known_paths = known_paths.join(
                spark.read.schema("root_bu_id BIGINT").parquet(
                    f"{work_dir}/roots-{depth}"
                ),
                "root_bu_id",
            )
        new_paths = candidates.join(known_paths, _PAIR_KEYS, "left_anti")
        depth = 2 * depth


def hierarchy_cycles(spark: SparkSession, tables: Source) -> DataFrame:
    """Find the units (``bu_id``) that are in a cycle, with their group's lowest id (``group_id``) and size.

    Each group is a strongly connected component. Deriving them from the transitive closure would enumerate all pairs
    within each component, so this tracks two labels per unit instead: its minimum ancestor and minimum descendant. If
    both labels name the same unit, the labelled unit is in that unit's component. Members of a component share both
    labels, so edges between differently labelled units cannot be in a cycle; they are removed, and the search repeats
    on the remaining graph.
    """
    hierarchy = read_table(spark, tables, "bu_hierarchy")
    pairs = hierarchy.filter(F.col("root_bu_id") != F.col("bu_id")).distinct()
    output_path = scratch_folder(spark, "loops")

    # Hashing a 64-bit id is one-to-one. It randomizes node order, so no id assignment causes slow convergence.
    edges = pairs.select(
        F.xxhash64("root_bu_id").alias("upper"), F.xxhash64("bu_id").alias("lower")
    )
    assignments = [edges.toDF("node", "leader").limit(0)]
    with temporary_folder(spark, "loop-search") as work_dir:
        for iteration in count():
            edges = _prune_dangling_edges(edges, f"{work_dir}/links-{iteration}")
            if edges is None:
                break
            labels = _min_ancestor_and_descendant(
                edges, f"{work_dir}/labels-{iteration}"
            )
            assignments.append(
                labels.filter(F.col("above") == F.col("below")).select("node", "above")
            )
            unassigned = labels.filter(F.col("above") != F.col("below"))
            edges = (
                edges.join(unassigned.withColumnRenamed("node", "upper"), "upper")
                .join(
                    unassigned.withColumnRenamed("node", "lower"),
                    ["lower", "above", "below"],
                    "left_semi",
                )
                .select("upper", "lower")
            )

        id_lookup = pairs.select("bu_id", F.xxhash64("bu_id").alias("node")).distinct()
        members = reduce(DataFrame.union, assignments).join(id_lookup, "node")
        components = members.groupBy("leader").agg(
            F.min("bu_id").alias("group_id"), F.count("*").alias("group_size")
        )
        components.filter(F.col("group_size") > 1).write.parquet(f"{work_dir}/groups")
        cycle_members = members.join(spark.read.parquet(f"{work_dir}/groups"), "leader")
        cycle_members.select("bu_id", "group_id", "group_size").write.parquet(
            output_path
        )
    return spark.read.parquet(output_path)


def _prune_dangling_edges(edges: DataFrame, work_dir: str) -> DataFrame | None:
    """Prune the edges of source and sink nodes for as long as each iteration at least halves the edge count.

    Return ``None`` if no edges remain.
    """
    spark = edges.sparkSession
    prev_edge_count = float("inf")
    for iteration in count():
        edge_count = edges.count()
        if edge_count == 0:
            return None
        if 2 * edge_count > prev_edge_count:
            return edges
        prev_edge_count = edge_count

        endpoints = (
            edges.select("upper", F.lit(True))
            .union(edges.select("lower", F.lit(False)))
            .toDF("node", "leads")
        )
        nodes = endpoints.groupBy("node").agg(
            (F.min("leads") != F.max("leads")).alias("is_inner")
        )
        nodes.filter(F.col("is_inner")).select("node").write.parquet(
            f"{work_dir}/inner-{iteration}"
        )
        inner_nodes = spark.read.schema("node BIGINT").parquet(
            f"{work_dir}/inner-{iteration}"
        )
        inner_edges = edges.join(inner_nodes.toDF("upper"), "upper", "left_semi").join(
            inner_nodes.toDF("lower"), "lower", "left_semi"
        )
        inner_edges.write.parquet(f"{work_dir}/{iteration}")
        edges = spark.read.schema(inner_edges.schema).parquet(f"{work_dir}/{iteration}")


def _min_ancestor_and_descendant(edges: DataFrame, work_dir: str) -> DataFrame:
    """Label each ``node`` with its minimum ancestor (``above``) and descendant (``below``), including the node itself.

    Uses label propagation with pointer jumping: in each iteration, a node takes the minimum label among its neighbours
    and the node its current label points to. The number of iterations along a path is logarithmic in its length.
    """
    spark = edges.sparkSession
    upward = edges.select(F.lit(True), "lower", "upper")
    downward = edges.select(F.lit(False), "upper", "lower")
    neighbours = upward.union(downward).toDF("upward", "node", "asked")
    initial_labels = neighbours.groupBy("upward", "node").agg(
        F.least("node", F.min("asked")).alias("label")
    )
    initial_labels.write.parquet(f"{work_dir}/first")
    labels = spark.read.schema(initial_labels.schema).parquet(f"{work_dir}/first")
    for iteration in count():
        lookups = neighbours.union(labels.select("upward", "node", "label"))
        candidates = lookups.join(
            labels.select("upward", F.col("node").alias("asked"), "label"),
            ["upward", "asked"],
        )
        updated_labels = (
            candidates.select("upward", "node", "label", F.lit(None).alias("previous"))
            .union(labels.select("upward", "node", "label", "label"))
            .groupBy("upward", "node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("previous")).alias("changed"),
            )
        )
        updated_labels.write.parquet(f"{work_dir}/{iteration}")
        labels = spark.read.schema(updated_labels.schema).parquet(
            f"{work_dir}/{iteration}"
        )
        if labels.filter(F.col("changed")).isEmpty():
            break

    final_labels = labels.groupBy("node").agg(
        F.min(F.when(F.col("upward"), F.col("label"))).alias("above"),
        F.min(F.when(~F.col("upward"), F.col("label"))).alias("below"),
    )
    final_labels.write.parquet(f"{work_dir}/settled")
    return spark.read.schema(final_labels.schema).parquet(f"{work_dir}/settled")
