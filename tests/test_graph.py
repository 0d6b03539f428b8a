import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from spend_outlook.analysis.hierarchy import hierarchy_closure, hierarchy_cycles
from tests.samples import to_multiset, write_tables


def bfs_distances(edges):
    """Return the shortest path length for each reachable pair of units, using BFS from every unit."""
    adjacency = {}
    for root, member in edges:
        if root is not None and member is not None:
            adjacency.setdefault(root, set()).add(member)
            adjacency.setdefault(member, set())
    distances = {}
    for start in adjacency:
        frontier, distance = {start}, 0
        while frontier:
            distances.update({(start, unit): distance for unit in frontier})
            frontier = {
                member
                for unit in frontier
                for member in adjacency[unit]
                if (start, member) not in distances
            }
            distance += 1
    return distances


def make_cycle_edges(units):
    return list(zip(units, [*units[1:], units[0]], strict=True))


def tangle():
    """Build a graph with random edges, a deep chain, ascending and descending cycles, and cycles linked by paths."""
    rng = random.Random(3)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(150)]
    edges += [(unit, unit + 1) for unit in range(200, 240)]
    edges += make_cycle_edges(range(300, 330)) + make_cycle_edges(range(430, 400, -1))
    for start in range(500, 530, 3):
        edges += [
            *make_cycle_edges([start, start + 1]),
            (start + 1, start + 2),
            (start + 2, start + 3),
        ]
    return [*edges, *edges[:9], (900, 900), (901, None), (None, 902), (None, None)]


@pytest.mark.parametrize(
    "pairs",
    [tangle(), [(1, 2), (2, 3), (1, 3)], []],
    ids=["tangle", "no loop", "empty"],
)
def test_closure_and_cycles_match_bfs_reference(spark, tmp_path, pairs):
    distances = bfs_distances(pairs)
    tables_dir = write_tables(tmp_path, bu_hierarchy=pairs)
    assert to_multiset(hierarchy_closure(spark, tables_dir)) == to_multiset(
        (*pair, distance, pair in pairs) for pair, distance in distances.items()
    )

    components = {}
    for src, dst in distances:
        if (dst, src) in distances:
            components.setdefault(src, []).append(dst)
    expected = [
        (unit, min(component), len(component))
        for unit, component in components.items()
        if len(component) > 1
    ]
    assert to_multiset(hierarchy_cycles(spark, tables_dir)) == to_multiset(expected)


def test_large_cycle_converges_quickly_without_materializing_closure(
    spark, tmp_path, monkeypatch
):
    size = 2000
    row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        original_write(writer, path)
        row_counts.append(pq.read_table(path).num_rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    cycles_df = hierarchy_cycles(
        spark, write_tables(tmp_path, bu_hierarchy=make_cycle_edges(range(size, 0, -1)))
    )
    assert to_multiset(cycles_df) == to_multiset(
        (unit, 1, size) for unit in range(1, size + 1)
    )
    assert len(row_counts) < 40
    assert max(row_counts) <= 2 * size
