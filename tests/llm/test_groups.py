"""Connected components and similar vectors against comparisons of all pairs."""

import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidepool.llm import components
from tidepool.llm import vectors as vectors_module
from tidepool.llm.components import connected_components
from tidepool.llm.simhash import close_fingerprints, simhash_groups
from tidepool.llm.vectors import similar_vectors


def smallest_reached(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(3)
    chain = list(zip(range(100, 140), range(101, 141)))
    links = chain + [(1, i) for i in range(2, 30)] + [(50, 51), (51, 52), (52, 50), (60, 60), (1, 2)]
    links += [(draw.randrange(200, 260), draw.randrange(200, 260)) for _ in range(40)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    ids = {i for link in links if link[0] != link[1] for i in link}
    assert {row.id: row.component for row in found} == smallest_reached(ids, [x for x in links if x[0] != x[1]])
    assert len(found) == len(ids)


def test_estimated_size_does_not_grow_with_the_rounds(spark, capsys):
    places = random.Random(4).sample(range(1000), 200)
    found = connected_components(spark.createDataFrame(list(zip(places, places[1:])), "a long, b long"))
    found.explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "E+" not in plan
    assert {row.component for row in found.collect()} == {min(places)}


def test_versions_of_a_page_are_one_group_whose_links_have_a_known_size(spark, monkeypatch):
    sizes = []
    step = components._to_smallest

    def told(links, larger):
        if larger:
            sizes.append(int(links._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        return step(links, larger)

    monkeypatch.setattr(components, "_to_smallest", told)
    draw = random.Random(7)
    words = [str(draw.randrange(10**6)) for _ in range(600)]
    rows = []
    for key in draw.sample(range(1000), 150):
        words[draw.randrange(600)] = str(draw.randrange(10**6))
        rows.append((key, " ".join(words)))
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {row.doc_id: int(row.fingerprint, 16) for row in found}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {row.doc_id: row.component_id for row in found} == smallest_reached(prints, links)
    assert len(sizes) > 2 and max(sizes[1:]) < 10**6


def test_fingerprints_are_compared_without_a_broadcast(spark, capsys):
    some = spark.range(300).select(F.xxhash64("id").alias("bits"))
    prints = some.union(some.select(F.col("bits").bitwiseXOR(F.lit(1 << 40 | 5)))).distinct()
    pairs = close_fingerprints(prints, 3)
    bits = [row.bits for row in prints.collect()]
    near = {(a, b) for a in bits for b in bits if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert len(near) >= 300 and sorted(map(tuple, pairs.collect())) == sorted(near)
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("tile", [8192, 25])
def test_similar_vectors_equal_all_pairs(spark, tile):
    draw = random.Random(5)
    vectors = [[draw.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    vectors += [[x + draw.gauss(0, 0.15) for x in vectors[i % 6]] for i in range(50)]
    vectors += [vectors[0]] * 20 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [math.nan], [1.0] * 15 + [math.inf], [1.0] * 3]
    rows = list(enumerate(vectors + odd))
    draw.shuffle(rows)
    found = similar_vectors(spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, n_links string"), tile=tile).collect()
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))
    links = [(i, j) for i in range(len(vectors)) for j in range(i) if cosine(vectors[i], vectors[j]) >= 0.95]
    group = smallest_reached(range(len(rows)), links)
    assert {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found} == {
        i: (sum(i in link for link in links), group[i], group[i] == i) for i in range(len(rows))}


def test_tiles_within_reach_are_paired_once():
    draw = random.Random(8)
    for _ in range(50):
        cuts = sorted(draw.random() for _ in range(24))
        edges = [Row(slice=2 * i, rows=draw.choice([1, 9, 10, 35]), low=cuts[2 * i], high=cuts[2 * i + 1]) for i in range(12)]
        near = vectors_module._near_tiles(edges, 10, 0.2)
        tiles = {start + i: (edge, first, last) for edge, (_, start, parts, first, last) in zip(edges, near) for i in range(parts)}
        assert len(tiles) == sum(math.ceil(edge.rows / 10) for edge in edges)
        for a, (one, _, last) in tiles.items():
            for b, (other, first, _) in tiles.items():
                if a < b:
                    assert (b <= last) == (a >= first) == (other.low <= one.high + 0.2)


def test_copies_and_ties_stay_in_small_groups(spark, monkeypatch):
    compare = vectors_module._tile_links

    def bounded(least, lead, width, table):
        assert table.num_rows <= 160, table.num_rows
        return compare(least, lead, width, table)

    monkeypatch.setattr(vectors_module, "_tile_links", bounded)
    draw = random.Random(6)
    # All but the copies are 0 along the first axis.
    rows = [[1.0] + [0.0] * 15] * 400 + [[0.0] + [draw.gauss(0, 1) for _ in range(15)] for _ in range(300)]
    found = similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"), tile=40).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {i: (399, 0) if i < 400 else (0, i) for i in range(700)}


def test_every_width_is_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.1]), (5, [2.0, 0.0, 0.0]), (6, [1.0])]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(row.n_links, row.component_id) for row in found] == [(1, 1), (1, 1), (2, 3), (2, 3), (2, 3), (0, 6)]


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in similar_vectors(rows).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert similar_vectors(rows.limit(0)).count() == 0


def test_repeated_ids_keep_one_row_for_each_vector(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (3, None)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((row.vec_id, row.n_links, row.component_id) for row in found) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3), (3, 0, 3)]
