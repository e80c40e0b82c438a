"""Targets, times and the training order of a mix of sources."""

from collections import Counter

from pyspark.sql import functions as F

from tidepool.llm.mixture import by_position, mix_sources, training_order, training_time


def targets_by_rounds(sizes, weights, share, repeats):
    """Shares by weight; sources above their cap stop there and the excess is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, found = share * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] >= repeats * sizes[s]]
        if not full:
            return found | {s: level * weight[s] for s in free}
        for s in full:
            found[s] = repeats * sizes[s]
            left -= found[s]
        free -= set(full)
    return found


def test_sources_give_their_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 30)), ["hot", "hot", "hot", "a", "B", None, "é"][i % 7]) for i in range(3000)]
    rows += [(9000, "w " * 10_000, "long"), (9001, None, "a"), (9002, " \n", "empty"), (9003, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, buckets=8).collect()
    sizes, taken, longest = Counter(), Counter(), Counter()
    source = {row[0]: row[2] for row in rows}
    for row in mix:
        assert row.size == len((dict((r[0], r[1]) for r in rows[-4:]).get(row.doc_id, "w " * (1 + row.doc_id % 30)) or "").split())
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
        assert all(0 <= at <= 1 for at in row.positions)
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
        longest[source[row.doc_id]] = max(longest[source[row.doc_id]], row.size)
    targets = targets_by_rounds(sizes, (3, 1, 2), 1.5, 2)
    assert len(mix) == len(rows)
    for row in mix:
        assert abs(row.target - targets[source[row.doc_id]]) < 1e-6 * (1 + row.target)
        assert row.source_size == sizes[source[row.doc_id]]
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6 for s in sizes)
    assert sorted(mix) == sorted(mix_sources(docs.repartition(7), buckets=8).collect())


def test_times_invert_the_demand(spark):
    rows = [(slope, t / 10) for slope in (-1.0, -0.5, 0.0, 0.5, 1.0) for t in range(11)]
    demand = F.col("slope") * F.col("t") ** 2 + (1 - F.col("slope")) * F.col("t")
    found = spark.createDataFrame(rows, "slope double, t double").select("t", training_time(demand, F.col("slope")).alias("at"))
    assert all(abs(row.t - row["at"]) < 1e-6 for row in found.collect())


def test_training_order_repeats_documents(odd_documents):
    mix = by_position(mix_sources(odd_documents)).collect()
    order = training_order(odd_documents).collect()
    assert Counter(row.doc_id for row in order) == Counter({row.doc_id: len(row.positions) for row in mix if row.positions})
    assert [row.position_ for row in order] == sorted(row.position_ for row in order)
    assert mix_sources(odd_documents.limit(0)).count() == 0


def test_documents_without_an_id_of_their_own_are_kept(spark):
    rows = [(None, "a b c", None), (None, "d e", None), (1, "f g h", None), (1, "i", None), (2, "j k", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = training_order(docs, share=2.0).collect()
    assert Counter(row.text for row in order) == {row[1]: 2 for row in rows}
    assert len({row.position for row in order}) == 10
