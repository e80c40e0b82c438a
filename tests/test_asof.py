"""As-of joins against a plain search, with any width of chunks."""

import random

from tidepool.operators.asof import with_latest


def test_latest_update_before_each_row(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([1, 2, None]), draw.randrange(60), i) for i in range(300)]
    updates = [(draw.choice(["a", "b", None]), draw.choice([1, None]), draw.randrange(60), draw.choice([*range(9), None]))
               for _ in range(60)]
    frames = (spark.createDataFrame(rows, "app string, stage int, pos long, note int"),
              spark.createDataFrame(updates, "app string, stage int, pos long, job int"))

    def latest(app, stage, pos):
        earlier = [(at, job) for a, s, at, job in updates if None not in (a, s, job) and (a, s) == (app, stage) and at < pos]
        return max(earlier)[1] if earlier else None

    expected = sorted((note, latest(app, stage, pos)) for app, stage, pos, note in rows)
    for bits in (0, 3, 20):
        found = with_latest(*frames, ["app", "stage"], "pos", "job", bits)
        assert found.columns == ["app", "stage", "pos", "note", "job"]
        assert sorted((row.note, row.job) for row in found.collect()) == expected


def test_one_stage_listed_by_many_jobs(spark):
    starts = spark.range(100_000).selectExpr("'a' AS app", "id * 2 AS pos", "id AS job")
    ends = spark.range(100_000).selectExpr("'a' AS app", "id * 2 + 1 AS pos")
    found = with_latest(ends, starts, ["app"], "pos", "job", 12)
    assert found.where("job = pos div 2").count() == found.count() == 100_000
