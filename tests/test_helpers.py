from tidepool.sinks.preview import preview
from tidepool.sources.files import pairs_table, read_text_lines, rename_columns


def test_text_lines_and_pairs(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first\n\nthird\n")
    rows = sorted((r.line_no, r.value) for r in read_text_lines(spark, str(tmp_path)).collect())
    assert rows == [(1, "first"), (2, ""), (3, "third")]
    # Made-up phone models and release years.
    pairs = pairs_table(spark, [("Kite", "2019"), ("Rook", None)])
    assert pairs.count() == 2
    named = rename_columns(spark.createDataFrame([(1, "a")], "_c0 int, _c1 string"), ["eid", "fname"])
    assert named.columns == ["eid", "fname"]
    tree, head, sizes = preview(pairs, 1)
    assert "key" in tree and head.count() == 1 and sum(r.rows for r in sizes.collect()) == 2
