import random
import re

from tidepool.sources.files import read_text_lines


def test_one_file_is_numbered_by_many_tasks(spark, tmp_path):
    draw = random.Random(1)
    files = {}
    for name, size in (("long.txt", 4000), ("short.txt", 3), ("empty.txt", 0), ("ends.txt", 50)):
        ends = ["\n", "\r\n", "\r"] if name == "ends.txt" else ["\n"]
        files[name] = "".join("é \x0b "[:draw.randint(0, 4)] * draw.randint(0, 9) + draw.choice(ends) for _ in range(size))
        (tmp_path / name).write_bytes(files[name].encode())
    kept = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in kept:
            spark.conf.set(key, "5000")
        lines = read_text_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 1
        found = sorted((row.file_name.rsplit("/", 1)[1], row.line_no, row.value) for row in lines.collect())
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    expected = []
    for name, text in files.items():
        lines = re.split("\r\n|\r|\n", text)
        expected += [(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]
    assert found == sorted(expected)
