import pytest
from tidepool.operators.validation import parse_staff_lines

SCHEMA = "eid bigint, fname string, lname string, sal int, dept string"
# Six staff rows in the shape of a headerless staff export: row 105 has no
# department and row 106 no salary.
STAFF = [(101, "Ana", "Ito", 1000, "DPL"), (102, "Bo", "Kim", 2000, "MPL"), (103, "Cy", "Lee", 1500, "DPL"),
         (104, "Di", "Ng", 2000, "IPL"), (105, "Ed", "Oh", 2500, None), (106, "Fa", "Po", None, "MPL")]


def staff(spark, rows=STAFF):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def many_partitions(spark):
    """Keeps the small partitions of a test apart, as those of a large table would be."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_validation_rules(spark):
    # Made-up raw export lines covering each rejection rule.
    lines = [("f", 1, "101,Ana,Ito,1000,DPL"), ("f", 2, "105,Ed,Oh,2500"), ("f", 3, "106,Fa,Po,,MPL"),
             ("f", 4, "107,Gu,Qi,12.5,X,,,"), ("f", 5, " 108,Ha,Ra,10,X"), ("f", 6, "eid,fname,lname,sal,dept"),
             ("f", 7, ""), ("f", 8, "109,Io,Su,-3,X,Y"), ("f", 9, "99999999999999999999,a,b,1,X")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r.line_no: (r.reject_reason, r.sal) for r in parse_staff_lines(df).collect()}
    assert got[1] == (None, 1000.0) and got[4] == (None, 12.5)
    assert got[2][0] == "field_count" and got[7][0] == "field_count" and got[8][0] == "field_count"
    assert got[3][0] == "bad_number" and got[5][0] == "bad_number" and got[6][0] == "bad_number"
    assert got[9][0] == "bad_number"
