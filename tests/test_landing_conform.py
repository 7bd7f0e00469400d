from stockwave.operators.landing import landing_file_report, parse_reading_lines
from tests.helpers import bag, rows_of

LINES = "file_name string, line_no long, line string"


def test_landing_report_counts(spark):
    # Landed lines made up for the test.
    rows = [("warehouses/amounts/f.csv", 1, "﻿positionId,amount,eventTime"),
            ("warehouses/amounts/f.csv", 2, "1,2.0,3\r"), ("warehouses/amounts/f.csv", 2, "1,2.0,3\r"),
            ("warehouses/amounts/f.csv", 3, ""), ("warehouses/amounts/f.csv", 4, "1,2"),
            ("social/MESSAGE_DIR/g.csv", 1, "MESSAGE_ID,TXT"),
            ("social/MESSAGE_DIR/g.csv", 2, '5,"a, b"')]
    got = rows_of(landing_file_report(spark.createDataFrame(rows, LINES)))
    assert bag(got) == bag([("warehouses/amounts/f.csv", "amounts", 4, 1, 2, True, 1),
                            ("social/MESSAGE_DIR/g.csv", "MESSAGE_DIR", 2, 0, 1, False, 0)])


def test_reading_lines_valid_and_quarantined(spark):
    # Landed lines made up for the test.
    rows = [("a/f.csv", 1, "positionId,amount,eventTime"), ("a/f.csv", 2, " 07 ,1.50,9\r"),
            ("a/f.csv", 3, "1,1,5,9"), ("a/f.csv", 4, "positionId,amount,eventTime"),
            ("a/f.csv", 5, ""), ("a/f.csv", 6, "2,n/a,9"), ("a/f.csv", 7, "3,1e5,9"),
            ("a/f.csv", 8, "4,-.5,10")]
    valid, rejected = parse_reading_lines(spark.createDataFrame(rows, LINES))
    assert bag(rows_of(valid)) == bag([("a/f.csv", 2, 7, 1.5, 9), ("a/f.csv", 8, 4, -0.5, 10)])
    assert sorted(r[1] for r in rows_of(rejected)) == [3, 6, 7]


def test_line_numbers_survive_file_splits(spark, scratch):
    import os
    from stockwave.operators.landing import read_numbered_lines
    os.makedirs(f"{scratch}/w/a")
    expected = []
    for f in range(3):
        # Lines made up for the test: numbered text, blanks and CRLF endings.
        lines = [f"f{f},{i},{'x' * (i % 37)}" if i % 11 else "" for i in range(1, 400)]
        with open(f"{scratch}/w/a/file{f}.csv", "w", newline="") as out:
            out.write("\r\n".join(lines) + "\r\n")
        expected += [(f"w/a/file{f}.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_numbered_lines(spark, scratch, "w")
        assert df.rdd.getNumPartitions() > 3
        got = rows_of(df)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert bag(got) == bag(expected)
