"""Readers of the text formats: valid lines, every rejection reason, odd white space."""

from __future__ import annotations

from followgraph.sources.lines import (
    parse_count_lines, parse_edge_lines, parse_state_lines, seed_file_check,
)


def _lines(spark, texts, name="f"):
    return spark.createDataFrame(
        [(name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")


def _by_line(df, *cols):
    return {r["line_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_edge_lines(spark):
    texts = [
        "1,2,9",                       # extra field ignored
        " +007 ,\t-3\r",               # sign, leading zeros and ASCII white space
        "1", "1,", "", "  \t ",        # too short, empty field, blank
        "a,2", "1,x",                  # non-numeric fields
        "9223372036854775808,1",       # beyond 64 bits
        "9223372036854775807,1",       # the largest value
        "\ufeff5,6",                  # byte-order mark is not white space
        "1e3,2", "1;2", "\u0663,4",    # exponent, wrong separator, non-ASCII digit
    ]
    got = _by_line(parse_edge_lines(_lines(spark, texts)), "follower", "followed", "problem")
    assert got == {
        1: (1, 2, None),
        2: (7, -3, None),
        3: (None, None, "too_few_fields"),
        4: (None, None, "bad_followed"),
        5: (None, None, "blank"),
        6: (None, None, "blank"),
        7: (None, None, "bad_follower"),
        8: (None, None, "bad_followed"),
        9: (None, None, "bad_follower"),
        10: (9223372036854775807, 1, None),
        11: (None, None, "bad_follower"),
        12: (None, None, "bad_follower"),
        13: (None, None, "too_few_fields"),
        14: (None, None, "bad_follower"),
    }


def test_count_lines(spark):
    texts = ["5,2", "5,-4", "7\t3", "x,1", "1,2147483656"]
    got = _by_line(parse_count_lines(_lines(spark, texts)), "user_id", "followers", "problem")
    assert got == {
        1: (5, 2, None),
        2: (5, -4, None),
        3: (None, None, "too_few_fields"),
        4: (None, None, "bad_user"),
        5: (1, 2147483656, None),
    }


def test_state_lines(spark):
    texts = [
        "1 99999999 false 2:3:",
        "10 4 false :",
        "8 100000000 false NOTMODIFIED",
        "NOTMODIFIED 3 false :",
        "5  3 false 1:",               # doubled space makes an empty distance field
        "6 2 TRUE 7:x:",
        "6 2 true",
        "9 3 true 4:4: trailing",
        "11 3 yes 12:\r",              # a CR is part of the last piece
        "12 2 true 13::14",            # empty pieces are skipped
    ]
    got = _by_line(parse_state_lines(_lines(spark, texts)),
                   "node", "distance", "active", "neighbors", "problem")
    assert got == {
        1: (1, None, False, [2, 3], None),
        2: (10, 4, False, [], None),
        3: (8, None, False, [], None),
        4: (None, None, None, None, "marker_node"),
        5: (None, None, None, None, "bad_distance"),
        6: (None, None, None, None, "bad_neighbor"),
        7: (None, None, None, None, "too_few_fields"),
        8: (9, 3, True, [4, 4], None),
        9: (None, None, None, None, "bad_neighbor"),
        10: (12, 2, True, [13, 14], None),
    }


def test_seed_files(spark):
    rows = [("a", 1, "1"), ("a", 2, " 40 "), ("a", 3, "1"),
            ("b", 1, "3"), ("b", 2, ""),
            ("c", 2, "-5"), ("c", 1, "9223372036854775807")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r["file_name"]: (r["seeds"], r["k"], r["problem"]) for r in seed_file_check(lines).collect()}
    assert got == {
        "a": ([1, 40, 1], 2, None),
        "b": (None, None, "bad_line"),
        "c": ([9223372036854775807, -5], 2, None),
    }


def test_read_text_lines_numbers_each_file(spark, tmp_path):
    from followgraph.sources.lines import read_text_lines

    folder = tmp_path / "crawl"
    folder.mkdir()
    # Made-up crawl files: a final newline, a CR before LF, and a file without a final newline.
    (folder / "a.txt").write_bytes(b"1,2\n3,4\r\n\n5,6\n")
    (folder / "b.txt").write_bytes(b"7,8")
    rows = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"])
                  for r in read_text_lines(spark, str(folder)).collect())
    assert rows == [("a.txt", 1, "1,2"), ("a.txt", 2, "3,4\r"), ("a.txt", 3, ""),
                    ("a.txt", 4, "5,6"), ("b.txt", 1, "7,8")]
    parsed = {(r["line_no"], r["problem"]) for r in parse_edge_lines(read_text_lines(spark, str(folder)))
              .where("file_name like '%a.txt'").collect()}
    assert parsed == {(1, None), (2, None), (3, "blank"), (4, None)}


def test_large_files_are_read_in_splits(spark, tmp_path):
    from followgraph.sources.lines import read_text_lines

    path = tmp_path / "edges"
    path.write_text("".join(f"{i},{i + 1}\r\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = read_text_lines(spark, str(path), numbered=False)
        assert lines.rdd.getNumPartitions() > 1
        rows = parse_edge_lines(lines).select("follower", "followed", "problem").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == [(i, i + 1, None) for i in range(20_000)]
