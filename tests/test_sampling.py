from starhouse.plans.sampling import first_lines


def test_first_lines_follow_file_and_line_order(spark):
    """Made-up lines of three files, delivered out of order."""
    rows = [("review", f"f{f}", n, 10 * f + n) for f in (2, 0, 1) for n in (3, 1, 2)] + [("tip", "a", 1, 99)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no long, line_id long")
    for n in (0, 1, 3, 5, 9, 20):
        got = sorted((r.file_name, r.line_no) for r in first_lines(lines, "review", n).collect())
        assert got == [(f"f{f}", line) for f in range(3) for line in (1, 2, 3)][:n]
