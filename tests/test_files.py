from starhouse.sources.files import read_csv_by_name, read_lines, write_csv, write_lines


def test_csv_keeps_every_text(spark, scratch_dir):
    rows = [("a", ""), ("b", None), ("c", 'a"b,c'), ("d", "  padded\t "), ("e", "two\nlines"),
            ("f", "\\N"), ("g", "\\\\x"), ("h", "naïve 👍")]
    df = spark.createDataFrame(rows, "k string, v string")
    write_csv(df, f"{scratch_dir}/csv")
    back = read_csv_by_name(spark, f"{scratch_dir}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    write_csv(df.limit(1), f"{scratch_dir}/csv")
    assert read_csv_by_name(spark, f"{scratch_dir}/csv", df.schema).count() == 1


def test_lines_round_trip_byte_for_byte(spark, scratch_dir):
    rows = [("{\"a\": 1}  ",), ("",), ("{\"a\": ",), ("  ",)]
    df = spark.createDataFrame(rows, "line string")
    write_lines(df, f"{scratch_dir}/jsonl")
    assert sorted(r.line for r in read_lines(spark, f"{scratch_dir}/jsonl").collect()) == sorted(r[0] for r in rows)
