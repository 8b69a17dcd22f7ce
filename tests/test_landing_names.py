from lineworks.streaming import incremental


def test_any_file_name_loads_with_true_offsets_and_once(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    names = ["50% off.txt", "a%20b.txt", "a[1].txt", "x{1}.txt", "a+b c.txt"]
    for name in names:
        (landing / name).write_bytes(b"one\r\ntwo\n")
    assert incremental.ingest_new_files(spark, str(landing), table) == len(names)
    rows = sorted((r["path"], r["offset"], r["line"]) for r in incremental.read_ingested(spark, table).collect())
    assert rows == sorted((f"/{n}", o, t) for n in names for o, t in ((0, "one\r"), (5, "two")))
    assert incremental.ingest_new_files(spark, str(landing), table) == 0
