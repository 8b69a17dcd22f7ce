"""Listing jobs on a made-up listing with a late file, a repeated listing row and an unknown size."""

from lineworks.plans import landing
from tests.helpers import ts, write_empty_tables, write_lines_table, write_listing


def test_late_files_and_their_lines(spark, tmp_base):
    write_empty_tables(spark, tmp_base)
    write_lines_table(spark, tmp_base, "prose_lines", ["a b\nc\n", "d\n"], first_id=1)
    late = (1, "/landing/prose/1.txt", "prose", 6, ts("2026-10-01 00:00:00"), ts("2026-10-03 12:00:00.5"))
    on_time = (2, "/landing/prose/2.txt", "prose", None, ts("2026-10-02 00:00:00"), ts("2026-10-02 00:05:00"))
    write_listing(spark, tmp_base, [late, late, on_time])
    got = [tuple(r) for r in landing.late_files(spark, tmp_base).select("file_id", "delay_seconds").collect()]
    assert got == [(1, 2 * 86400 + 12 * 3600)]
    got = [tuple(r) for r in landing.late_file_lines(spark, tmp_base).collect()]
    assert got == [("prose", ts("2026-10-03").date(), 1, 2)]
    stats = sorted(tuple(r) for r in landing.daily_landing_stats(spark, tmp_base).collect())
    assert stats == [("prose", ts("2026-10-02").date(), 1, 0, 1), ("prose", ts("2026-10-03").date(), 1, 6, 0)]
    checks = {r.file_id: (r.lines, r.bytes, r.size_ok) for r in landing.file_line_counts(spark, tmp_base).collect()}
    assert checks == {1: (2, 6, True), 2: (1, 2, None)}
