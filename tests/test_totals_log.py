"""The log of running totals: exact before, between and after compactions, also after a stop."""

import datetime as dt
import os

import pytest

from lineworks.streaming import totals_log
from lineworks.streaming.totals_log import TotalsLog

DAYS = [dt.date(2026, 10, d) for d in (1, 2, 3)]
BATCHES = [{"a": 2, "b": 1}, {"a": 1, "c": 5}, {"b": 4}]


def rows(log: TotalsLog) -> list[tuple]:
    return sorted(map(tuple, log.rows().collect()))


def add(spark, log: TotalsLog, i: int) -> None:
    log.add(spark.createDataFrame(list(BATCHES[i].items()), "word string, n long"), DAYS[i])


def test_totals_go_on_from_a_compaction(spark, tmp_path):
    log = TotalsLog(spark, str(tmp_path))
    log.compact()
    assert rows(log) == []
    add(spark, log, 0)
    add(spark, log, 1)
    assert len(rows(log)) == 4
    log.compact()
    assert rows(log) == [("a", DAYS[1], 3), ("b", DAYS[0], 1), ("c", DAYS[1], 5)]
    assert len([f for f in os.listdir(tmp_path) if not f.startswith(".")]) == 2
    again = TotalsLog(spark, str(tmp_path))
    add(spark, again, 2)
    again.compact()
    again.compact()
    assert rows(again) == [("a", DAYS[1], 3), ("b", DAYS[2], 5), ("c", DAYS[1], 5)]


def test_a_stopped_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    log = TotalsLog(spark, str(tmp_path))
    add(spark, log, 0)
    add(spark, log, 1)
    before = rows(log)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(totals_log, "append_table", stop)
        with pytest.raises(KeyboardInterrupt):
            log.compact()
    assert rows(log) == before
    log.compact()
    assert len(rows(log)) == 3
