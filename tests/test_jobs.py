"""The file-to-file jobs on small made-up files, compared byte for byte with their outputs."""

import glob
import os

import pytest
from pyspark.sql.utils import AnalysisException

from lineworks import jobs


def put(folder, files):
    os.makedirs(folder, exist_ok=True)
    for i, text in enumerate(files):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def read_out(folder):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_word_count_job(spark, tmp_path):
    src = put(str(tmp_path / "in"), ["to be\tor  not\n\n to be,\n", "To\fbe\r\nx\u000by p\u00a0q"])
    out = str(tmp_path / "out")
    jobs.word_count_job(spark, src, out)
    assert read_out(out) == "To\t1\nbe\t2\nbe,\t1\nnot\t1\nor\t1\np\u00a0q\t1\nto\t2\nx\u000by\t1\n"
    with pytest.raises(AnalysisException):
        jobs.word_count_job(spark, src, out)


def test_dedup_job(spark, tmp_path):
    src = put(str(tmp_path / "in"), ["b 1\na 1\n\nb 1\n", "a 1 \nA 1\n\na 1\n"])
    jobs.dedup_job(spark, src, str(tmp_path / "out"))
    assert read_out(str(tmp_path / "out")) == "\nA 1\na 1\na 1 \nb 1\n"


def test_ranked_sort_job(spark, tmp_path):
    src = put(str(tmp_path / "in"), ["10\n9\n007\n", "10\n0\n23304\n x\n"])
    jobs.ranked_sort_job(spark, src, str(tmp_path / "out"))
    assert read_out(str(tmp_path / "out")) == "1\t0\n2\t7\n3\t9\n4\t10\n5\t10\n6\t23304\n"
    assert read_out(str(tmp_path / "out_rejects")) == " x\n"


def test_average_job(spark, tmp_path):
    src = put(str(tmp_path / "in"), ["ann 80\nbo\t-3\n\n  cy  7 ignored\n", "ann 85\nbo -4\n"])
    jobs.average_job(spark, src, str(tmp_path / "out"))
    assert read_out(str(tmp_path / "out")) == "ann\t82\nbo\t-3\ncy\t7\n"


def test_grandparents_job(spark, tmp_path):
    src = put(str(tmp_path / "in"), ["child parent\nann bo\nann cy\nbo di\nbo ed  \ncy di\nfay  bo\ngus\tbo\nchild bo\nzed zed\n"])
    jobs.grandparents_job(spark, src, str(tmp_path / "out"))
    text = read_out(str(tmp_path / "out"))
    assert text.startswith("grandchild\tgrandparent\n")
    assert sorted(text.splitlines()[1:]) == ["ann\tdi", "ann\tdi", "ann\ted", "zed\tzed"]


def test_factory_addresses_job(spark, tmp_path):
    left = put(str(tmp_path / "f"), ["factoryname id\nAcme 1\nBolt 2\nCog 1\nDud 9\n3M 3\n"])
    right = put(str(tmp_path / "a"), ["addressid name\n1 Lima\n2 Oslo\n3 Pune\n3 Pune\n"])
    jobs.factory_addresses_job(spark, left, right, str(tmp_path / "out"))
    got = sorted(read_out(str(tmp_path / "out")).splitlines())
    assert got == ["3M\tPune", "3M\tPune", "Acme\tLima", "Bolt\tOslo", "Cog\tLima"]


def test_command_line_usage():
    assert jobs.main([]) == 2


def test_invalid_utf8_is_replaced_except_in_dedup(spark, tmp_path):
    # Made-up bytes for the test: 0xFF can never occur in valid UTF-8.
    src = tmp_path / "in"
    src.mkdir()
    (src / "part-0.txt").write_bytes(b"a\xffb c\na\xffb\n")
    jobs.word_count_job(spark, str(src), str(tmp_path / "wc"))
    assert read_out(str(tmp_path / "wc")) == "a\ufffdb\t2\nc\t1\n"
    jobs.dedup_job(spark, str(src), str(tmp_path / "dd"))
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(str(tmp_path / "dd" / "part-*"))))
    assert raw == b"a\xffb\na\xffb c\n"


def test_command_line_ingest_and_stream(spark, tmp_path):
    from lineworks.streaming import incremental, landing

    land = tmp_path / "land" / "landing" / "prose"
    land.mkdir(parents=True)
    (land / "a.txt").write_text("x y x\n")
    root = str(tmp_path / "land")
    assert jobs.main(["ingest", root, str(tmp_path / "t")]) == 0
    assert incremental.read_ingested(spark, str(tmp_path / "t")).count() == 1
    assert jobs.main(["stream_word_count", root, str(tmp_path / "wc"), str(tmp_path / "ck"), "--state-partitions", "2"]) == 0
    assert {r.word: r.n for r in landing.word_totals(spark, str(tmp_path / "wc")).collect()} == {"x": 2, "y": 1}


def test_sharded_sort_job(spark, tmp_path):
    src = put(str(tmp_path / "in"), ["5\n-3\n100\n", "5\nx\n0\n"])
    out = str(tmp_path / "out")
    assert jobs.main(["sharded_sort", src, out]) == 0
    shards = sorted(glob.glob(out + "/shard=*"), key=lambda p: int(p.rsplit("=", 1)[1]))
    values = [int(x) for shard in shards for x in read_out(shard).split()]
    assert values == [-3, 0, 5, 5, 100]
