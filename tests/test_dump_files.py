"""A review dump in text files gives the same reviews wherever it is cut."""

import pytest

from shopsignal.plans.content import ingest_dump_files
from shopsignal.sources.dump import parse_review_dump

# Made-up records; the values hold every character that some readers take for a line end.
RECORDS = [
    "product/productId: B1\r\nreview/userId: u1\nreview/score: 4.0\nreview/text: one\rstill one and\u0085here\n",
    "product/productId: B2\nreview/text: review/text: twice\nreview/text: last\n",
    "product/productId: B2\nreview/text: review/text: twice\nreview/text: last\n",
    "nothing known\n",
    "product/price: 3.5\nreview/helpfulness: 1/2\nreview/summary: é \U0001f600\n",
]


@pytest.mark.parametrize("files", [
    ["\n".join(RECORDS)],
    ["\n".join(RECORDS[:1]), "\n".join(RECORDS[1:4]) + "\n \r\n", RECORDS[4].rstrip("\n")],
    ["", *RECORDS]])
def test_cuts_between_records_do_not_show(spark, tmp_path, files):
    folder = tmp_path / "dump"
    folder.mkdir()
    for i, text in enumerate(files):
        (folder / f"part-{i}.txt").write_bytes(text.encode())
    lines = [(i, line) for i, line in enumerate("\n".join(RECORDS).split("\n"))]
    whole = parse_review_dump(spark.createDataFrame(lines, "line_no long, line string"))
    expected = [tuple(r)[1:] for r in sorted(whole.collect(), key=lambda r: r["seq"])]
    split_size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split_size)
    for size in ("40b", before):
        spark.conf.set(split_size, size)
        # The second run replaces the table of the first.
        found = sorted(map(tuple, ingest_dump_files(spark, str(folder), str(tmp_path / "out")).collect()))
        assert [r[0] for r in found] == [1, 2, 3, 4]
        assert [r[1:] for r in found] == expected
