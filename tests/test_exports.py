"""CSV exports come back field for field, whatever the quoted texts hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from offerscope.sources import csv

# Invented titles with every character that CSV treats specially.
TITLES = ['say "hi"', '"say ""hi"", now"', "ends in a backslash\\", 'a\\"b, c', "two\nlines", "CR\r\nLF", "  padded ", "Été, 50 %", "'", "x,y"]


def _field(text):
    return '"' + text.replace('"', '""') + '"'


def test_a_large_file_is_read_by_many_tasks_beside_one_with_line_breaks(spark, tmp_path):
    folder = tmp_path / "all exports"
    folder.mkdir()
    plain = [f"{i},{_field('x' * 90)}\r\n" for i in range(20_000)]
    (folder / "plain.csv").write_bytes("".join(["send_id,Offer_Title\r\n", *plain]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        rows = csv.read_offers(spark, str(folder), multi_line=True)
        assert rows.rdd.getNumPartitions() >= 8
        assert rows.count() == rows.distinct().count() == 20_000
        (folder / "broken.csv").write_bytes(b'send_id,Offer_Title\n-1,"two\nlines"\n-2,"lone\rCR"\n')
        rows = csv.read_offers(spark, str(folder), multi_line=True)
        assert rows.count() == 20_002
        assert rows.where("send_id >= 0 and offer_title = repeat('x', 90)").count() == 20_000
        assert {r.offer_title for r in rows.where("send_id < 0").collect()} == {"two\nlines", "lone\rCR"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_files_with_other_headers_are_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Offer_Title,Region\nt,North\n")
    (tmp_path / "b.csv").write_text("Region,Offer_Title\nNorth,t\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv.read_offers(spark, str(tmp_path)).collect()


def test_constraint_insights_return_unchanged(spark, tmp_path):
    path = tmp_path / "constraints.csv"
    insight = 'called "too low", see notes\nand \\ more'
    path.write_text("SubCategory2,Scenario_Insight,Elasticity\nBakery," + _field(insight) + ",0.5\nDairy,,0.25\n")
    rows = csv.read_constraints(spark, str(path)).orderBy("constraint_id").collect()
    assert [(r.scenario_insight, r.elasticity) for r in rows] == [(insight, 0.5), (None, 0.25)]
    path.write_text("SubCategory2,Elasticity\nBakery,0.5,0.7\n")
    with pytest.raises(Exception, match="MALFORMED"):
        csv.read_constraints(spark, str(path)).select(F.count("*")).collect()
