"""Loading of text lines and publishing with row counts."""

import os

import pytest

from strata import jobs, schemas
from strata.operators.counting import RowCounts, rows
from strata.plans import publishing
from tests.compare import assert_same

HEADER = ";".join(schemas.COMPLAINT_COLUMNS) + ";"


def line(name="ALFA", total="7", end=";"):
    values = ["2021", "1º", "c", "t", "1", name, "1,0", "1", "2", "4", total, "10", "5", "5"]
    return ";".join(values) + end


@pytest.fixture
def files(tmp_path):
    """Made-up Latin-1 files with malformed lines."""
    contents = {
        "2021_tri_01.csv": [HEADER, line("ITAÚ \"S.A.\""), line("A;B"), line(total="x"), line(end=""), ""],
        "2021_tri_02.csv": [HEADER, line(total=""), line(" B, C ")],
        "2021_nao_ha_dados.csv": [HEADER, line()],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("latin-1"))
    return str(tmp_path)


def test_published_counts_equal_separate_counts(spark, odd):
    for _ in range(2):
        assert_same(jobs.publish_delivery(spark, odd), odd, publishing.PUBLISH_DELIVERY_SQL)
    stored, fresh = spark.table("delivery.delivery_bancos"), jobs.delivery_banks(spark, odd)
    assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect()))


def test_counts_take_no_scan_of_their_own(spark, sf001):
    from strata.plans.delivery import deliver_banks
    from strata.plans.inputs import Inputs

    i = Inputs(spark, sf001)

    def scans(mark):
        df = deliver_banks(i.banks, i.employers, i.complaints, mark=mark)
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan")

    assert scans(RowCounts().mark) == scans(lambda df, **counts: df)


def test_counts_beside_an_empty_table_and_after_repeated_tasks(spark, monkeypatch, tmp_path):
    for repeated in (False, True):
        monkeypatch.setattr("strata.operators.counting.repeated_tasks", lambda *_: repeated)
        counts = RowCounts()
        left = counts.mark(spark.range(10), left=rows())
        right = counts.mark(spark.range(10).where("id % 2 = 7").groupBy("id").count(), right=rows())
        joined = left.join(right, "id", "left")
        assert counts.run(spark, lambda: joined.write.parquet(str(tmp_path / str(repeated)))) == {"left": 10, "right": 0}
        assert counts.recounted == repeated
