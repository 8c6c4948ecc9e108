"""Archives: a rerun replaces only its days, and readers see the state before or after a run, never a mix."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.plans import jobs, ranges
from tallyline.sources.archive import Archive
from tallyline.sources.tables import Tables

DAY = dt.date(2024, 12, 1)


def lines(spark, days, extra=0):
    """Three made-up lines for each of the given days of December."""
    rows = [(DAY.replace(day=d), 10 * d + k + extra) for d in days for k in range(3)]
    return spark.createDataFrame(rows, "order_date date, v long")


def stored(archive, name="detail"):
    return sorted(map(tuple, archive.read(name).collect()))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_rerun_replaces_and_clears_its_days_only(spark, tmp_path, fmt):
    archive = Archive(spark, str(tmp_path))
    archive.write(lines(spark, range(1, 11)), "detail", "order_date", fmt=fmt)
    archive.commit()
    # The rerun covers days 3 to 6: day 5 has no rows any more; day 9 was computed too but is not asked for.
    for _ in range(2):
        rerun = Archive(spark, str(tmp_path))
        back = rerun.write(lines(spark, [3, 4, 6, 9], 1000), "detail", "order_date", jobs.days_between("2024-12-03", "2024-12-06"), fmt)
        assert back.count() == 12
        rerun.commit()
        want = lines(spark, [1, 2, 7, 8, 9, 10]).union(lines(spark, [3, 4, 6], 1000))
        assert stored(Archive(spark, str(tmp_path))) == sorted(map(tuple, want.collect()))


def test_tables_without_rows_keep_their_columns(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(lines(spark, []), "detail", "order_date")
    archive.write(lines(spark, []), "whole")
    archive.commit()
    again = Archive(spark, str(tmp_path))
    for name in ("detail", "whole"):
        assert again.read(name).collect() == [] and again.read(name).dtypes == [("order_date", "date"), ("v", "bigint")]
    with pytest.raises(KeyError, match="prices"):
        again.read("prices")


def test_a_period_cannot_have_another_format(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(lines(spark, [1, 2]), "detail", "order_date")
    with pytest.raises(ValueError, match="parquet"):
        archive.write(lines(spark, [2]), "detail", "order_date", ["2024-12-02"], "csv")
    assert stored(archive) == sorted(map(tuple, lines(spark, [1, 2]).collect()))


def test_of_two_runs_at_once_the_second_to_commit_fails(spark, tmp_path):
    first, second = Archive(spark, str(tmp_path)), Archive(spark, str(tmp_path))
    first.write(lines(spark, [1]), "detail")
    second.write(lines(spark, [2]), "detail")
    first.commit()
    with pytest.raises(Exception, match="(?i)already exists"):
        second.commit()
    assert stored(Archive(spark, str(tmp_path))) == stored(first)


def test_a_refresh_stopped_at_any_write_changes_nothing_for_readers(spark, sf_small, tmp_path, monkeypatch):
    tables, out, days = Tables(spark, sf_small), str(tmp_path), ("2024-12-10", "2024-12-12")
    unsettled = tables.with_tables(settlements=tables["settlements"].limit(0))
    jobs.archive_refresh(unsettled, out, *days)
    ranges.report_ranges(spark, out, [days])

    def everything():
        archive = Archive(spark, out)
        return {name: sorted(map(str, archive.read(name).collect())) for name in archive.tables}

    before, write = everything(), Archive.write
    for stop_at in ("unpriced", "reports/gmv_by_sku", "ranges"):

        def stopping(self, df, name, *args, stop_at=stop_at, **kwargs):
            if name == stop_at:
                raise RuntimeError("stopped midway")
            return write(self, df, name, *args, **kwargs)

        monkeypatch.setattr(Archive, "write", stopping)
        with pytest.raises(RuntimeError, match="stopped midway"):
            jobs.archive_refresh(tables, out, *days)
        assert everything() == before
    monkeypatch.setattr(Archive, "write", write)
    jobs.archive_refresh(tables, out, *days)
    after = everything()
    assert after["detail"] != before["detail"] and after["ranges"] != before["ranges"]
    total = Archive(spark, out).read("detail").agg(F.sum("profit")).first()[0]
    assert ranges.stored_ranges(spark, out).first().profit_total == pytest.approx(total, abs=1)
