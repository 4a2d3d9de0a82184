"""The invoice-line stream keeps each line's latest version, counts late lines,
ignores replays and survives a restart from its checkpoint."""

import datetime as dt
import os
import shutil
import tempfile

from stockcast.operators.clean import lines_daily_totals
from stockcast.streaming.lines_stream import LINE_SCHEMA, run_lines_stream

T0 = dt.datetime(2024, 3, 1, 10, 0)


def _line(line_id, series_id, sold, qty, loaded, doc_type="INV"):
    # Made-up invoice lines for the test.
    return (line_id, series_id, f"D{line_id}", 1, doc_type, sold, qty, 2.0, (qty or 0) * 2.0, None, loaded)


ARRIVALS = [
    [_line(1, 7, T0, 5.0, T0 + dt.timedelta(hours=3)), _line(2, 7, T0, 3.0, T0 + dt.timedelta(hours=4))],
    [
        _line(1, 7, T0, 8.0, T0 + dt.timedelta(days=2)),  # restated: replaces 5
        _line(2, 7, T0, 3.0, T0 + dt.timedelta(hours=4)),  # replayed copy
        _line(3, 7, T0 + dt.timedelta(days=1), -2.0, T0 + dt.timedelta(days=1, hours=1), "RET"),
    ],
    [
        _line(4, 8, T0 - dt.timedelta(minutes=5), None, T0 + dt.timedelta(days=50)),  # late, null quantity
        _line(5, 7, T0, 1.5, T0 + dt.timedelta(days=55)),  # 55 days late
        _line(1, 7, T0, 6.0, T0 + dt.timedelta(days=1)),  # older than the counted version
    ],
]


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"part{i}")
    )


def test_stream_restart_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="lines-stream-")
    src = os.path.join(root, "src")
    base = os.path.join(root, "out")
    for i, rows in enumerate(ARRIVALS[:2]):
        _write(spark, src, i, rows)
    first = {(r.series_id, r.date): (r.sales_qty, r.n_lines) for r in run_lines_stream(spark, os.path.join(src, "*"), base).collect()}
    assert first[(7, T0.date())] == (11.0, 2)
    _write(spark, src, 2, ARRIVALS[2])
    got = run_lines_stream(spark, os.path.join(src, "*"), base)
    lines = spark.createDataFrame([r for batch in ARRIVALS for r in batch], LINE_SCHEMA)
    expected = {(r.series_id, r.date): (r.sales_qty, r.n_lines) for r in lines_daily_totals(lines).collect()}
    actual = {(r.series_id, r.date): (r.sales_qty, r.n_lines) for r in got.collect()}
    assert actual == expected
    assert actual[(7, T0.date())] == (12.5, 3)
    assert actual[(8, (T0 - dt.timedelta(minutes=5)).date())] == (0.0, 1)


def test_a_file_replaced_under_its_name_is_read_again(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    for version, qty in enumerate((5.0, 2.0)):
        rows = [_line(k, 7, T0, qty, T0) for k in range(3 - version)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"made{version}"))
        (written,) = (tmp_path / f"made{version}").glob("*.parquet")
        shutil.copyfile(written, src / "lines.parquet")
        (total,) = run_lines_stream(spark, str(src), str(tmp_path / "out")).collect()
        assert (total.sales_qty, total.n_lines) == (qty * len(rows), len(rows))
