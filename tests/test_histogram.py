from pyspark.sql import functions as F

from stockcast.operators.profile import equal_width_histogram


def test_every_bin_counts_the_values_between_its_edges(spark):
    values = [k / 10 for k in range(31)]
    rows = spark.createDataFrame([(1, v) for v in values], "series_id long, v double")
    for b in equal_width_histogram(rows, ["series_id"], "v", 30).orderBy(F.col("bin")).collect():
        last = b["bin"] == 30
        assert b["n_days"] == sum(b["bin_lo"] <= v and (last or v < b["bin_hi"]) for v in values)
