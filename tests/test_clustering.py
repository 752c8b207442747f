"""Tables clustered by several columns: rows come back unchanged, and every lookup reads few files."""

from pyspark.sql import functions as F

from arenaflow.sources.clustering import files_by_lookup, write_clustered
from arenaflow.sources.store import read_table


def test_lookups_by_any_column_read_few_files(spark, workdir):
    df = spark.range(32_000).select(
        F.concat(F.lit("16."), F.pmod(F.xxhash64("id"), F.lit(16)).cast("string")).alias("patch"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(150)).alias("champion"),
        "id",
    )
    write_clustered(df, workdir, "t", ["patch", "champion"], rows_per_file=500)
    back = read_table(spark, workdir, "t")
    assert back.count() == 32_000 and not back.exceptAll(df).count()
    report = {r.column_name: r for r in files_by_lookup(spark, workdir, "t", ["patch", "champion"]).collect()}
    assert report["patch"].distinct_values == 16 and report["champion"].distinct_values == 150
    assert report["patch"].files > 50
    # the ranges that each file's smallest and largest values span, as a reader sees them
    file = F.col("_metadata.file_path").alias("file")
    spans = back.select("*", file).groupBy("file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("patch", "champion") for f in (F.min, F.max)]).collect()
    # of a square grid of files a value meets one row; two if it lies on an edge, and files that end within a box add a third
    most = 3 * len(spans) ** 0.5
    for value in ("16.1", "16.15", "16.7"):
        assert sum(s.min_patch <= value <= s.max_patch for s in spans) <= most
    for value in (3, 77, 149):
        assert sum(s.min_champion <= value <= s.max_champion for s in spans) <= most


def test_nulls_single_values_and_empty_tables(spark, workdir):
    rows = [(None, 1, "a"), ("", 1, None), ("é" * 9, 1, None), (None, None, None), (None, None, None)]
    for i, data in enumerate([rows, [], [(None, None, None)]]):
        df = spark.createDataFrame(data, "patch string, champion long, note string")
        write_clustered(df, workdir, f"t{i}", ["patch", "champion"], rows_per_file=2)
        assert sorted(map(repr, read_table(spark, workdir, f"t{i}", df.schema).collect())) == sorted(map(repr, df.collect()))
