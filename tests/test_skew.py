"""A hot key holding a third of the rows gives the same answers as plain SQL.

The documents are the small test table with every third document's id replaced by one
made-up id.
"""

import os

from pyspark.sql import functions as F

from helpers import close, duckdb_rows, rows_of
from stratum.plans import wells, wells_sql


def test_hot_id_matches_sql(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/well_docs.parquet")
    hot = F.array_union(
        F.array(F.struct(F.lit("WELL_ID").alias("key"), F.lit("string").alias("kind"), F.lit("HOT-1").alias("text"))),
        F.filter("attrs", lambda e: ~e["key"].isin(*wells.ID_ALIASES)),
    )
    skewed = docs.withColumn("attrs", F.when(F.col("ingest_seq") % 3 == 0, hot).otherwise(F.col("attrs")))
    folder = str(tmp_path / "skewed")
    os.makedirs(folder)
    skewed.coalesce(1).write.parquet(os.path.join(folder, "well_docs.parquet"))
    for fn, sql in ((wells.wells_id_dedupe, wells_sql.ID_DEDUPE_SQL), (wells.wells_transform_stats, wells_sql.TRANSFORM_STATS_SQL),
                    (wells.wells_text_fields, wells_sql.TEXT_FIELDS_SQL)):
        cols, expected = duckdb_rows(folder, sql)
        assert close(rows_of(fn(spark, folder)), expected)
    stats = wells.wells_transform_stats(spark, folder).first()
    assert stats["duplicates"] >= docs.count() // 3 - 1
