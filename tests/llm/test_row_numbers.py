"""Row numbers stay with their rows when the cluster changes between two reads."""

from pyspark.sql import functions as F

from feedmart.llm.common import ROW_ID, numbered, stored, without


def test_numbers_outlast_a_change_of_cores(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    path = str(tmp_path / "documents")
    session.range(64).select(F.col("id").alias("doc_id")).repartition(16).write.parquet(path)
    documents = session.read.parquet(path)
    dropped = stored(numbered(documents).where("doc_id % 3 = 0").select(ROW_ID))
    settings, cores = spark.sparkContext._jsc.sc().conf(), "spark.default.parallelism"
    settings.set(cores, "3")
    try:
        assert spark.sparkContext.defaultParallelism == 3
        left = sorted(r.doc_id for r in without(documents, dropped).collect())
    finally:
        settings.remove(cores)
    assert left == [i for i in range(64) if i % 3]
