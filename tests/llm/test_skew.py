from pyspark.sql import functions as F

from kassabok.llm.skew import join_groups
from kassabok.llm.staging import staged


def test_no_task_gathers_a_group_of_half_the_rows(spark):
    rows = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, NULL, id % 5000) AS part", "coalesce(part, -1) AS key")
    rows = staged(rows.repartition(8), "rows")
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    joined = join_groups(rows, groups, ["key"], "n", group_rows=1000)
    expected = rows.join(groups, "key").select(joined.columns)
    assert joined.count() == 20_000 and joined.exceptAll(expected).isEmpty()
    tasks = joined.where("key = -1").groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 10_000 and max(t["count"] for t in tasks) < 3_000
