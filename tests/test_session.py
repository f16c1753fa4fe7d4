from rillet.session import tune_for_input


def test_tune_for_input_sizes_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        n = tune_for_input(spark, 100 * (128 << 20), cores=8)
        assert n == 100 and spark.conf.get("spark.sql.shuffle.partitions") == "100"
        assert tune_for_input(spark, 1, cores=8) == 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
