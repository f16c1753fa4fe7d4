from pyspark.sql import functions as F

from rillet.plans import changes, lifecycle, logins, rooms


def test_quarantine_holds_every_rejected_message(spark, odd_dir):
    ingested = changes.json_ingest_lenient(spark, odd_dir)
    quarantined = changes.quarantine(ingested)
    assert quarantined.count() == ingested.where("status = 'rejected'").count()
    assert quarantined.where(F.col("raw").isNull()).count() == ingested.where(
        "status = 'rejected' AND raw IS NULL").count()


def test_late_readings_and_on_time_counts_partition_the_readings(spark, sf_dir):
    tagged = rooms.late_rows(spark, sf_dir)
    late = rooms.late_output(tagged).count()
    on_time = rooms.on_time_counts(tagged).agg(F.sum("cnt")).first()[0]
    distinct = spark.read.parquet(f"{sf_dir}/room_readings.parquet").select("reading_id").distinct().count()
    assert late + on_time == distinct and late > 0


def test_timed_out_side_outputs(spark, sf_dir):
    within = logins.seq_within(spark, sf_dir)
    assert logins.timed_out_attempts(within).where("success_login_id IS NOT NULL").count() == 0
    att = lifecycle.lifecycle_timeouts(spark, sf_dir)
    expired = lifecycle.timed_out(att)
    assert expired.count() + att.where("status = 'completed'").count() == att.count()
    assert expired.where("end_time IS NOT NULL").count() == 0
