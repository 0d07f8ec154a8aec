import os


def _write_bytes(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_stream_pattern_matches_only_its_table(spark, scratch):
    from marquee.sources.tables import stream_path

    spark.range(3).write.parquet(os.path.join(scratch, "t.parquet"))
    spark.range(5).write.parquet(os.path.join(scratch, "t.parquet_old"))
    pattern = stream_path(os.path.join(scratch, "t.parquet"))
    assert spark.read.parquet(pattern).count() == 3
    stream = spark.readStream.schema("id bigint").parquet(pattern)
    query = stream.writeStream.format("memory").queryName("pattern_check").trigger(availableNow=True).option(
        "checkpointLocation", os.path.join(scratch, "ckpt")
    ).start()
    query.awaitTermination()
    assert spark.sql("SELECT COUNT(*) FROM pattern_check").first()[0] == 3
