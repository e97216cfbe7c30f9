"""Results that used to depend on the size or layout of a table."""
from tastemap.operators.scoring import classify_text
from tastemap.sources.search import response_reasons
from tastemap.streaming.jobs import table_stream


def test_streams_read_files_and_growing_folders(spark, data_root, tmp_path):
    def streamed(folder, checkpoint):
        query = (table_stream(spark, str(folder), "scored_reviews").writeStream.format("parquet")
                 .option("checkpointLocation", f"{tmp_path}/{checkpoint}").option("path", f"{tmp_path}/{checkpoint}-out")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(f"{tmp_path}/{checkpoint}-out").count()

    table = spark.read.parquet(f"{data_root}/sf0.001/scored_reviews.parquet")
    assert streamed(f"{data_root}/sf0.001", "file") == table.count()
    table.repartition(3).write.parquet(f"{tmp_path}/scored_reviews.parquet")
    assert streamed(tmp_path, "folder") == table.count()
    table.limit(5).write.mode("append").parquet(f"{tmp_path}/scored_reviews.parquet")
    assert streamed(tmp_path, "folder") == table.count() + 5


def test_each_scorer_has_its_own_model(spark):
    df = spark.createDataFrame([("fine",)], "text string").coalesce(1)
    labels = [classify_text(df, "text", scorer).first()["labels"] for scorer in (
        lambda: lambda texts: (["A"] * len(texts), [1.0] * len(texts)),
        lambda: lambda texts: (["B"] * len(texts), [1.0] * len(texts)))]
    assert labels == ["A", "B"]
