"""Small tables for the tests; all texts are made up."""

from pyspark.sql import DataFrame, SparkSession

PROSE = ("the old harbour lay quiet under a pale morning sky while three boats drifted slowly towards the open sea and "
         "nobody on the long wooden pier seemed to notice that the tide had already turned an hour before").split()


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0, lang: str | None = "en",
              source: str | None = "a") -> DataFrame:
    rows = [(first_id + i, t, lang, source, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
