"""Read Hadoop SequenceFiles with text values and empty keys.

Spark SQL has no data source for this format, and PySpark's RDD API would pickle every row. This module calls the JVM
RDD API directly, so the data stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_values(spark: SparkSession, path: str) -> DataFrame:
    """Read the files matching ``path`` into a DataFrame with a single ``value`` column."""
    jvm = spark._jvm
    converter = jvm.org.apache.spark.WritableConverter.stringWritableConverterFn()
    jrdd = spark._jsc.sc().sequenceFile(
        path, 1, _string_class_tag(jvm), _string_class_tag(jvm), converter, converter
    )
    jdf = spark._jsparkSession.createDataset(jrdd, _pair_encoder(jvm)).toDF()
    return DataFrame(jdf, spark).toDF("key", "value").select("value")


def _pair_encoder(jvm):
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.STRING(), encoders.STRING())


def _string_class_tag(jvm):
    return jvm.scala.reflect.ClassTag.apply(jvm.Class.forName("java.lang.String"))
