"""List the names and sizes of input files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmsieve.functions import ColumnOrName


def file_name(encoded: ColumnOrName = "_metadata.file_name") -> Column:
    """Decode a percent-encoded file name. Defaults to the name of the row's source file."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(F.contains(encoded, F.lit("%")), decoded), encoded)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``byte_size`` of each file without opening it."""
    files = spark.read.format("binaryFile").load(path)
    sizes = files.select(
        file_name().alias("file_name"), F.col("length").alias("byte_size")
    )
    # A scan skips empty files, so take the names from Spark's file listing, staying in the JVM.
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        files._jdf.inputFiles()
    ).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    ).toDF("uri")
    names = uris.select(
        file_name(F.substring_index("uri", "/", -1)).alias("file_name")
    ).distinct()
    return names.join(sizes, "file_name", "left").fillna({"byte_size": 0})
