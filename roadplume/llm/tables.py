"""Read corpus tables, each stored as a ``<name>.parquet`` file or folder in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import parallel
from roadplume.sources.tables import table_path

NUM_FOLDS = 5

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table ``name``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and prepare it for text processing."""
    return prepare_for_text_processing(read(spark, data_dir, "documents"))


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Repartition a small input across all cores and limit the size of Arrow batches sent to Python.

    With Spark's default limit, a batch of long texts can outgrow the buffers Spark reuses. The
    session's batch size is lowered only if the user has not set it, and it does not affect results.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return parallel.repartition_if_small(docs, "doc_id")


def held_out() -> Column:
    """Return a predicate for the 20% held-out test split, based on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
