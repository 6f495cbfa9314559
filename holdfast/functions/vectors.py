"""Build MLlib vectors from SQL columns."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values.

    MLlib only converts dense arrays. A JSON round trip builds the sparse vector inside the JVM
    without losing precision.
    """
    fields = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    as_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]
