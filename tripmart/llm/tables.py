"""Reading the text tables and finding the folder all executors share."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.catalog import shared_dir


#: Texts are long, so Python workers get them in smaller batches than Spark's usual 64 MB, unless the session says otherwise.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder, e.g. ``read(spark, "/data/corpus", "documents")``."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES, None) in (None, "67108864b"):
        spark.conf.set(BATCH_BYTES, "2m")
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/tripmart/{purpose}_{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Send this library to the executors, once a session, so that Python workers can import it."""
    context = spark.sparkContext
    if getattr(context, "_tripmart_shipped", False):
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="tripmart-")) / "tripmart_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    context._tripmart_shipped = True
