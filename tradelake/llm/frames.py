"""Small helpers shared by the text operators."""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

# White space as the operators understand it: the space and the control characters 9 to 13.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


# The order in which a table's rows were written: by the number in the file's name, which names don't sort by, and
# by the place in the file.
STORED_ORDER = (r"cast(regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1) as long)", "_metadata.row_index")


def ship_by_value(module: str) -> None:
    """Send a module's functions to the workers inside the task, so that clusters on which
    this package is not installed can run them too."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ship_by_value(__name__)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: the session's ``spark.checkpoint.dir``,
    or a folder in its warehouse where that is unset."""
    return (spark.conf.get("spark.checkpoint.dir", None)
            or posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))


def settled(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the shared folder, so that lost executors cost nothing."""
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


class Plain(dict):
    """A table for ``str.translate`` that turns every character into a space for which ``keeps`` is false,
    but for those given. Characters are judged when first met."""

    def __init__(self, keeps: Callable[[str], bool], given: dict[int, str] | None = None):
        super().__init__(given or {})
        self.keeps = keeps

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = found = char if self.keeps(char) else " "
        return found

    def __reduce__(self):
        return Plain, (self.keeps, dict(self))


def words_of(text):
    """The words of a text column as an array; null and blank texts have none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN))


def rows_with(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose id is listed in ``ids``; a null id matches a listed null."""
    return docs.join(ids.select(F.col(key).alias("_wanted")),
                     docs[key].eqNullSafe(F.col("_wanted")), "left_semi")
