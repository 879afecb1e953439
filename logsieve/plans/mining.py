"""Template discovery over the parsed contents of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import mining
from logsieve.plans.views import parsed_lines
from logsieve.sources.tables import catalog, log_lines


def mine_templates(spark: SparkSession, root: str, max_values: int = 8) -> DataFrame:
    """Proposed catalog entries mined from every parsed line's content, with how many lines
    each covers, an example, and whether the catalog already holds that exact text."""
    contents = parsed_lines(log_lines(spark, root), "content")
    mined = mining.mine_templates(contents, max_values)
    known = catalog(spark, root).frame(spark).select(F.col("template").alias("_known"))
    return mined.join(F.broadcast(known), mined["template"] == known["_known"], "left").select(
        "template", "n", "example", F.col("_known").isNotNull().alias("in_catalog")
    )
