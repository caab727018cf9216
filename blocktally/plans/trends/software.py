"""Builder software usage, as reported in each block's `extra_data`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.shares import format_share, percent
from blocktally.operators.counting import with_report_end, with_total
from blocktally.operators.fence import fence
from blocktally.operators.joins import lookup


def compute_software_share(deliveries: DataFrame) -> DataFrame:
    """Compute block counts and shares by report day, `software` and `version`.

    `software` and `version` come from splitting `extra_data` on the first '/'; empty parts are null.
    `share` is relative to all of the day's rows, and `rollout_pct` to that software's rows.
    """
    # Pre-aggregate by `extra_data` so that only a few distinct values need to be parsed.
    counts = fence(
        with_report_end(deliveries)
        .groupBy("report_end", "extra_data")
        .count()
        .withColumn("parts", F.split("extra_data", "/", 2))
        .groupBy(
            "report_end",
            F.expr("nullif(get(parts, 0), '') AS software"),
            F.expr("nullif(get(parts, 1), '') AS version"),
        )
        .agg(F.sum("count").alias("n_rows"))
        .withColumn("family", F.struct("report_end", "software"))
    )
    software_totals = counts.groupBy("family").agg(F.sum("n_rows").alias("family_rows"))
    return with_total(
        lookup(counts, software_totals, "family"), counts, ["report_end"]
    ).select(
        "report_end",
        "software",
        "version",
        F.col("n_rows").alias("blocks"),
        format_share("n_rows", "total").alias("share"),
        percent("n_rows", "family_rows").alias("rollout_pct"),
    )
