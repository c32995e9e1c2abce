"""How far the columns of later batches have moved from the data a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.missing import nan_to_null
from tidewater.operators.numbering import running_totals
from tidewater.session import fresh_dir


def feature_drift(batches: DataFrame, batch: str, reference: DataFrame, numeric: Sequence[str],
                  categorical: Sequence[str]) -> DataFrame:
    """(batch, column_name, n_rows, missing_share, reference_missing_share, drift) per batch and column.

    The drift of a numeric column is the greatest distance between the two
    cumulative distributions (the Kolmogorov-Smirnov statistic), that of a
    categorical one half the summed distance between the shares of its values
    (total variation). Missing values count in the shares of missing values
    only; without a value on either side there is no drift.

    Rows are first counted per distinct value, with one count per batch side
    by side, so batches should be few, such as months. The cumulative counts
    of a column are added up by many tasks.
    """
    names = [r[0] for r in batches.select(batch).distinct().orderBy(batch).collect()]
    if not names:
        return batches.sparkSession.createDataFrame([], f"{batch} {batches.schema[batch].dataType.simpleString()}, column_name STRING, "
                                                    "n_rows BIGINT, missing_share DOUBLE, reference_missing_share DOUBLE, drift DOUBLE")
    columns = [*numeric, *categorical]
    sides = ["n_reference", *(f"n_{i}" for i in range(len(names)))]

    def values(rows: DataFrame, side) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"),
                          (nan_to_null(rows, c) if c in numeric else F.lit(None)).cast("double").alias("number"),
                          (F.lit(None) if c in numeric else F.col(c)).cast("string").alias("word")) for c in columns]
        return rows.select(side.alias("side"), F.inline(F.array(*cells)))

    own = F.coalesce(*[F.when(F.col(batch).eqNullSafe(F.lit(name)), F.lit(f"n_{i}")) for i, name in enumerate(names)], F.lit(None))
    long = values(reference, F.lit("n_reference")).unionByName(values(batches, own))
    counts = long.groupBy("column_name", "number", "word").agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides])
    path = fresh_dir(batches.sparkSession, "value-counts")
    counts.write.parquet(path)
    counts = batches.sparkSession.read.parquet(path)

    present = F.col("number").isNotNull() | F.col("word").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(s).alias(f"all_{s}") for s in sides],
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"present_{s}") for s in sides])

    def gaps(rows: DataFrame, combine) -> DataFrame:
        share = {s: F.try_divide(F.col(s), F.col(f"present_{s}")) for s in sides}
        return rows.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
            *[combine(F.abs(share[s] - share["n_reference"])).alias(f"drift_{s}") for s in sides[1:]])

    stepwise = running_totals(counts.where("number IS NOT NULL"), "column_name", ["number"], sides)
    drifts = gaps(stepwise, F.max).unionByName(gaps(counts.where("word IS NOT NULL"), lambda gap: F.sum(gap) / 2))

    def missing_share(s: str):
        return F.try_divide(F.col(f"all_{s}") - F.col(f"present_{s}"), F.col(f"all_{s}"))

    per_batch = [F.struct(F.lit(name).alias(batch), F.col(f"all_n_{i}").alias("n_rows"), missing_share(f"n_{i}").alias("missing_share"),
                          missing_share("n_reference").alias("reference_missing_share"), F.col(f"drift_n_{i}").alias("drift"))
                 for i, name in enumerate(names)]
    out = totals.join(drifts, "column_name", "left").select("column_name", F.inline(F.array(*per_batch)))
    return out.select(batch, "column_name", "n_rows", "missing_share", "reference_missing_share", "drift")
