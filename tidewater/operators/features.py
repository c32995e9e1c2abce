"""Feature preparation as persistable ``pyspark.ml`` estimators and models.

MLlib's own ``Imputer``, ``MinMaxScaler`` and ``OneHotEncoder`` compute
something different from what this library promises (an approximate median,
0.5 for a constant column, a dropped last category, numeric-only modes), so
these stages learn their statistics with DataFrame aggregates and apply them
as plain column expressions. Only the fitted statistics reach the driver; the
transforms are projections that stay inside whole-stage code generation.

All stages keep their state in Params, so a ``PipelineModel`` holding them
saves and loads with the standard ML persistence.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quantile import equal_mass_splits, exact_medians


def _double_or_null(c: str):
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


class _Cols(HasInputCols, HasOutputCols):
    def _pairs(self):
        ins = self.getInputCols()
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else ins
        if len(ins) != len(outs):
            raise ValueError("inputCols and outputCols differ in length")
        return list(zip(ins, outs))


def _replace(df: DataFrame, new_cols: dict) -> DataFrame:
    """Add or overwrite columns in one projection."""
    keep = [F.col(f"`{c}`") for c in df.columns if c not in new_cols]
    return df.select(*keep, *[expr.alias(name) for name, expr in new_cols.items()])


# ---------------------------------------------------------------- numeric fill

class NumericImputer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL and NaN with a statistic of the fitting rows.

    ``strategy``: 'median' (exact; an even count averages the middle pair),
    'mean', or 'approx_median' (``percentile_approx``, a value of the column
    within ``relativeError`` of the middle rank, for very large inputs).
    """

    strategy = Param(Params._dummy(), "strategy", "median, mean or approx_median",
                     typeConverter=TypeConverters.toString)
    relativeError = Param(Params._dummy(), "relativeError", "rank error of approx_median",
                          typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, strategy="median", relativeError=0.001):
        super().__init__()
        self._setDefault(strategy="median", relativeError=0.001)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "NumericImputerModel":
        cols = self.getInputCols()
        strategy = self.getOrDefault(self.strategy)
        if strategy == "median":
            fills = exact_medians(df, cols)
        elif strategy == "mean":
            row = df.agg(*[F.avg(_double_or_null(c)).alias(c) for c in cols]).first()
            fills = {c: row[c] for c in cols}
        elif strategy == "approx_median":
            accuracy = max(1, int(round(1.0 / self.getOrDefault(self.relativeError))))
            row = df.agg(*[F.percentile_approx(_double_or_null(c), 0.5, accuracy).alias(c)
                           for c in cols]).first()
            fills = {c: row[c] for c in cols}
        else:
            raise ValueError(f"unknown strategy: {strategy}")
        empty = [c for c in cols if fills[c] is None]
        if empty:
            raise ValueError(f"no value to learn a fill from in column(s): {', '.join(empty)}")
        model = NumericImputerModel(inputCols=cols, outputCols=[o for _, o in self._pairs()],
                                    fillValues=[float(fills[c]) for c in cols])
        return model


class NumericImputerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    fillValues = Param(Params._dummy(), "fillValues", "fill value per input column",
                       typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, fillValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.getOrDefault(self.fillValues)
        return _replace(df, {out: F.coalesce(_double_or_null(c), F.lit(v))
                             for (c, out), v in zip(self._pairs(), fills)})


# ---------------------------------------------------------------- category fill

def _category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(c, v, n) per column and non-NULL value, from one grouped scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))


def most_frequent(df: DataFrame, cols: list[str]) -> dict[str, str]:
    """Most frequent value per column, found on the cluster; a tie goes to the smallest by code point."""
    best = _category_counts(df, cols).groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("n"), "v")).alias("best"))
    return {r["c"]: r["best"]["v"] for r in best.collect()}


def categories(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values per column: the encoder's own state, so they come to the driver."""
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in _category_counts(df, cols).select("c", "v").collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


class MostFrequentImputer(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL with the most frequent value of the fitting rows (ties: smallest)."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MostFrequentImputerModel":
        cols = self.getInputCols()
        fills = most_frequent(df, cols)
        empty = [c for c in cols if c not in fills]
        if empty:
            raise ValueError(f"no value to learn a fill from in column(s): {', '.join(empty)}")
        return MostFrequentImputerModel(inputCols=cols, outputCols=[o for _, o in self._pairs()],
                                        fillValues=[fills[c] for c in cols])


class MostFrequentImputerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    fillValues = Param(Params._dummy(), "fillValues", "fill value per input column",
                       typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, fillValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.getOrDefault(self.fillValues)
        return _replace(df, {out: F.coalesce(F.col(c).cast("string"), F.lit(v))
                             for (c, out), v in zip(self._pairs(), fills)})


# ---------------------------------------------------------------- scaling

class RangeScaler(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Rescale to ``(x - min) / (max - min)`` with the fitting rows' range.

    A constant column is divided by 1, giving ``x - min``. Values outside the
    fitted range are not clipped.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "RangeScalerModel":
        cols = self.getInputCols()
        row = df.agg(*[e for c in cols for e in (F.min(_double_or_null(c)).alias(f"lo_{c}"),
                                                 F.max(_double_or_null(c)).alias(f"hi_{c}"))]).first()
        empty = [c for c in cols if row[f"lo_{c}"] is None]
        if empty:
            raise ValueError(f"no value to learn a range from in column(s): {', '.join(empty)}")
        return RangeScalerModel(inputCols=cols, outputCols=[o for _, o in self._pairs()],
                                mins=[float(row[f"lo_{c}"]) for c in cols],
                                maxs=[float(row[f"hi_{c}"]) for c in cols])


class RangeScalerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    mins = Param(Params._dummy(), "mins", "fitted minimum per column", typeConverter=TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "fitted maximum per column", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, mins=None, maxs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for (c, o), lo, hi in zip(self._pairs(), self.getOrDefault(self.mins), self.getOrDefault(self.maxs)):
            span = hi - lo if hi != lo else 1.0
            out[o] = (F.col(c).cast("double") - F.lit(lo)) / F.lit(span)
        return _replace(df, out)


# ---------------------------------------------------------------- bins

class ValueBins(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Replace values by the number of their bin; bins hold about as many of the fitting rows each.

    The fitted stage is MLlib's ``Bucketizer``.
    """

    bins = Param(Params._dummy(), "bins", "most bins per column", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, bins=256):
        super().__init__()
        self._setDefault(bins=256)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> Bucketizer:
        splits = equal_mass_splits(df, self.getInputCols(), self.getOrDefault(self.bins))
        return Bucketizer(splitsArray=splits, inputCols=self.getInputCols(), outputCols=[o for _, o in self._pairs()], handleInvalid="keep")


# ---------------------------------------------------------------- indicators

class IndicatorEncoder(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 slot per category seen while fitting, in ascending code-point order.

    No category is dropped. A value outside the fitted categories fails the
    job with an error naming the column, rather than encoding as all zeros.
    ``sparse`` gives ML vectors that hold only the one slot that is set, for
    columns of very many categories; otherwise slots are lists of integers.
    """

    sparse = Param(Params._dummy(), "sparse", "sparse vectors instead of lists", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, sparse=False):
        super().__init__()
        self._setDefault(sparse=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IndicatorEncoderModel":
        cols = self.getInputCols()
        found = categories(df, cols)
        cats = [found[c] for c in cols]
        empty = [c for c, k in zip(cols, cats) if not k]
        if empty:
            raise ValueError(f"no category to encode in column(s): {', '.join(empty)}")
        return IndicatorEncoderModel(inputCols=cols, outputCols=[o for _, o in self._pairs()],
                                     categories=cats, sparse=self.getOrDefault(self.sparse))


class IndicatorEncoderModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "sorted categories per column",
                       typeConverter=TypeConverters.identity)
    sparse = Param(Params._dummy(), "sparse", "sparse vectors instead of lists", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, categories=None, sparse=False):
        super().__init__()
        self._setDefault(sparse=False)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.getOrDefault(self.sparse):
            for (c, o), cats in zip(self._pairs(), self.getOrDefault(self.categories)):
                df = _sparse_indicators(df, c, o, cats)
            return df
        out = {}
        for (c, o), cats in zip(self._pairs(), self.getOrDefault(self.categories)):
            v = F.col(c).cast("string")
            slot = F.array_position(F.array(*[F.lit(k) for k in cats]), v)
            encoded = F.transform(F.sequence(F.lit(1), F.lit(len(cats))), lambda i: (i == slot).cast("int"))
            out[o] = F.when(slot > 0, encoded).otherwise(_unseen(c)).cast("array<int>")
        return _replace(df, out)


def _unseen(c: str):
    value = F.coalesce(F.col(c).cast("string"), F.lit("NULL"))
    return F.raise_error(F.concat(F.lit(f"column {c}: category never seen in training: "), value))


def _sparse_indicators(df: DataFrame, c: str, out: str, cats: list[str]) -> DataFrame:
    """Slots from a joined table of the categories, which is no larger than the fitted model that holds them."""
    slots = pa.table({"_category": pa.array(cats, pa.string()), "_slot": pa.array(range(len(cats)), pa.float64())})
    table = F.broadcast(df.sparkSession.createDataFrame(slots))
    found = df.join(table, F.col(c).cast("string") == F.col("_category"), "left")
    slot = F.coalesce(F.col("_slot"), _unseen(c).cast("double"))
    # The number of slots travels with the column, so that fitting needs no job.
    size = {"ml_attr": {"type": "nominal", "num_vals": len(cats)}}
    numbered = found.select(*(F.col(f"`{x}`") for x in df.columns), slot.alias("_slot", metadata=size))
    encoder = OneHotEncoder(inputCols=["_slot"], outputCols=["_indicators"], dropLast=False)
    encoded = encoder.fit(numbered).transform(numbered)
    return _replace(encoded, {out: F.col("_indicators")}).drop("_slot", "_indicators")


# ---------------------------------------------------------------- assembly

class FeatureAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate scalar, array and vector columns, in order, into one ML vector.

    With a vector among them, the result is stored sparse where that is
    smaller, and a missing value fails the job. ``arrayCol`` optionally also
    keeps the same values as ARRAY<DOUBLE>.
    """

    arrayCol = Param(Params._dummy(), "arrayCol", "optional ARRAY<DOUBLE> copy of the features",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", arrayCol=""):
        super().__init__()
        self._setDefault(outputCol="features", arrayCol="")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        if any(df.schema[c].dataType.typeName() == "vectorudt" for c in self.getInputCols()):
            return self._join_vectors(df)
        parts = []
        for c in self.getInputCols():
            dtype = df.schema[c].dataType.simpleString()
            if dtype.startswith("array"):
                parts.append(F.col(c).cast("array<double>"))
            else:
                parts.append(F.array(F.col(c).cast("double")))
        arr = F.concat(*parts)
        out = {self.getOutputCol(): array_to_vector(arr)}
        if self.getOrDefault(self.arrayCol):
            out[self.getOrDefault(self.arrayCol)] = arr
        return _replace(df, out)

    def _join_vectors(self, df: DataFrame) -> DataFrame:
        parts = {f"_part{i}": array_to_vector(F.col(c).cast("array<double>")) if df.schema[c].dataType.typeName() == "array" else F.col(c)
                 for i, c in enumerate(self.getInputCols())}
        joined = VectorAssembler(inputCols=list(parts), outputCol="_joined").transform(_replace(df, parts))
        out = {self.getOutputCol(): F.col("_joined")}
        if self.getOrDefault(self.arrayCol):
            out[self.getOrDefault(self.arrayCol)] = vector_to_array("_joined")
        return _replace(joined, out).drop("_joined", *parts)
