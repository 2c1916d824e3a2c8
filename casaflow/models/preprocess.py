"""Fitted preprocessing stages: state coder, mean imputer, population scaler.

Each is a Spark ML ``Estimator``/``Model`` pair that persists with the
default params writer, so a ``PipelineModel`` of them saves and reloads and
later rows are prepared exactly as the fitting rows were. Fitting runs one
aggregation over the fitting rows; only the fitted statistics (a few numbers
per column) reach the driver, and transforming is a plain projection.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _HasColumns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to fit and transform",
                      typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


# ---------------------------------------------------------------------------
# State coder


class StateCoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Maps ``state`` to its first-appearance code; unseen states get -1."""

    states = Param(Params._dummy(), "states", "states in code order",
                   typeConverter=TypeConverters.toListString)
    inputCol = Param(Params._dummy(), "inputCol", "state column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "code column", TypeConverters.toString)

    @keyword_only
    def __init__(self, states=None, inputCol="state", outputCol="state_encoding"):
        super().__init__()
        self._setDefault(states=[], inputCol="state", outputCol="state_encoding")
        self._set(**self._input_kwargs)

    def dictionary(self, spark) -> DataFrame:
        states = self.getOrDefault(self.states)
        return spark.createDataFrame(list(zip(states, range(len(states)))), "state string, code int")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        states = self.getOrDefault(self.states)
        mapping = F.create_map(*[x for i, s in enumerate(states) for x in (F.lit(s), F.lit(i))]) \
            if states else F.create_map().cast("map<string,int>")
        code = F.coalesce(F.element_at(mapping, F.col(self.getOrDefault(self.inputCol))), F.lit(-1))
        return dataset.withColumn(self.getOrDefault(self.outputCol), code.cast("int"))


class StateCoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Codes states 0.. in order of their first row by (property_id, landed_at)."""

    inputCol = Param(Params._dummy(), "inputCol", "state column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "code column", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="state", outputCol="state_encoding"):
        super().__init__()
        self._setDefault(inputCol="state", outputCol="state_encoding")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> StateCoderModel:
        col = self.getOrDefault(self.inputCol)
        firsts = dataset.groupBy(col).agg(F.min(F.struct("property_id", "landed_at")).alias("f"))
        ordered = firsts.orderBy("f").select(col).collect()
        return StateCoderModel(states=[r[0] for r in ordered], inputCol=col,
                               outputCol=self.getOrDefault(self.outputCol))


# ---------------------------------------------------------------------------
# Mean imputer


class MeanImputerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = dict(zip(self.getInputCols(), self.getOrDefault(self.means)))
        return dataset.withColumns({c: F.coalesce(F.col(c), F.lit(m)) for c, m in fills.items()})


class MeanImputer(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with the mean of the fitting rows; an all-null column fails the fit."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MeanImputerModel:
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(c).alias(c) for c in cols]).first()
        empty = [c for c in cols if row[c] is None]
        if empty:
            raise ValueError(f"cannot impute: no values at all in column(s) {', '.join(empty)}")
        return MeanImputerModel(inputCols=cols, means=[float(row[c]) for c in cols])


# ---------------------------------------------------------------------------
# Population scaler


class PopulationScalerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted deviations (0 becomes 1)",
                   TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales))
        return dataset.withColumns({
            c: ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) for c, m, s in stats})


class PopulationScaler(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores with the mean and population deviation of the fitting rows.

    A constant column divides by 1. (MLlib's scaler uses the sample deviation.)
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = [F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols] + \
               [F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m_{c}"] or 0.0) for c in cols]
        scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in cols]
        return PopulationScalerModel(inputCols=cols, means=means, scales=scales)
