"""The purchase and spend models as Spark ML estimators.

They take part in pipelines and cross-validation, and are saved and loaded like
any other stage.  All penalties of a search are fitted in the same Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.models import purchase_log_likelihood, spend_log_likelihood
from basketlens.operators.fitting import fit_purchase, fit_spend


def _number(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toFloat)


class _Penalised(Params):
    penalty = _number("penalty", "weight of the sum of squared parameters")


class _Fitted(Model, _Penalised, DefaultParamsReadable, DefaultParamsWritable):
    """A model whose parameters are ML params, which is all that saving it takes."""

    parameters: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[float, ...]:
        return tuple(self.getOrDefault(name) for name in self.parameters)


class PurchaseHistoryModel(_Fitted):
    """Adds ``ll``, the BG/NBD log-likelihood of each purchase history."""

    parameters = ("r", "alpha", "a", "b")
    r = _number("r", "shape of the purchase rates")
    alpha = _number("alpha", "rate of the purchase rates, in the unit of the histories' times")
    a = _number("a", "first shape of the chance to stop buying")
    b = _number("b", "second shape of the chance to stop buying")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("ll", purchase_log_likelihood("frequency", "recency", "tenure", *self.values))


class AverageSpendModel(_Fitted):
    """Adds ``ll``, the Gamma-Gamma log-likelihood of each customer's average spend."""

    parameters = ("p", "q", "v")
    p = _number("p", "shape of a customer's spends")
    q = _number("q", "shape of the customers' spend rates")
    v = _number("v", "scale of the customers' spend rates")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("ll", spend_log_likelihood("frequency", "monetary", *self.values))


class _ModelEstimator(Estimator, _Penalised, DefaultParamsReadable, DefaultParamsWritable):
    model: type[_Fitted]
    fit_penalties = None   # fits several penalties at once

    @keyword_only
    def __init__(self, *, penalty: float = 0.001):
        super().__init__()
        self._set(penalty=penalty)

    def _fit(self, dataset: DataFrame) -> _Fitted:
        return self._fit_all(dataset, [self.getOrDefault("penalty")])[0]

    def _fit_all(self, dataset: DataFrame, penalties: Sequence[float]) -> list[_Fitted]:
        fitted = type(self).fit_penalties(dataset, penalties)
        return [self.model()._set(penalty=penalty, **dict(zip(self.model.parameters, found.params)))
                for penalty, found in zip(penalties, fitted)]

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, _Fitted]]:
        return enumerate(self._fit_all(dataset, [maps.get(self.penalty, self.getOrDefault("penalty")) for maps in paramMaps]))


class PurchaseHistoryEstimator(_ModelEstimator):
    """Penalised BG/NBD fit on ``frequency``, ``recency`` and ``tenure``."""

    model = PurchaseHistoryModel
    fit_penalties = staticmethod(lambda data, penalties: fit_purchase(data, list(penalties))[()])


class AverageSpendEstimator(_ModelEstimator):
    """Penalised Gamma-Gamma fit on ``frequency`` and ``monetary``."""

    model = AverageSpendModel
    fit_penalties = staticmethod(lambda data, penalties: fit_spend(data, list(penalties))[()])


class LogLikelihoodEvaluator(Evaluator):
    """Sum of ``ll`` over all rows; the larger, the better the model predicts them."""

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(F.sum("ll")).first()[0] or 0.0

    def isLargerBetter(self) -> bool:
        return True
