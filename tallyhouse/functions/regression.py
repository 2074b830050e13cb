"""Aggregate expressions for weighted linear regression."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when


@dataclass(frozen=True)
class WeightedLinearFit:
    """Weighted least-squares fit of ``y`` on ``x``. Rows with a null ``weight`` are ignored."""

    x: Column
    y: Column
    weight: Column

    def mean(self, value: Column) -> Column:
        """Return the weighted mean, or null if the total weight is zero or null."""
        return try_divide(F.sum(self.weight * value), F.sum(self.weight))

    @property
    def covariation(self) -> Column:
        """The weighted sum of products of the deviations of ``x`` and ``y``."""
        return self._with_x(self.y)

    @property
    def variation(self) -> Column:
        """The weighted sum of squared deviations of ``x``."""
        return self._with_x(self.x)

    @property
    def slope(self) -> Column:
        """The regression slope, or null if ``x`` is constant."""
        return try_divide(self.covariation, self.variation)

    def _with_x(self, value: Column) -> Column:
        weighted_x = self.weight * self.x
        centered_sum = F.sum(weighted_x * value) - F.sum(weighted_x) * self.mean(value)
        # If x is constant, the difference above is only floating-point error.
        return when(F.min(self.x) < F.max(self.x), centered_sum).otherwise(0.0)
