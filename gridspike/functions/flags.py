"""Threshold flags on prices, demand and temperature.

A NULL input never raises a flag: every flag is ``when(test, 1).otherwise(0)``
rather than a boolean cast, which would keep the NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPIKE_PRICE = 300          # $/MWh; a spike is strictly above
EXTREME_PRICE = 1000       # $/MWh; an extreme spike is strictly above
TEMP_LOW = 5               # deg C; extreme at or below
TEMP_HIGH = 30             # deg C; extreme at or above
DEMAND_EDGES = (4500, 6000)  # MW; Low below the first, Medium below the second
DEMAND_LABELS = ("Low demand", "Medium demand", "High demand")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spike_flag(price="rrp", threshold: float = SPIKE_PRICE) -> Column:
    return F.when(_col(price) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def negative_flag(price="rrp") -> Column:
    return F.when(_col(price) < F.lit(0), F.lit(1)).otherwise(F.lit(0))


def extreme_price_flag(price="rrp", threshold: float = EXTREME_PRICE) -> Column:
    return spike_flag(price, threshold)


def temp_extreme_flag(temp="temperature_2m", low: float = TEMP_LOW, high: float = TEMP_HIGH) -> Column:
    t = _col(temp)
    return F.when((t <= F.lit(low)) | (t >= F.lit(high)), F.lit(1)).otherwise(F.lit(0))


def demand_bucket(demand="total_demand", edges=DEMAND_EDGES, labels=DEMAND_LABELS) -> Column:
    """Bucket label by demand; a NULL demand falls in the last (highest) bucket."""
    d = _col(demand)
    out = F.when(d < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        out = out.when(d < F.lit(edge), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))
