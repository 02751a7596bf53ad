"""When the usual latency of an endpoint moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.columns import count_rows, utc_hour_start


def best_periods(weights: np.ndarray, values: np.ndarray, penalty: float) -> list[int]:
    """Where to start each period so that weighted squares around the periods' means, plus a penalty per change, are least.

    Goes through the values in order and keeps, for each possible start of the last
    period, the least total so far. A start that is worse by more than the penalty can
    never win again and is dropped, so steady series take linear time.
    """
    values = values - np.average(values, weights=weights)
    n, s, q = (np.append(0, np.cumsum(weights * values**k)) for k in range(3))
    least, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    least[0] = -penalty
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        squares = q[end] - q[starts] - (s[end] - s[starts]) ** 2 / (n[end] - n[starts])
        totals = least[starts] + squares
        best = np.argmin(totals)
        least[end], last[end] = totals[best] + penalty, starts[best]
        starts = np.append(starts[totals <= least[end] + 1e-9 * abs(least[end])], end)
    found, end = [], len(values)
    while end:
        end = int(last[end])
        found.append(end)
    return found[::-1]


def latency_change_points(requests: DataFrame, penalty: float = 10.0) -> DataFrame:
    """The periods of steady latency of each endpoint, with the change from one to the next.

    ``requests`` are edge log rows; a line that stands twice counts once. Latencies are
    averaged per UTC hour as logarithms, so that changes count by their ratio; only these
    averages, one per hour of an endpoint, come together in one task. Returns endpoint,
    first_hour, last_hour, requests, typical_latency and change_ratio (null at first).
    """
    valid = F.col("timestamp").isNotNull() & F.col("endpoint").isNotNull() & (F.col("response_time") >= 1)
    lines = requests.where(valid).dropDuplicates(["file_name", "line_no"])
    hours = lines.groupBy("endpoint", utc_hour_start("timestamp").alias("hour")).agg(count_rows().alias("n"), F.avg(F.ln("response_time")).alias("y"))

    def periods(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("hour", ignore_index=True)
        first = np.array(best_periods(hours["n"].to_numpy(float), hours["y"].to_numpy(), penalty))
        n = np.add.reduceat(hours["n"].to_numpy(), first)
        usual = np.exp(np.add.reduceat((hours["n"] * hours["y"]).to_numpy(), first) / n)
        last = np.append(first[1:], len(hours)) - 1
        return pd.DataFrame(
            {
                "endpoint": hours["endpoint"].iloc[0],
                "first_hour": hours["hour"].to_numpy()[first],
                "last_hour": hours["hour"].to_numpy()[last],
                "requests": n,
                "typical_latency": usual,
                "change_ratio": [None, *(usual[1:] / usual[:-1])],
            }
        )

    schema = "endpoint string, first_hour timestamp, last_hour timestamp, requests long, typical_latency double, change_ratio double"
    return hours.groupBy("endpoint").applyInPandas(periods, schema)
