import math
from collections import Counter

from stockwave.session import cut_lineage

AMOUNTS = "position_id long, amount double, event_time long"
POSITIONS = "position_id long, warehouse string, product string, event_time long"
MESSAGES = "user_id long, message_id long"
REPOSTS = "user_id long, subscriber_id long, message_id long"


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def checkpoint_plans(spark, monkeypatch, module):
    """The plans of the frames that a module checkpoints from now on, filled as it runs."""
    plans = []

    def kept(df, partitioned=False):
        adaptive = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        return cut_lineage(df, partitioned)

    monkeypatch.setattr(module, "cut_lineage", kept)
    return plans


def plan_of(df):
    """The physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()
