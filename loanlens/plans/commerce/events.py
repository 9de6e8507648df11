"""User features from a timestamped event log."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.functions.aggregates import first_non_null, last_non_null
from loanlens.operators.columns import aggregate, project
from loanlens.operators.sequences import recent_trends
from loanlens.sources.inputs import read_table

USER_KEY = "user_id"
TREND_LENGTHS = (12, 24, 60, 120)

# event_id is not guaranteed to be unique, so value is the final tiebreaker.
_RECENCY_ORDER = ("ts", "event_id", "value")


def user_event_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends over each user's most recent events, plus their latest and earliest non-null values."""
    events = read_table(spark, data_dir, "events")
    trends = recent_trends(events, [USER_KEY], _RECENCY_ORDER, ["value"], TREND_LENGTHS)
    first_last_exprs = {
        "latest_value": first_non_null("value", _RECENCY_ORDER, descending=True),
        "earliest_value": last_non_null("value", _RECENCY_ORDER, descending=True),
    }
    features = aggregate(
        events, [USER_KEY], {"n_rows": "count(*)", **first_last_exprs}
    ).join(trends, USER_KEY)
    columns = [USER_KEY, "n_rows", *trends.drop(USER_KEY).columns, *first_last_exprs]
    return project(features, columns, {"value_change": "earliest_value - latest_value"})
