"""Request volume and error rates by client app and platform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import id_number

_MIN_ERROR_STATUS = 400

# Regexes that extract each field from a user agent like `App/12.1 (Platform; details)`.
_USER_AGENT_PATTERNS = {
    "app": r"^([^/]*)/",
    "version": r"^[^/]*/([0-9]*)",
    "platform": r"\(([^;)]*)",
}


def parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Extract the trimmed `app`, major `version` and `platform`. Missing fields are null."""
    unquoted = F.replace(user_agent, F.lit('"'))
    return {
        name: F.nullif(F.trim(F.regexp_extract(unquoted, pattern, 1)), F.lit(""))
        for name, pattern in _USER_AGENT_PATTERNS.items()
    }


def compute_error_rates(log_records: DataFrame) -> DataFrame:
    """Compute request, user and error counts and the error rate per client.

    Requests are pre-aggregated so each user agent is parsed once per user, not once per request.
    """
    user_id = F.nullif(id_number(F.col("user_id")), F.lit(0))
    return (
        log_records.groupBy("user_agent", "user_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") >= _MIN_ERROR_STATUS).alias("errors"),
        )
        .withColumns(parse_user_agent(F.col("user_agent")))
        .groupBy(*_USER_AGENT_PATTERNS)
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct(user_id).alias("users"),
            F.sum("errors").alias("errors"),
            (F.sum("errors") / F.sum("requests")).alias("error_rate"),
        )
    )
