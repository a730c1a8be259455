"""A/B tests: how two groups of users differ, and whether chance could explain it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.gold import ADD_TO_CART, PURCHASE, count_type
from shopstream.operators.silver import with_silver

METRICS = ["converted", "revenue", "cart_adds"]
#: Standard errors to each side that hold 95% of what chance gives.
CERTAINTY = 1.96


def user_metrics(silver: DataFrame) -> DataFrame:
    """Per user: whether they bought, what they spent and how often they filled their cart."""
    return silver.groupBy("user_id").agg(
        F.max((F.col("event_type") == PURCHASE).cast("int")).cast("double").alias("converted"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"),
        count_type(ADD_TO_CART).cast("double").alias("cart_adds"),
    )


def odd_ids(user_id: Column) -> Column:
    """An assignment by the last digit of the id, for tests that keep no assignment of their own."""
    return F.substring(user_id, -1, 1).isin("1", "3", "5", "7", "9")


def experiment_results(users: DataFrame, in_treatment: Column, metrics: list[str]) -> DataFrame:
    """One row per metric, a double column of ``users``, with the difference in means and its 95% interval.

    With fewer than two users in a group there is no interval.
    """
    marked = users.withColumn("treated", F.coalesce(in_treatment, F.lit(False)))
    groups = {"control": ~F.col("treated"), "treatment": F.col("treated")}
    sums = [F.count_if(member).alias(f"{name}_users") for name, member in groups.items()]
    for metric in metrics:
        for name, member in groups.items():
            value = F.when(member, F.col(metric))
            sums += [F.avg(value).alias(f"{metric}_{name}_mean"), F.var_samp(value).alias(f"{metric}_{name}_variance")]
    totals = marked.agg(*sums)
    rows = [
        totals.select(
            F.lit(metric).alias("metric"), "control_users", "treatment_users",
            *(F.col(f"{metric}_{name}_{part}").alias(f"{name}_{part}") for part in ("mean", "variance") for name in groups),
        )
        for metric in metrics
    ]
    difference = F.col("treatment_mean") - F.col("control_mean")
    enough = (F.col("control_users") > 1) & (F.col("treatment_users") > 1)
    error = F.sqrt(F.try_divide("control_variance", "control_users") + F.try_divide("treatment_variance", "treatment_users"))
    margin = F.when(enough, CERTAINTY * error)
    found = reduce(DataFrame.unionByName, rows).withColumns({"difference": difference, "ci_low": difference - margin, "ci_high": difference + margin})
    return found.drop("control_variance", "treatment_variance").withColumn("significant", (F.col("ci_low") > 0) | (F.col("ci_high") < 0))


# Reference SQL (DuckDB) over the table event_log.
EXPERIMENT_RESULTS_SQL = with_silver(f"""
, users AS (
    SELECT user_id, right(user_id, 1) IN ('1', '3', '5', '7', '9') AS treated,
           CAST(bool_or(event_type = 'purchase') AS INT)::DOUBLE AS converted, COALESCE(SUM(amount), 0)::DOUBLE AS revenue,
           count_if(event_type = 'add_to_cart')::DOUBLE AS cart_adds
    FROM silver GROUP BY user_id),
tall AS (UNPIVOT users ON converted, revenue, cart_adds INTO NAME metric VALUE v),
means AS (
    SELECT metric, COUNT(*) FILTER (NOT treated) AS control_users, COUNT(*) FILTER (treated) AS treatment_users,
           AVG(v) FILTER (NOT treated) AS control_mean, AVG(v) FILTER (treated) AS treatment_mean,
           {CERTAINTY} * sqrt(var_samp(v) FILTER (NOT treated) / COUNT(*) FILTER (NOT treated)
                       + var_samp(v) FILTER (treated) / COUNT(*) FILTER (treated)) AS margin
    FROM tall GROUP BY metric)
SELECT metric, control_users, treatment_users, control_mean, treatment_mean, treatment_mean - control_mean AS difference,
       difference - margin AS ci_low, difference + margin AS ci_high, ci_low > 0 OR ci_high < 0 AS significant
FROM means
""")
