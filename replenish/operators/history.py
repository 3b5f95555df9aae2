"""Plans as of many past days in one run.

Sales are reduced to one row per key and sale day first. Each of these rows then counts
towards every later plan day, so the lines are read once however many plan days there
are, and what happened after a plan day never reaches its figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_POLICY, Policy
from replenish.operators.croston import sale_day_rates
from replenish.operators.features import KEY, as_of_each, bound_values, trailing_seasonal_history
from replenish.operators.forecast import daily_demand, lead_time_total
from replenish.operators.planning import reorder_points

HISTORY_COLUMNS = (
    "plan_date",
    *KEY,
    "category",
    "current_stock",
    "annual_sales",
    "seasonal_avg_monthly",
    "lead_time_demand",
    "safety_stock",
    "reorder_point",
    "ideal_order_qty",
)


def month_ends(reports: DataFrame, sales: DataFrame) -> Column:
    """The last day of every month with a stock report, up to the latest sale, as one array
    (bounded by the calendar)."""
    month = F.last_day("report_date")
    return reports.select(month.alias("day")).where(F.col("day") <= bound_values(sales)[1]).agg(F.array_sort(F.collect_set("day"))).scalar()


def stock_as_of(reports: DataFrame, dates: Column) -> DataFrame:
    """The stock of each plan day: the reports that hold on it."""
    held = reports.withColumn("plan_date", F.explode(dates)).where("plan_date >= report_date and (valid_to is null or plan_date <= valid_to)")
    return held.select("plan_date", *KEY, "current_stock")


def demand_as_of(stock: DataFrame, sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keys of ``stock(plan_date, product, location, ...)`` with their daily Croston ``rate``
    from the sales up to the plan day, 0 without any: the rate after the last sale day by then."""
    rates = sale_day_rates(stock, sales, policy, every_day=True).select(
        *KEY, F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("plan_date"), "rate"
    )
    # Rates and plan days of a key in one line by date; each plan day takes the rate before it.
    both = stock.withColumn("rate", F.lit(None).cast("double")).withColumn("planned", F.lit(True)).unionByName(rates, allowMissingColumns=True)
    last = F.last("rate", ignorenulls=True).over(Window.partitionBy(*KEY).orderBy("plan_date", F.col("planned").isNotNull()))
    return both.withColumn("rate", F.coalesce(last, F.lit(0.0))).where("planned").drop("planned")


def location_plan_history(sales: DataFrame, reports: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The location plan as of the end of every month with a stock report: one row per plan
    day and key in stock that day. ``reports`` is the stock history with the last day on which
    each report holds. Lead-time demand comes from Croston's rate."""
    dates = month_ends(reports, sales)
    stock = stock_as_of(reports, dates)
    days = daily_demand(sales).withColumnRenamed("demand", "quantity")
    stocked = days.join(stock.select(*KEY).distinct(), list(KEY), "left_semi")
    open_days = sales.select("sale_date").distinct()
    figures = trailing_seasonal_history(as_of_each(stocked, dates), policy, as_of_each(open_days, dates)).withColumnRenamed("anchor", "plan_date")
    total = lead_time_total(F.greatest(F.col("rate"), F.lit(0.0)) * policy.lead_time_days, policy)
    keys = demand_as_of(stock, sales, policy).withColumn("lead_time_demand", total)
    keys = keys.join(figures, ["plan_date", *KEY], "left").fillna(0.0, ["annual_sales", "recent_sales", "seasonal_avg_monthly"])
    return reorder_points(keys, policy).select(*HISTORY_COLUMNS)
