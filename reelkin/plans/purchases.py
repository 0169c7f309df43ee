"""Reports on the purchase files: ``customer_id,product,amount`` lines. Amounts are decimals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.operators.layout import union_by_name
from reelkin.operators.ranking import with_global_rank
from reelkin.sources.delimited import parse_positional
from reelkin.sources.layouts import PURCHASES
from reelkin.sources.lines import (
    select_accepted,
    select_rejected,
    materialize_aggregates,
)
from reelkin.sources.tables import Data, load
from reelkin.storage.output import Output
from reelkin.storage.scratch import materialize

BANDS = 100
PERCENTS = [1, 5, 25, 50, 75, 95, 99]
# The rank error of an approximate percentile is at most value count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def customer_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Return each customer's exact ``total``, net of refunds."""
    return _sum_by_customer(select_accepted(_parse_purchases(spark, data)))


def customers_by_spend(spark: SparkSession, data: Data) -> DataFrame:
    """Return customer totals in descending order."""
    return customer_totals(spark, data).orderBy(_spend_order())


def spend_by_customer(
    spark: SparkSession, data: Data, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Rank all customers by their exact total, and write the ranking in order."""
    output = Output(spark, out, strict)
    summary = materialize_aggregates(
        _parse_purchases(spark, data), "customer_id", F.sum("amount").alias("total")
    )
    output.quarantine("purchase_lines", select_rejected(summary))
    ranking = with_global_rank(select_accepted(summary), _spend_order())
    return output.table("spend_by_customer").publish(
        ranking.select("rank", "customer_id", "total")
    )


def spend_concentration(spark: SparkSession, data: Data) -> DataFrame:
    """Bucket customers into 100 equal-sized bands by spend and compute the cumulative share."""
    ranking = with_global_rank(customer_totals(spark, data), _spend_order())
    band = F.expr(f"1 + {BANDS} * (rank - 1) div {ranking.count()}").cast("int")
    bands = ranking.groupBy(band.alias("band")).agg(
        F.count("*").alias("customer_count"),
        F.sum("total").alias("band_total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    running_total = F.sum("band_total").over(Window.orderBy("band"))
    grand_total = F.sum("band_total").over(Window.partitionBy())
    running_share = F.try_divide(
        running_total.cast("double"), grand_total.cast("double")
    )
    return bands.withColumns(
        {"running_total": running_total, "running_share": running_share}
    )


def approx_spend_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate percentiles of purchase amounts and customer totals without sorting."""
    purchases = select_accepted(_parse_purchases(spark, data))
    measures = {
        "amount": purchases.select("amount"),
        "customer_total": _sum_by_customer(purchases).select("total"),
    }
    values = materialize(
        union_by_name(
            df.toDF("value").withColumn("measure", F.lit(name))
            for name, df in measures.items()
        )
    )
    # The sketch stores doubles, so a second pass maps each quantile back to an exact decimal value.
    double_value = F.col("value").cast("double")
    fractions = [percent / 100 for percent in PERCENTS]
    quantiles = values.groupBy("measure").agg(
        F.percentile_approx(double_value, fractions, QUANTILE_ACCURACY).alias("cuts")
    )
    estimates = [
        F.struct(
            F.lit(percent).alias("percent"),
            F.min(F.when(F.col("rough") == F.col("cuts")[index], F.col("value"))).alias(
                "estimate"
            ),
            F.count("*").alias("value_count"),
        )
        for index, percent in enumerate(PERCENTS)
    ]
    return (
        values.withColumn("rough", double_value)
        .join(F.broadcast(quantiles), "measure")
        .groupBy("measure")
        .agg(F.array(*estimates).alias("estimates"))
        .select("measure", F.inline("estimates"))
    )


def _parse_purchases(spark: SparkSession, data: Data) -> DataFrame:
    return parse_positional(load(spark, data, "purchase_lines"), PURCHASES)


def _sum_by_customer(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.sum("amount").alias("total"))


def _spend_order() -> list[Column]:
    return [F.desc("total"), F.asc("customer_id")]
