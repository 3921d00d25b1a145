"""Jobs that inspect and transform a curated history table, by default ``ledger_postings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.columns import SITE_DATE, SITE_DATE_RUN
from tallydock.functions.numbers import sum_or_zero
from tallydock.functions.text import parse_flag, replace_unsupported, trim
from tallydock.lake.store import Lake
from tallydock.operators import history
from tallydock.operators.joins import stamp
from tallydock.sources.tables import Tables, read_table

LEDGER = "ledger_postings"
LEDGER_SOURCE = "GLX"
MAIN_COLUMNS = (
    "posting_id",
    "account_no",
    "amount",
    "currency",
    "value_ts",
    "narrative",
)
AMOUNT_TOTAL_TYPE = "decimal(38,3)"


def latest_run_view(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the rows of the latest run for each site and date, regardless of its status."""
    columns = (
        *SITE_DATE_RUN,
        "posting_id",
        "account_no",
        "amount",
        "currency",
        "value_ts",
    )
    return history.latest_run_rows(read_table(spark, tables, LEDGER).select(*columns))


def partition_control_totals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute row counts and exact amount and fee totals for every site, date and run.

    Fees are stored as strings, and each is rounded to cents. Non-blank fees that are not numeric or have more than
    16 integer digits are counted in ``bad_fees``.
    """
    fee_text = F.col("fee_txt")
    fee = F.when(
        fee_text.rlike(r"\A[+-]?(?:\d{1,16}(?:\.\d*)?|\.\d+)\z"),
        fee_text.try_cast("decimal(19,2)"),
    )
    postings = (
        read_table(spark, tables, LEDGER)
        .withColumn("fee_txt", trim("fee_txt"))
        .withColumn("fee", fee)
    )
    totals = history.run_totals(
        postings,
        sum_or_zero("amount", AMOUNT_TOTAL_TYPE).alias("amount_total"),
        sum_or_zero("fee", "decimal(38,2)").alias("fee_total"),
        F.count_if((fee_text != "") & F.col("fee").isNull()).alias("bad_fees"),
    )
    other_run_rows = F.sum("row_count").over(Window.partitionBy(*SITE_DATE)) - F.col(
        "row_count"
    )
    return totals.select(
        *SITE_DATE_RUN,
        "row_count",
        other_run_rows.alias("other_run_rows"),
        "amount_total",
        "fee_total",
        "bad_fees",
    )


def audit_lake_against_log(
    spark: SparkSession, tables: Tables, feed_id: str = LEDGER
) -> DataFrame:
    """Reconcile the runs stored in a table against the run log.

    A ``finding`` is unlogged, leftover (rows of a failed run), unfinished, no_rows (a successful run whose
    rows are missing) or ok. ``visible`` marks the runs that appear in latest-run views.
    """
    stored_runs = history.run_totals(read_table(spark, tables, feed_id)).withColumn(
        "visible", history.is_latest_run()
    )
    logged_runs = read_table(spark, tables, "run_log").where(
        (F.col("feed_id") == feed_id) & F.col("site_id").isNotNull()
    )
    finding = """CASE WHEN status IS NULL THEN 'unlogged'
                      WHEN row_count IS NULL THEN if(status = 'S', 'no_rows', 'ok')
                      WHEN status = 'F' THEN 'leftover'
                      WHEN status != 'S' THEN 'unfinished'
                      ELSE 'ok' END AS finding"""
    return stored_runs.join(logged_runs, [*SITE_DATE_RUN], "full").selectExpr(
        *SITE_DATE_RUN,
        "status",
        "coalesce(row_count, 0) AS row_count",
        finding,
        "visible IS TRUE AS visible",
    )


def parse_flag_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert the reversal flags to booleans, and mark unparseable values as invalid."""
    flags = read_table(spark, tables, LEDGER).select(
        "posting_id", "proc_instance_id", "reversal_flg"
    )
    parsed_flags = flags.withColumn("reversed", parse_flag(F.col("reversal_flg")))
    return parsed_flags.withColumn("valid", F.col("reversed").isNotNull())


def replace_unsupported_chars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Replace characters that the warehouse cannot store in holder names and narratives."""
    text_columns = ("holder_name", "narrative")
    cleaned_df = read_table(spark, tables, LEDGER).select(
        "posting_id",
        "proc_instance_id",
        *[replace_unsupported(name).alias(name) for name in text_columns],
        F.struct(*text_columns).alias("before"),
    )
    return cleaned_df.withColumn(
        "changed", F.struct(*text_columns) != F.col("before")
    ).drop("before")


def enrich_orders_from_lookup(
    spark: SparkSession, tables: Tables, lake: Lake | None = None
) -> DataFrame:
    """Enrich each order with its customer's name and nation, and append the result to the ``orders_stamped`` journal."""
    orders, customers, nations = (
        read_table(spark, tables, name) for name in ("orders", "customer", "nation")
    )
    customer_lookup = customers.join(
        nations, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    ).selectExpr(
        "c_custkey AS o_custkey", "c_name AS derived_cif", "n_name AS actual_site_id"
    )
    journal_entry = (
        (lake or Lake(spark))
        .journal("orders_stamped")
        .append(stamp(orders, customer_lookup, "o_custkey"))
    )
    return journal_entry.rows.select(
        "o_orderkey", "o_custkey", "derived_cif", "actual_site_id", "matched"
    )
