"""Jobs that send each date's latest delivery downstream. Their output is unaffected by compaction."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.catalog import Feed, is_registered, read_feeds
from tallydock.columns import RUN_ID, SITE_DATE
from tallydock.functions.numbers import MAX_PRECISION
from tallydock.lake.deliveries import read_delivered_rows, get_latest_deliveries
from tallydock.lake.extracts import Extracts
from tallydock.lake.snapshots import SnapshotPublisher
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.runtime.concurrency import run_concurrently
from tallydock.runtime.scratch import BoundedFrame, materialize
from tallydock.sources.landing import SELECT_ALL, Selection
from tallydock.sources.tables import Tables, read_table

_SITE_DATE_SCHEMA = "site_id string, biz_dt date"
_TRACE_SCHEMA = f"""{_SITE_DATE_SCHEMA}, runs_loaded bigint, runs_stored bigint, table_rows bigint, file_id bigint, export_rows bigint,
    export_total decimal(38,4), source_biz_dt date, warehouse_rows bigint, warehouse_total decimal(38,4)"""


def export_deliveries(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
) -> DataFrame:
    """Export the latest successful delivery of every loaded feed, site and date, unmasked, with a control record.

    A date without one gets an empty extract. If a delivery's rows cannot be found, the job fails without overwriting
    any of that feed's extracts. Returns each extract's ``control_rows``.
    """
    lake = lake or Lake(spark)

    def export_feed(feed: Feed, deliveries: BoundedFrame) -> DataFrame:
        selected = deliveries.narrow(selection.apply)
        columns = [field.column for field in feed.fields]
        total_col = feed.total_field and feed.total_field.column
        delivered_df = read_delivered_rows(lake, feed, selected)
        return (
            _extracts(lake, feed)
            .write(delivered_df, columns, total_col, selected.frame)
            .controls.frame
        )

    return _for_each_feed(
        lake,
        tables,
        selection,
        export_feed,
        f"{_SITE_DATE_SCHEMA}, control_rows bigint",
    )


def publish_deliveries(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
    policy: str = "PREVIOUS",
) -> DataFrame:
    """Publish a snapshot for every loaded feed, site and date to ``warehouse.<table>_by_date``.

    ``policy`` handles dates without rows: by default, the latest earlier non-empty delivery is carried forward.
    Returns the ``source_biz_dt`` and row ``count`` of each selected date in the target after publishing.
    """
    lake = lake or Lake(spark)

    def publish_feed(feed: Feed, deliveries: BoundedFrame) -> DataFrame:
        requests_df = selection.apply(deliveries.frame).selectExpr(
            "site_id", "biz_dt AS requested_dt"
        )
        target_df = SnapshotPublisher(
            lake, feed, policy, dated=True
        ).publish_deliveries(deliveries, requests_df)
        return selection.apply(target_df).groupBy(*SITE_DATE, "source_biz_dt").count()

    return _for_each_feed(
        lake,
        tables,
        selection,
        publish_feed,
        f"{_SITE_DATE_SCHEMA}, source_biz_dt date, count bigint",
    )


def trace_deliveries(
    spark: SparkSession,
    tables: Tables,
    selection: Selection = SELECT_ALL,
    lake: Lake | None = None,
) -> DataFrame:
    """Compare the run log with the table, extract and warehouse contents for every loaded feed, site and date.

    ``runs_loaded`` and the latest successful ``file_id`` come from the log. All other metrics are read from the
    written files. Totals are null for a feed without a total field.
    """
    lake = lake or Lake(spark)

    def trace_feed(feed: Feed, deliveries: BoundedFrame) -> DataFrame:
        dfs = [deliveries.frame.drop(RUN_ID), *_written_rows(lake, feed)]
        combined_df = selection.apply(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        )

        def sum_amount(layer: str) -> Column:
            amount = F.when(F.col("place") == layer, F.col("amount"))
            total = F.sum(
                amount.try_cast(f"decimal({MAX_PRECISION},{feed.total_scale})")
            )
            return F.coalesce(total, F.lit(0 if feed.total_field else None)).alias(
                f"{layer}_total"
            )

        return combined_df.groupBy(*SITE_DATE).agg(
            *(
                F.max(name).alias(name)
                for name in ("runs_loaded", "file_id", "source_biz_dt")
            ),
            *(
                F.count_if(F.col("place") == layer).alias(f"{layer}_rows")
                for layer in ("table", "export", "warehouse")
            ),
            *map(sum_amount, ("export", "warehouse")),
            F.count_distinct(RUN_ID).alias("runs_stored"),
        )

    return _for_each_feed(lake, tables, selection, trace_feed, _TRACE_SCHEMA)


def _written_rows(lake: Lake, feed: Feed) -> list[DataFrame]:
    """Project the trace columns from the feed's table, extracts and warehouse table, with the layer in ``place``."""
    extracts = _extracts(lake, feed)
    warehouse = SnapshotPublisher(lake, feed, dated=True).target
    export_amount_sql = (
        f"cells[{feed.fields.index(feed.total_field)}]" if feed.total_field else "NULL"
    )
    warehouse_amount_sql = (
        f"`{feed.total_field.column}`" if feed.total_field else "NULL"
    )

    def tag_layer(
        df: DataFrame, layer: str, amount_sql: str, *extra_cols: str
    ) -> DataFrame:
        return df.selectExpr(
            *SITE_DATE,
            f"'{layer}' AS place",
            f"try_cast({amount_sql} AS string) AS amount",
            *extra_cols,
        )

    dfs = [
        tag_layer(
            lake.table(feed.table).read(),
            "table",
            "NULL",
            RUN_ID,
            "date(NULL) AS source_biz_dt",
        )
    ]
    if extracts.data.exists():
        dfs.append(tag_layer(extracts.read(), "export", export_amount_sql))
    if warehouse.exists():
        dfs.append(
            tag_layer(
                warehouse.read(), "warehouse", warehouse_amount_sql, "source_biz_dt"
            )
        )
    return dfs


def _extracts(lake: Lake, feed: Feed) -> Extracts:
    return Extracts(lake, f"{feed.table}_latest")


def _for_each_feed(
    lake: Lake,
    tables: Tables,
    selection: Selection,
    job: Callable[[Feed, BoundedFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``job`` concurrently for the selected feeds that have a table, and union the results with ``feed_id``."""
    feeds_df, fields_df = (
        read_table(lake.spark, in_force(tables, lake), name)
        for name in ("feeds", "feed_fields")
    )
    feeds = read_feeds(selection.apply(feeds_df).where(is_registered()), fields_df)
    empty_df = lake.spark.createDataFrame([], f"feed_id string, {schema}").limit(0)

    def process_feed(feed: Feed) -> DataFrame:
        deliveries = get_latest_deliveries(lake, feed)
        if not deliveries.rows:
            return empty_df
        result_df = job(feed, deliveries).withColumn("feed_id", F.lit(feed.feed_id))
        return materialize(
            result_df.select(
                *(F.col(name).try_cast(dtype) for name, dtype in empty_df.dtypes)
            )
        ).frame

    results = run_concurrently(
        lake.spark,
        [
            partial(process_feed, feed)
            for feed in feeds
            if lake.table(feed.table).exists()
        ],
    )
    return reduce(DataFrame.union, results, empty_df)
