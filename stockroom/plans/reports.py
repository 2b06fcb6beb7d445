"""Exports of the units reports: SQL views, JSON and XML.

The year-by-group report has one row per year, so each export is one small global
aggregate: rows are collected with their year, sorted inside the
aggregate, and joined into a single document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans.stock import REPORT_GROUPS, REPORT_YEARS, group_year_units_pivot, year_group_units_pivot


def report_json(report: DataFrame, order_col: str) -> DataFrame:
    """One row, ``json``: the report as a JSON array ordered by ``order_col``."""
    cols = [order_col] + [c for c in report.columns if c != order_col]
    rows = F.sort_array(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in cols])))
    if cols != report.columns:
        rows = F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in report.columns]))
    return report.agg(F.to_json(rows).alias("json"))


def xml_name(column: str) -> str:
    """Element name for a column: spaces removed, other characters kept."""
    return column.replace(" ", "")


def report_xml(report: DataFrame, order_col: str) -> DataFrame:
    """One row, ``xml``: a ``row`` element per report row, ordered, no root."""
    renamed = F.struct(*[F.col(f"`{c}`").alias(xml_name(c)) for c in report.columns])
    row_xml = F.regexp_replace(F.to_xml(renamed, {"rowTag": "row", "indent": ""}), r"\s+$", "")
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("k"), row_xml.alias("x"))))
    return report.agg(F.array_join(F.transform(ordered, lambda r: r["x"]), "").alias("xml"))


def year_group_report_json(spark: SparkSession, root: str) -> DataFrame:
    """The year-by-group units report as one JSON array ordered by year."""
    return report_json(year_group_units_pivot(spark, root), "years")


def year_group_report_xml(spark: SparkSession, root: str) -> DataFrame:
    """The year-by-group units report as XML row elements ordered by year."""
    return report_xml(year_group_units_pivot(spark, root), "years")


def publish_units_views(spark: SparkSession, root: str) -> None:
    """Create or replace the views ``group_year_units`` and ``year_group_units``."""
    group_year_units_pivot(spark, root).createOrReplaceTempView("group_year_units")
    year_group_units_pivot(spark, root).createOrReplaceTempView("year_group_units")


def sales_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Both units reports as SQL users read them, one row per view row and units column."""
    publish_units_views(spark, root)
    years = ", ".join(f"`{year}`" for year in REPORT_YEARS)
    groups = ", ".join(f"`{group}`" for group in REPORT_GROUPS)
    return spark.sql(f"""
        SELECT 'group_year_units' AS view_name, stock_group, CAST(year AS INT) AS year, units
        FROM group_year_units UNPIVOT INCLUDE NULLS (units FOR year IN ({years}))
        UNION ALL
        SELECT 'year_group_units', stock_group, years, units
        FROM year_group_units UNPIVOT INCLUDE NULLS (units FOR stock_group IN ({groups}))
    """)
