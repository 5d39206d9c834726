"""Sale detail queries: the widened order lines, keyword search and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import orders as O
from shoppulse.operators import sales as S
from shoppulse.sources.tables import read_table

DEFAULT_DAY = "2025-03-02"


def _clean(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Clean orders; with day, at least all of that day."""
    raw = read_table(spark, tables_dir, "order_info", ["id", "msg_offset", "create_time", "total_amount", "user_id"])
    return O.clean_orders(O.messages_of_day(raw, day) if day else raw, ["user_id"])


def _details(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return S.sale_details(
        read_table(spark, tables_dir, "order_detail", ["id", "order_id", "sku_id", "order_price"]),
        _clean(spark, tables_dir, day),
        read_table(spark, tables_dir, "user_info", ["id", "gender", "user_level", "birthday"]),
        read_table(spark, tables_dir, "sku_info", ["id", "sku_name", "tm_id"]),
    )


def sale_detail_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with buyer and product attributes."""
    return _details(spark, tables_dir)


def sale_detail_search(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, keyword: str = "gold") -> DataFrame:
    """Sale details of a day matching every keyword term."""
    return S.search(_details(spark, tables_dir, day), day, keyword)


def sale_detail_page(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, keyword: str = "", page: int = 2, size: int = 20
) -> DataFrame:
    """One page of matches with the total match count."""
    S.check_page(page, size)
    matches = S.search(_details(spark, tables_dir, day), day, keyword)
    return S.page_with_total(matches, page, size, ["order_detail_id", "sku_name", "sku_price"])


def sale_age_share(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, keyword: str = "") -> DataFrame:
    """Count and share of a day's matches by buyer age band."""
    return S.age_share(S.search(_details(spark, tables_dir, day), day, keyword))


def sale_gender_share(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, keyword: str = "") -> DataFrame:
    """Count and share of a day's matches by buyer gender."""
    return S.gender_share(S.search(_details(spark, tables_dir, day), day, keyword))


def sale_search_report(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, keyword: str = "", page: int = 1, size: int = 20
) -> DataFrame:
    """The search response: total, one page of details, age and gender counts."""
    S.check_page(page, size)
    return S.search_report(S.search(_details(spark, tables_dir, day), day, keyword), page, size)


def sales_age_gender_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows and revenue by age band and gender with all subtotals."""
    return S.age_gender_cube(_details(spark, tables_dir))


def sales_by_brand_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and revenue per day and brand."""
    return S.sales_by_brand_day(
        read_table(spark, tables_dir, "order_detail", ["order_id", "sku_id", "order_price", "sku_num"]),
        _clean(spark, tables_dir),
        read_table(spark, tables_dir, "sku_info", ["id", "tm_id"]),
    )


def top_skus_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten products with the highest line revenue."""
    return S.top_skus_by_revenue(
        read_table(spark, tables_dir, "order_detail", ["order_id", "sku_id", "order_price", "sku_num"]),
        _clean(spark, tables_dir),
        read_table(spark, tables_dir, "sku_info", ["id", "sku_name"]),
    )


def skus_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product, the five products most often bought in the same order."""
    return S.bought_together(read_table(spark, tables_dir, "order_detail", ["order_id", "sku_id"]))
