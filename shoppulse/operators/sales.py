"""Sale details: order lines widened with buyer and product, keyword search and breakdowns.

Filters on the day and keyword sit on the order and product sides of the
joins, so Catalyst applies them before the lines are joined. Join strategies
are left to Spark and adaptive execution, which broadcast a side only when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.text import matches_keyword

PAGE_SIZES = (10, 20, 50, 100)
SUM_TYPE = "decimal(38,2)"

# Age bands of the search breakdown: below 20, 20 to 30 inclusive, above 30.
AGE_BANDS = [("under 20", None, 19), ("20-30", 20, 30), ("over 30", 31, None)]

DETAIL_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
    "user_level", "sku_price", "sku_name", "sku_tm_id", "dt",
]


def whole_years(birthday, on_day) -> F.Column:
    """Completed years from birthday to on_day (a birthday not yet reached that year does not count)."""
    b, d = F.col(birthday) if isinstance(birthday, str) else birthday, on_day
    before = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def age_band(age) -> F.Column:
    a = F.col(age) if isinstance(age, str) else age
    out = None
    for name, lo, hi in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (a >= lo)
        if hi is not None:
            cond = cond & (a <= hi)
        out = F.when(a.isNotNull() & cond, F.lit(name)) if out is None else out.when(a.isNotNull() & cond, F.lit(name))
    return out


def order_keys(clean: DataFrame) -> DataFrame:
    """Clean orders keyed by numeric id, with the buyer id and day."""
    return clean.select(
        F.col("id").try_cast("long").alias("order_key"),
        F.col("user_id").try_cast("long").alias("user_key"),
        F.col("create_date").alias("dt"),
    )


def sale_details(order_detail: DataFrame, clean: DataFrame, user_info: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Order lines with buyer and product attributes; unmatched lines drop."""
    lines = order_detail.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", F.col("order_price").alias("sku_price")
    )
    orders = order_keys(clean)
    users = user_info.select(
        F.col("id").alias("user_key"), F.col("gender").alias("user_gender"), "user_level", "birthday"
    )
    skus = sku_info.select(F.col("id").alias("sku_id"), "sku_name", F.col("tm_id").alias("sku_tm_id"))
    joined = (
        lines.join(orders, lines["order_id"] == orders["order_key"])
        .join(users, "user_key")
        .join(skus, "sku_id")
    )
    return joined.select(
        "order_detail_id", "order_id",
        F.col("user_key").alias("user_id"),
        "sku_id", "user_gender",
        whole_years("birthday", F.to_date("dt")).alias("user_age"),
        "user_level", "sku_price", "sku_name", "sku_tm_id", "dt",
    )


def search(details: DataFrame, day: str, keyword: str = "") -> DataFrame:
    """Details of one day whose product name holds every keyword term as a whole token."""
    return details.where((F.col("dt") == day) & matches_keyword(F.col("sku_name"), keyword))


def check_page(page: int, size: int) -> None:
    if size not in PAGE_SIZES:
        raise ValueError(f"size must be one of {PAGE_SIZES}, got {size!r}")
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be a positive integer, got {page!r}")


def page_rows(matches: DataFrame, page: int, size: int) -> DataFrame:
    """Positions (page-1)*size+1 .. page*size by order_detail_id (a bounded top-k, no global sort)."""
    check_page(page, size)
    return matches.orderBy("order_detail_id").offset((page - 1) * size).limit(size)


def page_with_total(matches: DataFrame, page: int, size: int, cols) -> DataFrame:
    """One page of matches, each row carrying the total match count."""
    rows = page_rows(matches, page, size).select(*cols)
    total = matches.agg(F.count("*").alias("total"))
    both = rows.unionByName(total, allowMissingColumns=True)
    # At most size + 1 rows meet here.
    return (
        both.withColumn("total", F.max("total").over(Window.partitionBy()))
        .where(F.col("order_detail_id").isNotNull())
        .select(*cols, "total")
    )


def age_share(matches: DataFrame) -> DataFrame:
    counted = matches.where(F.col("user_age").isNotNull())
    per = counted.groupBy(age_band("user_age").alias("band")).agg(F.count("*").alias("matches"))
    return per.withColumn("share", (F.col("matches") / F.sum("matches").over(Window.partitionBy())).cast("double"))


def gender_share(matches: DataFrame) -> DataFrame:
    per = matches.groupBy("user_gender").agg(F.count("*").alias("matches"))
    return per.withColumn("share", (F.col("matches") / F.sum("matches").over(Window.partitionBy())).cast("double"))


def search_report(matches: DataFrame, page: int = 1, size: int = 20) -> DataFrame:
    """One row: total, one page of details, and age-band and gender counts of all matches."""
    detail_cols = ["order_detail_id", "order_id", "user_id", "sku_id", "sku_name", "sku_price"]
    rows = page_rows(matches, page, size).select(F.struct(*detail_cols).alias("d"))
    # All counts follow from one small table of matches by band and gender.
    per = matches.groupBy(age_band("user_age").alias("band"), F.col("user_gender").alias("gender")).agg(F.count("*").alias("n"))
    sums = per.groupingSets([["band"], ["gender"], []], "band", "gender").agg(F.sum("n").alias("n"), F.grouping_id("band", "gender").alias("level"))
    counts = sums.select(
        F.when(F.col("level") == 3, F.col("n")).alias("total"),
        F.when((F.col("level") == 1) & F.col("band").isNotNull(), F.struct(F.col("band").alias("name"), F.col("n").alias("value"))).alias("a"),
        F.when(F.col("level") == 2, F.struct(F.col("gender").alias("name"), F.col("n").alias("value"))).alias("g"),
    )
    parts = counts.unionByName(rows, allowMissingColumns=True)
    return parts.agg(
        F.coalesce(F.max("total"), F.lit(0)).alias("total"),
        F.array_sort(F.collect_list("d")).alias("detail"),
        F.array_sort(F.collect_list("a")).alias("age_stat"),
        F.array_sort(F.collect_list("g")).alias("gender_stat"),
    )


def age_gender_cube(details: DataFrame) -> DataFrame:
    """Detail rows and revenue by age band and gender with every subtotal."""
    banded = details.select(age_band("user_age").alias("band"), F.col("user_gender").alias("gender"), "sku_price")
    cube = banded.cube("band", "gender").agg(
        F.count("*").alias("lines"),
        F.sum("sku_price").cast(SUM_TYPE).alias("revenue"),
        F.grouping_id("band", "gender").alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "band_gender")
        .when(F.col("gid") == 1, "band")
        .when(F.col("gid") == 2, "gender")
        .otherwise("all")
    )
    return cube.select(level.alias("level"), "band", "gender", "lines", "revenue")


def dated_lines(order_detail: DataFrame, clean: DataFrame) -> DataFrame:
    """Order lines of clean orders with the order's creation day and line revenue."""
    lines = order_detail.select("order_id", "sku_id", "order_price", "sku_num")
    orders = order_keys(clean).select("order_key", "dt")
    return lines.join(orders, lines["order_id"] == orders["order_key"]).select(
        "dt", "sku_id", "sku_num", (F.col("order_price") * F.col("sku_num")).alias("line_revenue")
    )


def sales_by_brand_day(order_detail: DataFrame, clean: DataFrame, sku_info: DataFrame) -> DataFrame:
    lines = dated_lines(order_detail, clean)
    skus = sku_info.select(F.col("id").alias("sku_id"), "tm_id")
    return lines.join(skus, "sku_id").groupBy("dt", "tm_id").agg(
        F.count("*").alias("lines"),
        F.sum("sku_num").cast("long").alias("units"),
        F.sum("line_revenue").cast(SUM_TYPE).alias("revenue"),
    )


def top_skus_by_revenue(order_detail: DataFrame, clean: DataFrame, sku_info: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k products with the highest line revenue (ties by sku_id)."""
    per = dated_lines(order_detail, clean).groupBy("dt", "sku_id").agg(
        F.sum("sku_num").cast("long").alias("units"), F.sum("line_revenue").cast(SUM_TYPE).alias("revenue")
    )
    rank = F.row_number().over(Window.partitionBy("dt").orderBy(F.desc("revenue"), F.asc("sku_id")))
    top = per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    names = sku_info.select(F.col("id").alias("sku_id"), "sku_name")
    return top.join(names, "sku_id", "left").select("dt", "rank", "sku_id", "sku_name", "units", "revenue")


def bought_together(lines: DataFrame, ranks: int = 5) -> DataFrame:
    """For each product, the others most often found in the same orders.

    Ties go to the product in fewer orders, then to the smaller id. Each pair
    of products is counted once, from its smaller id, and then read both ways.
    """
    held = lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    other = held.select("order_id", F.col("sku_id").alias("other_sku_id"))
    pairs = held.join(other, "order_id").where(F.col("sku_id") < F.col("other_sku_id"))
    shared = pairs.groupBy("sku_id", "other_sku_id").agg(F.count("*").alias("shared_orders"))
    both = shared.select("shared_orders", F.inline(F.array(
        F.struct("sku_id", "other_sku_id"),
        F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id")),
    )))
    totals = held.groupBy("sku_id").agg(F.count("*").alias("orders"))
    others = totals.select(F.col("sku_id").alias("other_sku_id"), F.col("orders").alias("other_orders"))
    best = Window.partitionBy("sku_id").orderBy(F.desc("shared_orders"), "other_orders", "other_sku_id")
    ranked = both.join(others, "other_sku_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= ranks)
    return ranked.join(totals, "sku_id").select(
        "sku_id", "rank", "other_sku_id", "shared_orders", (F.col("shared_orders") / F.col("orders")).alias("share")
    )
