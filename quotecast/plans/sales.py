"""Sales reports over a fact table and its product dimension.

The dimension is small and fixed, so Spark's adaptive execution broadcasts
it at run time after measuring it; no hint forces it.  Reports that group by
product name first pre-aggregate the facts per product id, so the join and
the final shuffle carry one row per product (and month) instead of one per
sale; sums over a join that repeats a sale once per matching product row
equal sums of the per-id totals over the product rows.

Null handling follows the legacy pandas reports: a null product id forms no
group, an all-null sum is 0.0, and a negated membership test keeps null ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.functions.numeric import first_of_month
from quotecast.sources.tables import read_table

EXCLUDED_PRODUCTS = (100, 200)
FOCUS_PRODUCT = 100
SALES_COLUMNS = ["sale_date", "product_id", "quantity_sold", "revenue"]


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_log")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def exclude_products(spark: SparkSession, root: str,
                     excluded: tuple[int, ...] = EXCLUDED_PRODUCTS) -> DataFrame:
    """Sales rows of every product except ``excluded``; unknown ids stay."""
    pid = F.col("product_id")
    return _sales(spark, root).where(pid.isNull() | ~pid.isin(*excluded))


def product_sales_rows(spark: SparkSession, root: str, product_id: int = FOCUS_PRODUCT) -> DataFrame:
    """All sales rows of one product, repeats included."""
    return _sales(spark, root).where(F.col("product_id") == F.lit(product_id))


def sales_with_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows with their product names; a sale appears once per product
    row of its id, and sales with a null or unknown id drop out."""
    return _sales(spark, root).join(_products(spark, root), "product_id").select(
        *SALES_COLUMNS, "product_name")


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per non-null product id (0.0 when all revenues are null)."""
    sales = _sales(spark, root).where(F.col("product_id").isNotNull())
    return sales.groupBy("product_id").agg(_sum0("revenue").alias("revenue"))


def top_revenue_product(spark: SparkSession, root: str) -> DataFrame:
    """The product with the largest total revenue; the smaller id wins a tie."""
    totals = revenue_by_product(spark, root)
    return totals.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(1)


def max_product_quantity(spark: SparkSession, root: str) -> DataFrame:
    """The largest total quantity sold by one product (returns reduce it)."""
    sales = _sales(spark, root).where(F.col("product_id").isNotNull())
    per_product = sales.groupBy("product_id").agg(_sum0("quantity_sold").alias("q"))
    return per_product.agg(F.max("q").alias("max_quantity"))


def quantity_by_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity per calendar month, years kept apart."""
    sales = _sales(spark, root).where(F.col("sale_date").isNotNull())
    return sales.groupBy(first_of_month("sale_date").alias("month")).agg(
        _sum0("quantity_sold").alias("quantity"))


def quantity_by_month_of_year(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity per month number, all years pooled."""
    sales = _sales(spark, root).where(F.col("sale_date").isNotNull())
    return sales.groupBy(F.month("sale_date").alias("month_of_year")).agg(
        _sum0("quantity_sold").alias("quantity"))


def revenue_by_product_name(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per product name as stored; ids sharing a name merge and
    repeated product rows count their sales again."""
    per_id = (_sales(spark, root).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("revenue").alias("r")))
    named = per_id.join(_products(spark, root).where(F.col("product_name").isNotNull()), "product_id")
    return named.groupBy("product_name").agg(_sum0("r").alias("revenue"))


def sales_monthly_by_product_name(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and revenue per calendar month and product name."""
    sales = _sales(spark, root).where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
    per_id = sales.groupBy(first_of_month("sale_date").alias("month"), "product_id").agg(
        F.sum("quantity_sold").alias("q"), F.sum("revenue").alias("r"))
    named = per_id.join(_products(spark, root).where(F.col("product_name").isNotNull()), "product_id")
    return named.groupBy("month", "product_name").agg(
        _sum0("q").alias("quantity"), _sum0("r").alias("revenue"))


def distinct_sales_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of the sales-to-products join.

    Distinct pairs of a join equal the join of the distinct sides, so both
    sides are de-duplicated before the join and no repeated fan-out is built.
    """
    sales = _sales(spark, root).distinct()
    products = _products(spark, root).distinct()
    return sales.join(products, "product_id").select(*SALES_COLUMNS, "product_name")


def join_row_counts(spark: SparkSession, root: str, product_id: int = FOCUS_PRODUCT) -> DataFrame:
    """For one product: its sales rows, product rows, joined rows and
    distinct joined rows.

    Within one key the join is a cross product, so its size is the product of
    the two counts and its distinct size the product of the distinct counts
    (a null name counts as a value); nothing is paired row by row.
    """
    pid = F.lit(product_id)
    sale_row = F.struct(*SALES_COLUMNS)
    sales = _sales(spark, root).where(F.col("product_id") == pid).select(
        F.lit(True).alias("__sale"), sale_row.alias("__row"),
        F.lit(None).cast("string").alias("product_name"))
    products = _products(spark, root).where(F.col("product_id") == pid).select(
        F.lit(False).alias("__sale"), F.lit(None).cast(sale_row_type(spark, root)).alias("__row"),
        "product_name")
    is_product = ~F.col("__sale")
    counts = sales.unionByName(products).agg(
        F.count_if(F.col("__sale")).alias("sales_rows"),
        F.count_distinct("__row").alias("__ds"),
        F.count_if(is_product).alias("product_rows"),
        (F.count_distinct(F.when(is_product, F.col("product_name")))
         + F.coalesce(F.max(F.when(is_product & F.col("product_name").isNull(), 1).otherwise(0)), F.lit(0)))
        .alias("__dp"))
    return counts.select(
        pid.cast("bigint").alias("product_id"), "sales_rows", "product_rows",
        (F.col("sales_rows") * F.col("product_rows")).alias("joined_rows"),
        (F.col("__ds") * F.col("__dp")).cast("bigint").alias("distinct_joined_rows"),
    )


def sale_row_type(spark: SparkSession, root: str):
    """Struct type of a whole sales row."""
    return _sales(spark, root).select(F.struct(*SALES_COLUMNS).alias("r")).schema["r"].dataType


def sales_orphan_products(spark: SparkSession, root: str) -> DataFrame:
    """Sales of non-null product ids missing from the product table, per id."""
    sales = _sales(spark, root).where(F.col("product_id").isNotNull())
    orphans = sales.join(_products(spark, root).select("product_id"), "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("quantity_sold").alias("quantity"),
        F.sum("revenue").alias("revenue"))
