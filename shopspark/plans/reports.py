"""Report and lookup jobs.  Parameters default to the shop's standard report
settings and can be overridden per call."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspark.operators import keys, lookups, reports
from shopspark.sources import store
from shopspark.sources.tables import Shop, load_shop


def products_by_spec(
    spark: SparkSession,
    root: str,
    category: str = "Notebooks",
    max_price: int = 20000000,
    display_size: str = "15.60",
    memory: int = 8,
) -> DataFrame:
    """A category's products at or under a price cap with an exact screen size and memory."""
    return reports.products_by_spec(load_shop(spark, root), category, max_price, display_size, memory)


def category_sales_ranking(spark: SparkSession, root: str, category: str = "Wearables") -> DataFrame:
    """A category's products, most units sold first."""
    return reports.category_sales_ranking(load_shop(spark, root), category)


def best_sellers(spark: SparkSession, root: str, category: str = "Phones") -> DataFrame:
    """Best sellers of a category through the SQL table function ``best_sellers``."""
    shop = load_shop(spark, root)
    lookups.register_sql_functions(spark, shop)
    return spark.sql("SELECT * FROM best_sellers(:category)", args={"category": category})


def product_reviews(spark: SparkSession, root: str, product_name: str = "Nova Pulse 15 Pro 256GB") -> DataFrame:
    """Verified reviews of an exactly named product."""
    return reports.product_reviews(load_shop(spark, root), product_name)


def list_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every category row."""
    return reports.list_categories(load_shop(spark, root))


def cheapest_by_manufacturer(spark: SparkSession, root: str, manufacturer: str = "Nova") -> DataFrame:
    """A manufacturer's lowest-priced products, all ties."""
    return reports.cheapest_by_manufacturer(load_shop(spark, root), manufacturer)


def category_by_price(spark: SparkSession, root: str, category: str = "Notebooks") -> DataFrame:
    """A category's products, cheapest first."""
    return reports.category_by_price(load_shop(spark, root), category)


def products_by_name_and_size(
    spark: SparkSession, root: str, keyword: str = "aero", min_size: str = "10"
) -> DataFrame:
    """Products whose name contains a keyword in any case, with a screen larger than ``min_size``."""
    return reports.products_by_name_and_size(load_shop(spark, root), keyword, min_size)


def category_sales_with_stock(spark: SparkSession, root: str, category: str = "Cables") -> DataFrame:
    """A category's products with stock, fewest units sold first."""
    return reports.category_sales_with_stock(load_shop(spark, root), category)


def out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock is exactly zero."""
    return reports.out_of_stock(load_shop(spark, root))


def largest_order_in_period(
    spark: SparkSession, root: str, start: str = "2023-05-01", end: str = "2023-05-31"
) -> DataFrame:
    """Orders in the period equal to the all-time largest order total."""
    return reports.largest_order_in_period(load_shop(spark, root), start, end, scope="global")


def largest_order_within_period(
    spark: SparkSession, root: str, start: str = "2023-05-01", end: str = "2023-05-31"
) -> DataFrame:
    """The largest orders among those dated in the period."""
    return reports.largest_order_in_period(load_shop(spark, root), start, end, scope="period")


def search_products(spark: SparkSession, root: str, key: str = "pro") -> DataFrame:
    """Case-insensitive product name search."""
    return lookups.search_products(load_shop(spark, root).products, key)


def purchase_history(spark: SparkSession, root: str, username: str) -> DataFrame:
    """One user's orders, newest first."""
    return lookups.purchase_history(load_shop(spark, root), username)


def order_detail(spark: SparkSession, root: str, orderid: int) -> DataFrame:
    """An order's lines with current sale price and subtotal."""
    return lookups.order_detail(load_shop(spark, root), orderid)


def best_sellers_every_category(spark: SparkSession, root: str) -> DataFrame:
    """Best sellers for every category row, as a lateral call of the SQL table function."""
    return lookups.best_sellers_every_category(spark, load_shop(spark, root))


def catalogue_reports() -> dict[str, tuple[Callable[[Shop], DataFrame], list[Column] | None]]:
    """The product reports with their standard settings, and the order of those that have one."""
    brief = reports.BRIEF
    return {
        "products_by_spec": (lambda s: reports.products_by_spec(s, "Notebooks", 20000000, "15.60", 8, brief), None),
        "category_sales_ranking": (lambda s: reports.category_sales_ranking(s, "Wearables", brief), reports.by_sales()),
        "cheapest_by_manufacturer": (lambda s: reports.cheapest_by_manufacturer(s, "Nova"), None),
        "category_by_price": (lambda s: reports.category_by_price(s, "Notebooks", brief), reports.by_price()),
        "products_by_name_and_size": (lambda s: reports.products_by_name_and_size(s, "aero", 10), None),
        "category_sales_with_stock": (lambda s: reports.category_sales_with_stock(s, "Cables"), reports.by_sales(False)),
        "out_of_stock": (reports.out_of_stock, None),
    }


def catalog_report_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the priced catalogue once and answer all product reports from it.

    Each report is stored as ``reports/{name}``, in its order.  Returns one row
    per report and product, with its ``position`` in reports that have an order.
    """
    shop = load_shop(spark, root)
    out = out or store.work_root(spark, "catalogue_reports")

    def answer(name: str) -> Callable[[dict[str, DataFrame]], DataFrame]:
        report, order = catalogue_reports()[name]

        def rows(written: dict[str, DataFrame]) -> DataFrame:
            found = report(shop.with_tables(products=written["products"])).select(*reports.BRIEF)
            if order is None:
                return found.withColumn("position", F.lit(None).cast("long"))
            return keys.assign_keys(found, order, 1, "position")

        return rows

    tables: dict[str, store.TableSource] = {"products": reports.shop_catalog(shop)}
    version = store.publish(spark, out, tables | {f"reports/{name}": answer(name) for name in catalogue_reports()})
    answers = [
        store.read_published(spark, out, f"reports/{name}", version).select(F.lit(name).alias("report"), *reports.BRIEF, "position")
        for name in catalogue_reports()
    ]
    return reduce(DataFrame.unionByName, answers)


def batch_product_search(spark: SparkSession, root: str, keys: DataFrame, key_col: str = "search_key") -> DataFrame:
    """Product search for every key of a key table, in one job."""
    return lookups.batch_product_search(load_shop(spark, root).products, keys, key_col)



# Reference SQL (DuckDB dialect) for the reports at their default parameters.

_CATALOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM orderlines
           WHERE quantity > 0 AND orderid IN (SELECT orderid FROM shop_orders)),
s AS (SELECT productid, SUM(quantity) AS total_sale FROM v GROUP BY productid)
SELECT p.*, CAST((p.original_price // 100) * (100 - p.discount) AS BIGINT) AS product_price,
       CAST(COALESCE(s.total_sale, 0) AS BIGINT) AS total_sale,
       CAST(p.opening_stock - COALESCE(s.total_sale, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN s USING (productid)
"""

_CARD = "productid, product_name, product_price, original_price, manufacturer, total_sale"
_BRIEF = "productid, product_name, product_price, total_sale, stock"


def _in_category(name: str) -> str:
    return f"categoryid IN (SELECT categoryid FROM categories WHERE category_name = '{name}')"


PRODUCTS_BY_SPEC_SQL = f"""
SELECT {_CARD} FROM ({_CATALOG_SQL}) c
WHERE {_in_category('Notebooks')} AND product_price <= 20000000
  AND display_size = 15.60 AND memory = 8
"""

CATEGORY_SALES_RANKING_SQL = f"SELECT {_CARD} FROM ({_CATALOG_SQL}) c WHERE {_in_category('Wearables')}"

BEST_SELLERS_SQL = f"SELECT {_CARD} FROM ({_CATALOG_SQL}) c WHERE {_in_category('Phones')}"

PRODUCT_REVIEWS_SQL = """
WITH p AS (SELECT o.customerid, l.productid, MIN(o.order_date) AS purchased_date
           FROM (SELECT DISTINCT * FROM orderlines WHERE quantity > 0) l
           JOIN (SELECT DISTINCT * FROM shop_orders) o USING (orderid)
           WHERE o.order_status = 'delivered' AND o.customerid IS NOT NULL
           GROUP BY o.customerid, l.productid),
r AS (SELECT f.*, p.purchased_date FROM (SELECT DISTINCT * FROM feedback) f
      JOIN p USING (customerid, productid)
      WHERE f.productid IN (SELECT productid FROM products WHERE product_name = 'Nova Pulse 15 Pro 256GB'))
SELECT r.customerid, r.productid, c.first_name || ' ' || c.last_name AS fullname,
       CAST(r.rate AS VARCHAR) || '*' AS rate, r.comments, r.feedback_date, r.media1, r.media2,
       r.purchased_date
FROM r JOIN (SELECT DISTINCT * FROM customers) c USING (customerid)
"""

LIST_CATEGORIES_SQL = "SELECT categoryid, category_name FROM categories"

CHEAPEST_BY_MANUFACTURER_SQL = f"""
WITH c AS ({_CATALOG_SQL}), m AS (SELECT * FROM c WHERE manufacturer = 'Nova')
SELECT {_BRIEF} FROM m WHERE product_price = (SELECT MIN(product_price) FROM m)
"""

CATEGORY_BY_PRICE_SQL = f"SELECT {_CARD} FROM ({_CATALOG_SQL}) c WHERE {_in_category('Notebooks')}"

PRODUCTS_BY_NAME_AND_SIZE_SQL = f"""
SELECT {_BRIEF} FROM ({_CATALOG_SQL}) c
WHERE strpos(lower(product_name), 'aero') > 0 AND display_size > 10
"""

CATEGORY_SALES_WITH_STOCK_SQL = f"SELECT {_CARD}, stock FROM ({_CATALOG_SQL}) c WHERE {_in_category('Cables')}"

OUT_OF_STOCK_SQL = f"SELECT {_CARD}, stock FROM ({_CATALOG_SQL}) c WHERE stock = 0"

_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
v AS (SELECT DISTINCT * FROM orderlines WHERE quantity > 0 AND orderid IN (SELECT orderid FROM o)),
f AS (SELECT v.orderid,
             SUM(CAST(v.quantity AS BIGINT) * ((p.original_price // 100) * (100 - p.discount))) AS order_price,
             COUNT(*) AS order_count
      FROM v JOIN products p USING (productid) GROUP BY v.orderid)
SELECT o.*, CAST(COALESCE(f.order_price, 0) AS BIGINT) AS order_price,
       CAST(COALESCE(f.order_count, 0) AS BIGINT) AS order_count
FROM o LEFT JOIN f USING (orderid)
"""

LARGEST_ORDER_IN_PERIOD_SQL = f"""
WITH t AS ({_ORDER_TOTALS_SQL})
SELECT * FROM t WHERE order_price = (SELECT MAX(order_price) FROM t)
  AND order_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
"""

LARGEST_ORDER_WITHIN_PERIOD_SQL = f"""
WITH t AS (SELECT * FROM ({_ORDER_TOTALS_SQL}) x
           WHERE order_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31')
SELECT * FROM t WHERE order_price = (SELECT MAX(order_price) FROM t)
"""

SEARCH_PRODUCTS_SQL = """
SELECT productid, product_name, CAST((original_price // 100) * (100 - discount) AS BIGINT) AS product_price,
       discount, original_price
FROM products WHERE product_name ILIKE '%pro%' ESCAPE '\\'
"""

BEST_SELLERS_EVERY_CATEGORY_SQL = f"""
WITH c AS ({_CATALOG_SQL})
SELECT a.categoryid AS arg_categoryid, a.category_name AS arg_category_name,
       c.productid, c.product_name, c.product_price, c.total_sale
FROM categories a JOIN categories b ON a.category_name = b.category_name
JOIN c ON c.categoryid = b.categoryid
"""


def _report_sql(name: str, condition: str, order: str | None = None) -> str:
    position = f"row_number() OVER (ORDER BY {order})" if order else "CAST(NULL AS BIGINT)"
    return f"SELECT '{name}' AS report, {_BRIEF}, {position} AS position FROM ({_CATALOG_SQL}) c WHERE {condition}"


CATALOG_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    [
        _report_sql("category_sales_ranking", _in_category("Wearables"), "total_sale DESC, productid"),
        _report_sql("category_by_price", _in_category("Notebooks"), "product_price NULLS LAST, productid"),
        _report_sql("category_sales_with_stock", _in_category("Cables"), "total_sale, productid"),
        _report_sql("out_of_stock", "stock = 0"),
        *[
            f"SELECT '{name}', c.productid, c.product_name, c.product_price, c.total_sale, c.stock, CAST(NULL AS BIGINT)"
            f" FROM ({_CATALOG_SQL}) c SEMI JOIN ({sql}) r ON r.productid = c.productid"
            for name, sql in (
                ("products_by_spec", PRODUCTS_BY_SPEC_SQL),
                ("cheapest_by_manufacturer", CHEAPEST_BY_MANUFACTURER_SQL),
                ("products_by_name_and_size", PRODUCTS_BY_NAME_AND_SIZE_SQL),
            )
        ],
    ]
)
