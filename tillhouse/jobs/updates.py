"""Bulk updates to prices, salaries, hire dates, stock and reported sales.

Raises and restocks are not idempotent, so they rely on the step's label to keep a retry from
applying them twice. A job that would write an out-of-range value is rejected, but still writes its
report of old and new values. With ``changes_only``, values that were already out of range and
remain unchanged are ignored.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from tillhouse.functions.money import MAX_MONEY, increase_by_percent
from tillhouse.operators.rows import overwrite_column
from tillhouse.reports.sales import monthly_order_totals
from tillhouse.reports.staff import TENURE_YEARS, is_tenured
from tillhouse.schema import MAX_STOCK, MONEY
from tillhouse.sources.warehouse import Refused, Step


def reprice_category(
    step: Step,
    category: str = "Electronics",
    percent: Decimal | int = 10,
    changes_only: bool = False,
) -> None:
    """Raise list prices in ``category`` (exact match) by ``percent``. Reports ``prices``.

    Prices on existing order lines are unchanged.
    """
    products_df = step.read("products")
    in_category = col("category") == category
    new_price = increase_by_percent("price", percent)
    prices_df = step.record(
        "prices",
        products_df.filter(in_category).select(
            "product_id",
            "name",
            col("price").alias("old_price"),
            new_price.alias("new_price"),
        ),
    )
    _validate_value_range(prices_df, "old_price", "new_price", MAX_MONEY, changes_only)
    step.replace(
        "products",
        _update_money_column(products_df, "price", new_price, where=in_category),
    )


def backfill_hire_dates(step: Step, corrections: DataFrame) -> None:
    """Fill null hire dates from ``corrections`` (request_id, employee_id, hire_date).

    Uses each employee's first correction and never overwrites an existing date. The ``backfilled``
    report lists the dates that were filled in.
    """
    step.replace("employees", _backfill_hire_dates(step, corrections))


def raise_tenured_salaries(
    step: Step,
    business_date: date,
    percent: Decimal | int = 5,
    years: int = TENURE_YEARS,
    corrections: DataFrame | None = None,
    changes_only: bool = False,
) -> None:
    """Raise the salaries of employees with more than ``years`` of service. Reports ``salaries``.

    With ``corrections``, missing hire dates are backfilled first, as part of the same step.
    """
    employees_df = (
        step.read("employees")
        if corrections is None
        else _backfill_hire_dates(step, corrections)
    )
    is_eligible = is_tenured(business_date, years)
    new_salary = increase_by_percent("salary", percent)
    salaries_df = step.record(
        "salaries",
        employees_df.filter(is_eligible).select(
            "employee_id",
            "name",
            "hire_date",
            col("salary").alias("old_salary"),
            new_salary.alias("new_salary"),
        ),
    )
    _validate_value_range(
        salaries_df, "old_salary", "new_salary", MAX_MONEY, changes_only
    )
    step.replace(
        "employees",
        _update_money_column(employees_df, "salary", new_salary, where=is_eligible),
    )


def apply_shipments(step: Step, changes_only: bool = False) -> None:
    """Add every stored shipment, including returns, to its product's stock. Reports ``stock``."""
    products_df = step.read("products")
    shipped_df = (
        step.read("shipments")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("shipped"))
    )
    stock = step.record(
        "stock",
        products_df.join(shipped_df, "product_id", "left")
        .fillna(0, "shipped")
        .select("product_id", "name", col("stock").alias("stock_before"), "shipped")
        .withColumn("stock_after", col("stock_before") + col("shipped")),
    )
    _validate_value_range(stock, "stock_before", "stock_after", MAX_STOCK, changes_only)
    _set_stock(step, stock.filter("shipped != 0"))


def add_product_stock(step: Step, adjustments: DataFrame) -> None:
    """Add the net of the signed ``adjustments`` (product_id, quantity) to each product's stock.

    The report ``stock`` gives each product's outcome: 'untracked' if its stock is null, 'refused'
    if the result would be negative or too large, else 'applied'. Adjustments without a quantity
    are reported as ``refused``, and those for unknown products do nothing.
    """
    step.report("refused", adjustments.filter("quantity IS NULL"))
    net_adjustments_df = (
        adjustments.filter("quantity IS NOT NULL")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("net_quantity"))
    )
    new_stock = col("stock") + col("net_quantity")
    in_range = new_stock.between(0, MAX_STOCK)
    outcome = (
        when(new_stock.isNull(), "untracked")
        .when(in_range, "applied")
        .otherwise("refused")
    )
    stock = step.record(
        "stock",
        step.read("products")
        .join(net_adjustments_df, "product_id")
        .select(
            "product_id",
            col("stock").alias("stock_before"),
            "net_quantity",
            outcome.alias("outcome"),
            when(in_range, new_stock)
            .otherwise(col("stock"))
            .cast("int")
            .alias("stock_after"),
        ),
    )
    _set_stock(step, stock)


def refresh_monthly_sales(step: Step, year: int) -> None:
    """Overwrite the manually reported monthly sales with the actual order totals for ``year``."""
    totals_df = monthly_order_totals(
        step.read("stores"), step.read("store_orders"), year
    )
    step.replace("monthly_sales", totals_df)


def _backfill_hire_dates(step: Step, corrections: DataFrame) -> DataFrame:
    employees_df = step.read("employees")
    hire_dates_df = step.record(
        "backfilled",
        corrections.filter("hire_date IS NOT NULL")
        .groupBy("employee_id")
        .agg(min_by("hire_date", "request_id").alias("hire_date"))
        .join(
            employees_df.filter("hire_date IS NULL").select("employee_id"),
            "employee_id",
        ),
    )
    return overwrite_column(employees_df, hire_dates_df, "employee_id", "hire_date")


def _set_stock(step: Step, stock: DataFrame) -> None:
    updates_df = stock.selectExpr("product_id", "stock_after AS stock")
    step.replace(
        "products",
        overwrite_column(step.read("products"), updates_df, "product_id", "stock"),
    )


def _update_money_column(
    rows: DataFrame, column: str, value: Column, where: Column
) -> DataFrame:
    return rows.withColumn(
        column, when(where, value.cast(MONEY)).otherwise(col(column))
    )


def _validate_value_range(
    changes_df: DataFrame,
    old_col: str,
    new_col: str,
    maximum: Decimal | int,
    changes_only: bool,
) -> None:
    out_of_range_df = changes_df.filter(~col(new_col).between(0, maximum))
    if not (
        out_of_range_df.filter(col(new_col) != col(old_col))
        if changes_only
        else out_of_range_df
    ).isEmpty():
        raise Refused(f"some {new_col} would be negative or above {maximum}")
