"""Cupel builds validated layers, revenue marts and reports from raw e-commerce tables on Spark."""

from cupel.plans.deletes import sync_deletes
from cupel.plans.erasure import erase_customers
from cupel.plans.gate import publish_if_sound
from cupel.plans.layers import build_bronze, build_gold, build_silver
from cupel.quality.checks import (
    check_duplicates,
    check_email_format,
    check_no_future_dates,
    check_null_fields,
    check_null_ids,
    check_positive_values,
    check_referential_integrity,
    run_all_checks,
    run_bronze_checks,
    run_silver_checks,
)
from cupel.quality.settings import TableRules
from cupel.session import build_session
from cupel.shop import Shop
from cupel.sources.catalog import CatalogLayer
from cupel.sources.warehouse import Warehouse

__all__ = [
    "CatalogLayer",
    "Shop",
    "TableRules",
    "Warehouse",
    "build_bronze",
    "build_gold",
    "build_session",
    "build_silver",
    "check_duplicates",
    "check_email_format",
    "check_no_future_dates",
    "check_null_fields",
    "check_null_ids",
    "check_positive_values",
    "check_referential_integrity",
    "erase_customers",
    "publish_if_sound",
    "run_all_checks",
    "run_bronze_checks",
    "run_silver_checks",
    "sync_deletes",
]
