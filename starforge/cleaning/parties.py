"""Clean and validate customers, sellers and addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import fill_unknown, normalize_name, normalize_whitespace
from starforge.operators.validation import Rule, apply_rules
from starforge.sources.tables import POLLED_AT

CUSTOMER_RULES = [
    Rule("email_format", "NOT contains(email, '@')", "the email has no @")
]
SELLER_RULES = [
    Rule("orphan", f"{POLLED_AT} IS NULL", "the seller has no user account")
]


def clean_customers(users: DataFrame) -> DataFrame:
    """Build customers from all user accounts, rejecting those that fail the email format check."""
    customers = users.withColumnsRenamed(
        {"id": "user_id", "created_at": "registered_at"}
    )
    return apply_rules(customers.withColumns(_clean_contact_columns()), CUSTOMER_RULES)


def clean_sellers(products: DataFrame, users: DataFrame) -> DataFrame:
    """Build sellers from accounts that list products. An invalid email does not reject a seller."""
    seller_ids = products.selectExpr("seller_id AS user_id").distinct()
    accounts = seller_ids.join(
        users.withColumnRenamed("id", "user_id"), "user_id", "left"
    )
    return apply_rules(accounts.withColumns(_clean_contact_columns()), SELLER_RULES)


def clean_geography(addresses: DataFrame) -> DataFrame:
    """Return one normalized location per address, without street or user. No rows are rejected."""
    locations = addresses.selectExpr(
        "id AS address_id", "city", "state", "postal_code", "country"
    )
    normalized = {name: normalize_name(name) for name in ("city", "state", "country")}
    return apply_rules(
        locations.withColumns(
            {**normalized, "postal_code": normalize_whitespace("postal_code")}
        )
    )


def _clean_contact_columns() -> dict[str, Column]:
    return {
        "email": F.lower(normalize_whitespace("email")),
        "full_name": fill_unknown(normalize_whitespace("full_name")),
    }
