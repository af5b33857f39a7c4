"""Insert and update customers in batches while keeping emails and phones unique.

Requests must be unique by request_id. Text comparisons are case- and whitespace-sensitive.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, length, lit, posexplode, when

from tillhouse.operators.admission import find_rejected_tickets
from tillhouse.operators.joins import (
    matching,
    prefiltered_left_join,
    salted_join,
    intersect_keys,
    without,
)
from tillhouse.operators.ordering import assign_sequential_keys, get_max_key
from tillhouse.operators.rows import (
    last_per_key,
    find_later_duplicates,
    mark_rejected,
    union_all,
    upsert,
)
from tillhouse.schema import CUSTOMERS
from tillhouse.scratch import materialize
from tillhouse.sources.extracts import TableProvider
from tillhouse.sources.requests import (
    CUSTOMER_DETAIL_COLUMNS,
    select_deduplicated_requests,
)
from tillhouse.sources.warehouse import Step

# When a customer has several updates, only the latest in this sort order is applied.
UPDATE_ORDER = ("requested_at", "request_id")

_CONTACT_KEY = ["channel", "contact"]


def has_valid_details() -> Column:
    """Check that name, email, phone and city are all non-null and within their length limits."""
    length_checks = (
        length(field.name) <= field.max_length for field in CUSTOMERS.fields[1:]
    )
    return coalesce(reduce(and_, length_checks), lit(False))


def add_customers(step: Step, requests: DataFrame, id_floor: int = 0) -> None:
    """Insert customers in request order, assigning ids above any stored or previously issued id.

    The ``requests`` report gives each request's new customer_id and its outcome: 'invalid',
    'conflict' (its email or phone is already stored or used by an earlier insert) or 'added'.
    New ids also stay above ``id_floor``, so ids that were deleted elsewhere aren't reused either.
    """
    customers_df = step.read("customers")
    max_id = _get_max_customer_id(step, id_floor)
    outcomes_df = step.record(
        "requests", _resolve_inserts(customers_df, requests, max_id)
    )
    step.issue_ids("customers", get_max_key(outcomes_df, "customer_id", max_id))
    step.append("customers", outcomes_df.filter("outcome = 'added'"))


def update_customers(step: Step, requests: DataFrame) -> None:
    """Overwrite each customer's four detail columns from their latest valid request.

    The ``requests`` report gives the first outcome that applies: 'unknown' customer; 'invalid';
    'taken' (another customer had the email or phone before the job); 'superseded' by a later
    request; 'conflict' (a selected request with a lower id has the same email or phone); 'updated'.
    """
    customers_df = step.read("customers")
    outcomes_df = step.record("requests", _resolve_updates(customers_df, requests))
    step.replace("customers", _apply_updates(customers_df, outcomes_df))


def merge_customer_requests(step: Step, feed: DataFrame, id_floor: int = 0) -> None:
    """Apply a feed's customer deletes, updates and inserts, in that order, in a single rewrite.

    Only customers without orders are deleted. The ``requests`` report contains every request's
    kind, customer_id and outcome; the ``refused`` report contains only the rejected requests.
    """
    customers_df = step.read("customers")
    max_id = _get_max_customer_id(step, id_floor)
    deletes_df = materialize(
        _resolve_deletes(step, select_deduplicated_requests(feed, "delete_customer"))
    )
    customers_df = without(
        customers_df, deletes_df.filter("outcome = 'deleted'"), "customer_id"
    )
    updates_df = materialize(
        _resolve_updates(
            customers_df, select_deduplicated_requests(feed, "update_customer")
        )
    )
    customers_df = _apply_updates(customers_df, updates_df)
    insert_requests_df = select_deduplicated_requests(feed, "add_customer")
    inserts_df = materialize(_resolve_inserts(customers_df, insert_requests_df, max_id))
    new_customers_df = inserts_df.filter("outcome = 'added'").select(*CUSTOMERS.columns)

    outcomes_by_kind = {
        "delete_customer": deletes_df,
        "update_customer": updates_df,
        "add_customer": inserts_df,
    }
    outcomes_df = union_all(
        df.select("request_id", lit(kind).alias("kind"), "customer_id", "outcome")
        for kind, df in outcomes_by_kind.items()
    )
    is_accepted = col("outcome").isin("deleted", "updated", "superseded", "added")
    step.report("requests", outcomes_df)
    step.report("refused", outcomes_df.filter(~is_accepted))
    step.issue_ids("customers", max_id + new_customers_df.count())
    step.replace("customers", customers_df.unionByName(new_customers_df))


def _get_max_customer_id(step: Step, id_floor: int) -> int:
    lower_bound = max(id_floor, step.highest_issued_id("customers"))
    return get_max_key(step.read("customers"), "customer_id", lower_bound)


def _resolve_deletes(provider: TableProvider, requests: DataFrame) -> DataFrame:
    validated_df = _flag_unknown_customers(requests, provider.read("customers"))
    ids_with_orders_df = intersect_keys(
        provider.read("store_orders"), requests, "customer_id"
    )
    outcomes_df = mark_rejected(
        validated_df,
        ids_with_orders_df,
        "customer_id",
        "has_orders",
        spread_by="request_id",
    )
    return outcomes_df.fillna("deleted", "outcome")


def _resolve_inserts(
    customers_df: DataFrame, requests: DataFrame, max_id: int
) -> DataFrame:
    requests = requests.select(
        "request_id",
        *CUSTOMER_DETAIL_COLUMNS,
        when(~has_valid_details(), "invalid").alias("outcome"),
    )
    requested_contacts_df = _unpivot_contacts(requests, "request_id")
    existing_contacts_df = intersect_keys(
        _unpivot_contacts(customers_df), requested_contacts_df, _CONTACT_KEY
    )
    stored_conflicts_df = matching(
        requested_contacts_df,
        existing_contacts_df,
        _CONTACT_KEY,
        spread_by="request_id",
    )
    validated_df = materialize(
        mark_rejected(requests, stored_conflicts_df, "request_id", "conflict")
    )
    claims_df = _unpivot_contacts(validated_df.filter("outcome IS NULL"), "request_id")
    claims_df = claims_df.selectExpr("*", "1L AS amount", "1L AS capacity")
    batch_conflicts_df = find_rejected_tickets(claims_df, "request_id", _CONTACT_KEY)
    outcomes_df = materialize(
        mark_rejected(validated_df, batch_conflicts_df, "request_id", "conflict")
    )
    accepted_df = outcomes_df.filter("outcome IS NULL").fillna("added", "outcome")
    new_customers_df = assign_sequential_keys(
        accepted_df, "request_id", "customer_id", max_id
    )
    return new_customers_df.unionByName(
        outcomes_df.filter("outcome IS NOT NULL"), allowMissingColumns=True
    )


def _resolve_updates(customers_df: DataFrame, requests: DataFrame) -> DataFrame:
    requests = requests.select(*UPDATE_ORDER, *CUSTOMERS.columns)
    validation_outcome = coalesce("outcome", when(~has_valid_details(), "invalid"))
    flagged_df = materialize(
        _flag_unknown_customers(requests, customers_df).withColumn(
            "outcome", validation_outcome
        )
    )
    requested_contacts_df = _unpivot_contacts(
        flagged_df.filter("outcome IS NULL"), "request_id", "customer_id"
    )
    contact_owners_df = (
        matching(
            _unpivot_contacts(customers_df, "customer_id"),
            requested_contacts_df,
            _CONTACT_KEY,
        )
        .groupBy(*_CONTACT_KEY)
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
    )
    stored_conflicts_df = salted_join(
        requested_contacts_df, contact_owners_df, _CONTACT_KEY, "inner", "request_id"
    ).filter("lowest != customer_id OR highest != customer_id")
    validated_df = materialize(
        mark_rejected(flagged_df, stored_conflicts_df, "request_id", "taken")
    )
    valid_df = validated_df.filter("outcome IS NULL")
    latest_df = materialize(last_per_key(valid_df, "customer_id", UPDATE_ORDER))
    batch_conflicts_df = find_later_duplicates(
        _unpivot_contacts(latest_df, "request_id"), _CONTACT_KEY, "request_id"
    )
    skipped_df = validated_df.join(latest_df, "request_id", "left_anti").fillna(
        "superseded", "outcome"
    )
    outcomes_df = mark_rejected(
        latest_df, batch_conflicts_df, "request_id", "conflict"
    ).fillna("updated", "outcome")
    return outcomes_df.unionByName(skipped_df)


def _apply_updates(customers_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    updates_df = outcomes_df.filter("outcome = 'updated'").select(*CUSTOMERS.columns)
    return upsert(customers_df, updates_df, "customer_id")


def _flag_unknown_customers(requests: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: 'unknown' if the request's customer doesn't exist, else null."""
    joined_df = prefiltered_left_join(
        requests,
        customers_df.select("customer_id"),
        "customer_id",
        "found",
        "request_id",
    )
    return joined_df.withColumn("outcome", when(~col("found"), "unknown")).drop("found")


def _unpivot_contacts(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot email and phone into a ``contact`` column, producing two rows per input row."""
    return df.select(
        *id_columns, posexplode(array("email", "phone")).alias(*_CONTACT_KEY)
    )
