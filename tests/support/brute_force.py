"""Sequential reference implementations of the order-dependent jobs, over lists of dicts."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from operator import itemgetter

from tests.support.tables import TODAY
from tillhouse import schema

KEYED_TABLES_BY_NAME = {table.name: table for table in schema.KEYED_TABLES}
CUSTOMER_DETAILS_GETTER = itemgetter("name", "email", "phone", "city")


def parse_cell(cell, field):
    """Parse a non-empty cell as the field's type, returning None if it cannot be converted."""
    if field.type == schema.TEXT:
        return cell if len(cell) <= (field.max_length or len(cell)) else None
    trimmed = cell.strip(" ")
    if field.type == schema.DATE:
        if re.fullmatch("[0-9]{5}", trimmed):
            return date(1899, 12, 30) + timedelta(int(trimmed))
        if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", trimmed):
            return None
        try:
            return date.fromisoformat(trimmed)
        except ValueError:
            return None
    if field.type == schema.MONEY:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trimmed):
            return None
        amount = Decimal(trimmed).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=999)
        )
        return amount if abs(amount) < 10**8 else None
    if not re.fullmatch(r"-?[0-9]+(\.0)?", trimmed):
        return None
    number = int(trimmed.removesuffix(".0"))
    limit = 2**63 if field.type == schema.ID else 2**31
    return number if -limit <= number < limit else None


def read_sheet_row(row):
    """Parse a sheet row and return its values by column and whether it is valid."""
    table = KEYED_TABLES_BY_NAME[row["target_table"]]
    column_names = [
        h.strip(" ").lower() if h and h.isascii() else h for h in row["header"]
    ]
    is_valid = len(set(column_names) & set(table.columns)) == len(column_names)
    values = {}
    for field in table.fields:
        if field.name in column_names:
            cell = dict(enumerate(row["cells"])).get(column_names.index(field.name))
            value = parse_cell(cell, field) if cell else None
            is_valid &= not cell or value is not None
        else:
            value = TODAY if field.defaults_to_today else None
        if value is None:
            is_valid &= not field.required
        elif field.minimum is not None:
            is_valid &= value >= field.minimum
        values[field.name] = value
    return values, is_valid


def get_keys_by_table(data):
    return {
        name: {row[table.key] for row in data[name]}
        for name, table in KEYED_TABLES_BY_NAME.items()
    }


def get_stock_by_product(data):
    return {product["product_id"]: product["stock"] for product in data["products"]}


def get_unique_values(table, values):
    return [(table.name, f.name, values[f.name]) for f in table.fields if f.unique]


def get_distinct_requests(data, *kinds):
    requests_by_id = {
        row["request_id"]: row for row in data["work_requests"] if row["kind"] in kinds
    }
    return [requests_by_id[request_id] for request_id in sorted(requests_by_id)]


def load_files(data, sheet_rows):
    """Yield (file_id, target, row_count, outcome, units_reserved, appended rows) per file."""
    rows_by_file = defaultdict(list)
    for row in sheet_rows:
        rows_by_file[row["file_id"], row["target_table"]].append(row)
    keys = get_keys_by_table(data)
    stock = get_stock_by_product(data)
    used_values = {
        v
        for name, t in KEYED_TABLES_BY_NAME.items()
        for row in data[name]
        for v in get_unique_values(t, row)
    }

    def process_file(target, rows):
        if target not in KEYED_TABLES_BY_NAME:
            return "unknown_table", 0, []
        table = KEYED_TABLES_BY_NAME[target]
        records, valid_flags = zip(*map(read_sheet_row, rows))
        order_lines = records if table == schema.ORDER_ITEMS else []
        if not all(valid_flags) or any(
            line["quantity"] is None for line in order_lines
        ):
            return "invalid", 0, []
        for field in table.foreign_keys:
            in_file_keys = {
                record[table.key] for record in records if field.parent == target
            }
            if (
                {record[field.name] for record in records}
                - {None}
                - in_file_keys
                - keys[field.parent]
            ):
                return "orphan", 0, []
        incoming_values = [
            value for record in records for value in get_unique_values(table, record)
        ]
        if len(set(incoming_values) - used_values) < len(incoming_values):
            return "duplicate", 0, []
        units_reserved = _try_reserve_stock(stock, order_lines)
        if units_reserved is None:
            return "short", 0, []
        used_values.update(incoming_values)
        return "loaded", units_reserved, records

    for (file_id, target), rows in sorted(rows_by_file.items()):
        yield file_id, target, len(rows), *process_file(target, rows)


def load_uploaded_files(data):
    rows = [row for row in data["sheet_rows"] if row["target_table"] != "order_items"]
    return [result[:4] for result in load_files(data, rows)]


def load_order_line_files(data):
    rows = [row for row in data["sheet_rows"] if row["target_table"] == "order_items"]
    return [(result[0], *result[2:5]) for result in load_files(data, rows)]


def append_rows(data):
    keys = get_keys_by_table(data)
    batches = defaultdict(list)
    results = []
    for row in data["pending_orders"]:
        amount = row["total_amount"]
        amount = amount and amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        batches[row["batch_id"]].append(
            {**row, "total_amount": amount, "order_date": TODAY}
        )

    def get_violations(row, batch):
        key = row["order_id"]
        amount = row["total_amount"] or 0
        checks = {
            "missing_key": key is None,
            "stored_key": key in keys["store_orders"],
            "repeated_key": key is not None
            and sum(r["order_id"] == key for r in batch) > 1,
            "unknown_customer": row["customer_id"] not in {None, *keys["customers"]},
            "unknown_store": row["store_id"] not in {None, *keys["stores"]},
            "negative_amount": amount < 0,
            "overflow": abs(amount) >= 10**8,
        }
        return ",".join(name for name, is_violated in checks.items() if is_violated)

    for batch_id, batch in sorted(batches.items()):
        batch_violations = [get_violations(row, batch) for row in batch]
        is_appended = not any(batch_violations)
        for row, violations in zip(batch, batch_violations):
            values = [
                row[name] if is_appended else None
                for name in schema.STORE_ORDERS.columns[1:]
            ]
            results.append(
                (
                    row["row_id"],
                    batch_id,
                    row["order_id"],
                    violations,
                    is_appended,
                    *values,
                )
            )
        keys["store_orders"] |= {row["order_id"] for row in batch if is_appended}
    return results


def repair_references(data):
    original_keys = get_keys_by_table(data)
    remaining_keys = get_keys_by_table(data)
    results = []
    for table in schema.EXTRACTED_TABLES:
        for row in data[table.name]:
            violated_fks = [
                f
                for f in table.foreign_keys
                if row[f.name] not in {None, *remaining_keys[f.parent]}
            ]
            is_quarantined = any(
                field.on_delete != schema.SET_NULL for field in violated_fks
            )
            for field in violated_fks:
                violation = (
                    field.name,
                    row[field.name],
                    row[field.name] in original_keys[field.parent],
                )
                action = "quarantined" if is_quarantined else "cleared"
                results.append((table.name, row.get(table.key), *violation, action))
            if is_quarantined and table.key:
                remaining_keys[table.name].remove(row[table.key])
    return results


def load_rows_if_absent(data):
    targets = (
        "stores",
        "employees",
        "suppliers",
        "customers",
        "products",
        "store_orders",
    )
    keys = get_keys_by_table(data)
    seen_keys = set()
    results = {}
    candidates = {}
    used_values = {
        v
        for name in targets
        for row in data[name]
        for v in get_unique_values(KEYED_TABLES_BY_NAME[name], row)
    }
    for row in sorted(data["sheet_rows"], key=itemgetter("row_id")):
        if (target := row["target_table"]) not in targets:
            continue
        values, is_valid = read_sheet_row(row)
        key = values[KEYED_TABLES_BY_NAME[target].key]
        if not is_valid:
            outcome = "invalid"
        elif key in keys[target]:
            outcome = "stored"
        elif (target, key) in seen_keys:
            outcome = "repeat"
        else:
            incoming_values = get_unique_values(KEYED_TABLES_BY_NAME[target], values)
            outcome = (
                "inserted" if used_values.isdisjoint(incoming_values) else "conflict"
            )
            seen_keys.add((target, key))
            used_values.update(incoming_values)
        results[row["row_id"]] = [row["row_id"], target, key, outcome]
        if outcome == "inserted":
            candidates[target, key] = row["row_id"], values

    def is_orphan(target, values):
        references = [
            (field.parent, values[field.name])
            for field in KEYED_TABLES_BY_NAME[target].foreign_keys
        ]
        return any(
            k is not None and k not in keys[t] and (t, k) not in candidates
            for t, k in references
        )

    while orphans := [
        key for key, (_, values) in candidates.items() if is_orphan(key[0], values)
    ]:
        for key in orphans:
            results[candidates.pop(key)[0]][-1] = "orphan"
    return list(map(tuple, results.values()))


def reserve_stock_per_line(data):
    keys = get_keys_by_table(data)
    stock = get_stock_by_product(data)
    results = []
    for line in sorted(data["order_items"], key=itemgetter("order_item_id")):
        outcome, remaining_stock = "invalid", None
        if _is_valid_order_line(line, keys):
            outcome = (
                "short" if _try_reserve_stock(stock, [line]) is None else "admitted"
            )
            remaining_stock = stock.get(line["product_id"])
        results.append(
            (line["order_item_id"], line["product_id"], outcome, remaining_stock)
        )
    return results


def reserve_stock_per_order(data):
    keys = get_keys_by_table(data)
    stock = get_stock_by_product(data)
    lines_by_order = defaultdict(list)
    results = []
    for line in data["order_items"]:
        lines_by_order[line["order_id"]].append(line)
    for order_id in sorted(keys["store_orders"]):
        if not all(
            _is_valid_order_line(line, keys) for line in lines_by_order[order_id]
        ):
            results.append((order_id, "invalid", 0))
        elif (
            units_reserved := _try_reserve_stock(stock, lines_by_order[order_id])
        ) is None:
            results.append((order_id, "short", 0))
        else:
            results.append((order_id, "admitted", units_reserved))
    return results


def stream_reserve_stock(data):
    stock, results = get_stock_by_product(data), []
    for request in get_distinct_requests(data, "order_line", "add_stock"):
        kind, product_id, quantity = itemgetter("kind", "product_id", "quantity")(
            request
        )
        is_sale = kind == "order_line"
        outcome = "applied"
        remaining_stock = None
        if (
            quantity is None
            or (is_sale and quantity < 1)
            or product_id not in [None, *stock]
        ):
            outcome = "invalid"
        elif stock.get(product_id) is not None:
            delta = -quantity if is_sale else quantity
            if stock[product_id] + delta < 0:
                outcome, delta = "refused", 0
            remaining_stock = stock[product_id] = stock[product_id] + delta
        results.append(
            (request["request_id"], kind, product_id, outcome, remaining_stock)
        )
    return results


def add_customers(data):
    customers = {
        row["customer_id"]: CUSTOMER_DETAILS_GETTER(row) for row in data["customers"]
    }
    return list(
        _process_add_requests(
            customers, get_distinct_requests(data, "add_customer"), max([0, *customers])
        )
    )


def merge_customer_requests(data):
    existing_customers = {
        row["customer_id"]: CUSTOMER_DETAILS_GETTER(row) for row in data["customers"]
    }
    ids_to_delete = {
        request["customer_id"]
        for request in get_distinct_requests(data, "delete_customer")
    }
    ids_to_delete -= {order["customer_id"] for order in data["store_orders"]}
    customers = {
        key: details
        for key, details in existing_customers.items()
        if key not in ids_to_delete
    }

    latest_updates, applied_request_ids = {}, {}
    for request in sorted(
        get_distinct_requests(data, "update_customer"), key=itemgetter("requested_at")
    ):
        key = request["customer_id"]
        other_customers = (
            details for other_key, details in customers.items() if other_key != key
        )
        if (
            key in customers
            and _has_valid_details(request)
            and not _has_contact_conflict(request, other_customers)
        ):
            latest_updates[key] = request
    for key, request in latest_updates.items():
        earlier_updates = (
            CUSTOMER_DETAILS_GETTER(r)
            for r in latest_updates.values()
            if r["request_id"] < request["request_id"]
        )
        if not _has_contact_conflict(request, earlier_updates):
            customers[key], applied_request_ids[key] = (
                CUSTOMER_DETAILS_GETTER(request),
                request["request_id"],
            )
    for request_id, _, key in _process_add_requests(
        customers,
        get_distinct_requests(data, "add_customer"),
        max([0, *existing_customers]),
    ):
        applied_request_ids[key] = request_id
    return [
        (
            key if key in existing_customers else None,
            applied_request_ids.get(key),
            key,
            *details,
        )
        for key, details in customers.items()
    ]


def _process_add_requests(customers, requests, last_id):
    for request in requests:
        if not _has_valid_details(request):
            yield request["request_id"], "invalid", None
        elif _has_contact_conflict(request, customers.values()):
            yield request["request_id"], "conflict", None
        else:
            last_id += 1
            customers[last_id] = CUSTOMER_DETAILS_GETTER(request)
            yield request["request_id"], "added", last_id


def _has_valid_details(request):
    values_with_limits = zip(CUSTOMER_DETAILS_GETTER(request), (255, 255, 20, 255))
    return all(
        value is not None and len(value) <= limit for value, limit in values_with_limits
    )


def _has_contact_conflict(request, other_customers):
    return any(
        request["email"] == other[1] or request["phone"] == other[2]
        for other in other_customers
    )


def _is_valid_order_line(line, keys):
    return (
        (line["quantity"] or 0) >= 1
        and (line["price"] or 0) >= 0
        and (line["product_id"] is None or line["product_id"] in keys["products"])
        and (line["order_id"] is None or line["order_id"] in keys["store_orders"])
    )


def _try_reserve_stock(stock, order_lines):
    """Deduct from tracked stock and return the units reserved, or None if stock is insufficient."""
    required_units = Counter()
    for line in order_lines:
        if stock.get(line["product_id"]) is not None:
            required_units[line["product_id"]] += line["quantity"]
    if any(units > stock[product_id] for product_id, units in required_units.items()):
        return None
    for product_id, units in required_units.items():
        stock[product_id] -= units
    return required_units.total()
