"""Generate a small retail dataset with the edge cases that the table schemas allow.

All data is synthetic, including the emails, phone numbers and malformed cells. Values are drawn
from small pools, so key collisions, duplicate contact details and stock contention are frequent.
"""

from datetime import date, timedelta
from random import Random

from tests.support.tables import DEFAULT_REQUEST_TIME, make_request
from tillhouse import schema
from tillhouse.sources.requests import ARGUMENTS_BY_KIND

EDGE_CASE_TEXTS = [
    *[
        "Ada",
        "ada",
        " Ada ",
        "",
        " ",
        "null",
        "007",
        "=1+1",
        "a,b",
        'say "hi"',
        "back\\slash",
        "#",
    ],
    *[
        "two\nlines",
        "cr\r\nlf",
        "tab\t",
        "é",
        "e\u0301",
        "😀" * 20,
        "<&>",
        "_x0041_",
        "\x01",
    ],
]
EDGE_CASE_DATES = [
    *[date(2020, 12, 31), date(2021, 1, 1), date(2023, 12, 31), date(2024, 1, 1)],
    *[date(2024, 1, 31), date(2024, 2, 29), date(2024, 12, 31), date(2025, 1, 1)],
]
MALFORMED_CELLS = {
    schema.ID: [
        "1.5",
        "1.00",
        "+1",
        "1e3",
        "9223372036854775808",
        "٣",
        "7\n",
        "\t7",
        "-",
        "x",
    ],
    schema.INT: ["2147483648", "-2147483649", "-1", "0", "-0", "1 0", ".0"],
    schema.MONEY: [
        "-0.005",
        "-0.004",
        "99999999.995",
        "1,0",
        "1.",
        ".5",
        "NaN",
        "9" * 45,
    ],
    schema.DATE: [
        "2025-02-29",
        "0000-01-01",
        "2025-1-5",
        "4565",
        "45658.0",
        "2025-01-01 x",
    ],
    schema.TEXT: ["x" * 21, "😀" * 51, "x" * 101, "x" * 256],
}


def generate_edge_case_data(seed):
    """Return generated rows for every table and feed, keyed by table name."""
    return _EdgeCaseGenerator(Random(seed)).tables()


class _EdgeCaseGenerator:
    def __init__(self, rng):
        self.random = rng
        row_counts = dict(
            zip(schema.KEYED_TABLES, (12, 90, 80, 12, 30, 200, 600, 200, 12))
        )
        self.ids = {
            table.name: [-5, *range(count - 3), 2**40, 2**53 + 1]
            for table, count in row_counts.items()
        }

    def tables(self):
        rows_by_table = {
            table.name: [self.stored_row(table, key) for key in self.ids[table.name]]
            for table in schema.KEYED_TABLES
        }
        monthly_sales = [
            (
                self.pick([0, 1, 2, 777, None]),
                self.pick(["Jan", "Feb", "JAN", "Feb ", None]),
                amount,
            )
            for amount in [self.money() for _ in range(30)] + ["99999999.99"] * 9
        ]
        requests = [self.request(request_id) for request_id in range(-20, 1500, 2)]
        requests += self.random.sample(requests, 60)
        return {
            **rows_by_table,
            "monthly_sales": monthly_sales,
            "work_requests": requests,
            "sheet_rows": self.sheet_rows(),
            "pending_orders": [self.pending_order(row_id) for row_id in range(300)],
        }

    def pick(self, values):
        return self.random.choice(values)

    def chance(self, probability):
        return self.random.random() < probability

    def reference(self, table_name):
        if self.chance(0.08):
            return self.pick([None, 777])
        return 1 if self.chance(0.2) else self.pick(self.ids[table_name])

    def money(self):
        return self.pick(
            [None, "0.00", "0.15", "1.90", "5.00", "5.00", "10.00", "12345.67"]
        )

    def contact(self, column):
        number = self.random.randrange(250)
        if column == "email":
            return self.pick(
                [f"u{number}@example.test"] * 8 + [f" U{number}@example.test", " "]
            )
        return self.pick([f"555{number}"] * 8 + [f"555-{number}", "n/a"])

    def stored_row(self, table, key):
        values = {
            field.name: self.stored_value(table, field) for field in table.fields[1:]
        }
        if table == schema.EMPLOYEES and 2 <= key < 60:
            # Cover a deep hierarchy, a three-node cycle, a self-reference and a missing manager.
            values["manager_id"] = {40: None, 43: 41, 50: 50, 59: 777}.get(key, key + 1)
        return {table.key: key, **values}

    def stored_value(self, table, field):
        if field.parent:
            return self.reference(field.parent)
        if field.unique:
            return self.contact(field.name)
        if field.type == schema.MONEY:
            return (
                "-1.00"
                if table == schema.ORDER_ITEMS and self.chance(0.02)
                else self.money()
            )
        pools_by_column = {
            "category": [
                "Electronics",
                "Electronics",
                "electronics",
                "Electronics ",
                "Toys",
                "",
            ],
            "order_status": ["completed"] * 6 + ["Completed", "placed", None],
            "stock": [None, -2, 0, 5, 10, 20, 40, 90, 2**31 - 1],
            "quantity": [1, 1, 1, 2, 3, 6, 7] * 6
            + [0, -3]
            + ([] if field.required else [None]),
        }
        pools_by_type = {
            schema.ID: [None, 3],
            schema.TEXT: EDGE_CASE_TEXTS,
            schema.DATE: EDGE_CASE_DATES,
        }
        pool = pools_by_column.get(field.name) or pools_by_type[field.type] + (
            [] if field.required else [None] * 3
        )
        return self.pick(pool)

    def request(self, request_id):
        frequent_kinds = ["order_line", "add_stock", "add_customer", "update_customer"]
        kind = self.pick(
            [*ARGUMENTS_BY_KIND, *frequent_kinds * 7, "ping", "Add_Customer"]
        )
        foreign_keys = {
            table.key: self.reference(table.name)
            for table in schema.KEYED_TABLES
            if table.key in schema.WORK_REQUESTS.columns
        }
        details = {
            "name": self.pick(EDGE_CASE_TEXTS),
            "city": self.pick(EDGE_CASE_TEXTS),
        }
        details |= {column: self.contact(column) for column in ("email", "phone")}
        if self.chance(0.15):
            details[self.pick(list(details))] = self.pick(
                [None, "😀" * 20, "x" * 21, "x" * 256]
            )
        return make_request(
            request_id,
            kind,
            DEFAULT_REQUEST_TIME - timedelta(days=self.random.randrange(3)),
            quantity=self.pick(
                [None, 0, -9, -(2**31), 2**31 - 1, *[1, 2, 3, 7, 15] * 4]
            ),
            hire_date=self.pick([None, *EDGE_CASE_DATES]),
            **foreign_keys,
            **details,
        )

    def pending_order(self, row_id):
        edge_case_amounts = [
            "-0.005",
            "-0.0049",
            "99999999.995",
            "99999999.9949",
            "-9999999999.9999",
        ]
        return {
            "row_id": row_id,
            "batch_id": self.random.randrange(-5, 140),
            "order_status": self.pick([None, *EDGE_CASE_TEXTS]),
            "store_id": self.reference("stores"),
            "order_id": self.pick([None, 1, 2, *range(1000, 1060)]),
            "total_amount": self.pick(
                edge_case_amounts if self.chance(0.15) else [None, "12.345"]
            ),
            "customer_id": self.reference("customers"),
        }

    def sheet_rows(self):
        rows = []
        for file_index in range(500):
            table = self.pick(
                [*schema.KEYED_TABLES, schema.EMPLOYEES, schema.ORDER_ITEMS]
            )
            fields = [
                f for f in table.fields if not self.chance(0.02 if f.required else 0.12)
            ]
            self.random.shuffle(fields)
            header = [
                self.pick([f.name, f.name.upper(), f" {f.name} "]) for f in fields
            ]
            if self.chance(0.06):
                header.append(
                    self.pick([None, "", "notes", "stoc\u212a", table.key.title()])
                )
            target = (
                self.pick(["gift_cards", "Stores"]) if self.chance(0.03) else table.name
            )
            file_id = file_index - 10 - self.chance(0.04)
            for _ in range(self.pick([1, 1, 2, 3])):
                cells = [self.cell(table, field) for field in fields]
                cells = self.pick([cells] * 40 + [cells[:-1], [*cells, "surplus"], []])
                rows.append((file_id, target, DEFAULT_REQUEST_TIME, header, cells))
        self.random.shuffle(rows)
        return [(3 * position - 30, *row) for position, row in enumerate(rows)]

    def cell(self, table, field):
        if self.chance(0.03):
            return self.pick([None, "", " ", *MALFORMED_CELLS[field.type]])
        if field.type == schema.ID:
            new_id = 1000 + self.random.randrange(60)
            is_new_parent = self.chance(0.6 if field.parent == table.name else 0.06)
            is_new = is_new_parent if field.parent else self.chance(0.93)
            value = (
                new_id if is_new else self.pick(self.ids[field.parent or table.name])
            )
            return self.pick([f"{value}", f"{value}.0", f" {value:06d} "])
        if field.unique:
            return self.contact(field.name)
        pools_by_type = {
            schema.INT: ["1", "2.0", "3", " 6", "9"],
            schema.MONEY: [
                "0",
                "5",
                " 12.345 ",
                "007.5",
                "99999999.994",
                "0.004999999999999999999",
            ],
            schema.DATE: ["2024-02-29", " 45658", "00001", "0001-01-01", "9999-12-31"],
            schema.TEXT: [text for text in EDGE_CASE_TEXTS if text],
        }
        return self.pick(pools_by_type[field.type])
