"""Generators for small synthetic test tables with a high density of edge cases.

Values are drawn from short lists, so ties, duplicates, hot keys and boundary values are common.
They include nulls, negative ids and ids beyond 32 bits, timestamps before 1970 and inside a
daylight-saving gap, and text that sorts differently by code point than by UTF-16 code unit.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

TEXTS = [
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "a]b",
    "x-y z",
    "it's",
    "é",
    "Ａ",
    "\U0001f511",
]
NOTES = [*TEXTS, "a\nb", "x" * 1000, "x" * 1000 + " ", "\U0001f511" * 1000, "é" * 501]
CATEGORIES = ["Video Games", "Sports Cards", "video games", "Sports Cards ", "VHS", ""]
PRICES = [
    "49.99",
    "50.00",
    "12.35",
    "-12.35",
    "0.00",
    "0.05",
    "75.10",
    "9999999999999999.99",
]
LANDED_AMOUNTS = ["13.5850", "-13.5850", "0.0049", "9999999999999999.9949", "20.0000"]
OVERFLOWING_AMOUNTS = ["9999999999999999.9950", "-10000000000000000.0000"]
QUERIES = ["aaaa", "AAAA", "bbbb", "cccc", "dddd", "eeee", "ffff", "gggg", ""]
ANCHOR_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2023, 10, 3),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 15, 23, 30),
    datetime(2024, 1, 24),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 0),
]


class EdgeCaseRandom(Random):
    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def hot(self, values: list):
        """Return the first value with probability 1/3, otherwise a uniformly random value."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def ids(self, count: int) -> list[int]:
        edge_case_ids = [
            50,
            1,
            0,
            100,
            101,
            -1,
            -70,
            2**31,
            2**40,
            2**40 - 999,
            2**40 - 1000,
        ]
        regular_ids = sorted(set(range(2, int(count * 1.2) + 5)) - set(edge_case_ids))
        return edge_case_ids + self.sample(regular_ids, count - len(edge_case_ids))

    def moment(self) -> datetime:
        minutes = self.choice([0, 1, 2, 10, 15, 20, 30, 40, 60, 90, 24 * 60])
        return self.choice(ANCHOR_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=self.hot([0, 1, -1])
        )

    def money(self, values: list[str]) -> Decimal:
        return Decimal(self.choice(values))

    def redelivered(self, rows: list) -> list:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        self.shuffle(with_duplicates)
        return with_duplicates


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = EdgeCaseRandom(seed)
    return (
        _generate_login_tables(rng)
        | _generate_sales_tables(rng)
        | _generate_trace_tables(rng)
        | _generate_advice_tables(rng)
    )


def _generate_login_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    employee_ids, log_ids = rng.ids(60), rng.ids(700)
    log_employee_ids = [*employee_ids[:45], 9_999]

    def generate_login_fields() -> tuple:
        login_ts = rng.moment() - timedelta(days=rng.hot([0, 1, 29, 30, 31, 200]))
        return rng.maybe(login_ts, 0.3), rng.maybe(rng.choice(NOTES), 0.4)

    return {
        "employees": [
            (key, rng.choice(TEXTS), rng.hot([20, 1, 1, 2, 7]), rng.moment(), None)
            for key in employee_ids
        ],
        "employee_log": [
            (
                key,
                rng.hot(log_employee_ids),
                *generate_login_fields(),
                rng.moment(),
                rng.maybe(rng.moment(), 0.7),
            )
            for key in log_ids
        ],
        "login_feed": rng.redelivered(
            [
                (
                    key,
                    rng.maybe(rng.hot([*log_ids[:40], 2**40 + 1, 2**40 + 2]), 0.5),
                    rng.maybe(rng.hot([*employee_ids, 9_999, 8_888])),
                    *generate_login_fields(),
                    rng.moment(),
                )
                for key in rng.ids(300)
            ]
        ),
    }


def _generate_sales_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    product_ids = rng.ids(30)
    customer_ids = rng.ids(40)
    warehouse_ids = [*product_ids, *range(200, 215)]
    days = [date(1969, 12, 31), date(2022, 1, 31), date(2022, 3, 1), date(2023, 1, 1)]
    days += [date(2023, 3, 31), date(2023, 10, 9), date(2024, 1, 20)]

    def generate_product_fields() -> tuple:
        values = rng.choice(TEXTS), rng.choice(CATEGORIES), rng.money(PRICES)
        return tuple(rng.maybe(value, 0.25) for value in values)

    def generate_landing_row(line_id: int) -> tuple:
        def inject_invalid(invalid, valid):
            return invalid if rng.random() < 0.02 else rng.maybe(valid)

        return (
            line_id,
            rng.hot(list(range(-3, 60))),
            inject_invalid(777, rng.hot(product_ids)),
            inject_invalid(777, rng.hot(customer_ids)),
            rng.maybe(rng.moment()),
            inject_invalid(
                rng.choice([2**31, -(2**31) - 1]), rng.choice([1, 2**31 - 1, -(2**31)])
            ),
            inject_invalid(rng.money(OVERFLOWING_AMOUNTS), rng.money(LANDED_AMOUNTS)),
        )

    return {
        "star_products": [(key, *generate_product_fields()) for key in product_ids],
        "warehouse_products": rng.redelivered(
            [
                (rng.maybe(rng.hot(warehouse_ids)), *generate_product_fields())
                for _ in range(90)
            ]
        ),
        "star_customers": [
            (
                key,
                *(rng.maybe(rng.choice(texts)) for texts in (TEXTS, TEXTS, TEXTS[:5])),
            )
            for key in customer_ids
        ],
        "star_sales": [
            (
                key,
                rng.maybe(rng.hot([*product_ids, 777])),
                rng.maybe(rng.hot([*customer_ids, 777])),
                rng.maybe(rng.choice(days)),
                rng.maybe(rng.choice([1, 2, 3, 0, -7, 2**31 - 1, -(2**31)])),
                rng.maybe(rng.money(PRICES)),
            )
            for key in rng.ids(600)
        ],
        "sale_landing": [generate_landing_row(key) for key in rng.ids(300)],
    }


def _generate_trace_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    event_ids = rng.ids(900)

    def choose_parent_id(index: int) -> int | None:
        if 100 < index < 140:
            return event_ids[index - 1]
        if 200 <= index < 205:
            return event_ids[200 + (index + 1) % 5]
        if index == 300:
            return event_ids[index]
        return (
            None
            if index in (0, 100)
            else rng.maybe(rng.hot([*event_ids, *[-5] * 50]), 0.4)
        )

    events = [
        (
            key,
            rng.moment(),
            rng.choice(["rpc_completed"] * 10 + ["RPC_COMPLETED", "login"]),
            rng.maybe(rng.hot([51, 52, 53, -4, 2**35])),
            choose_parent_id(index),
            rng.maybe(rng.hot([1, 2])),
            rng.maybe(
                rng.hot(["appdb", "AppDb", "APPDB", "appdb ", "appdb\n", "appdb_test"])
            ),
            rng.maybe(rng.hot(["load-driver", "Load-Driver", "web", ""])),
            rng.maybe(rng.random() < 0.1, 0.05),
            rng.maybe(rng.choice(["None"] * 10 + ["none", "Reset"]), 0.05),
            rng.maybe(rng.hot([*QUERIES, f"once{index}"]), 0.05),
            rng.maybe(rng.hot(["p1", "P1", "p2"])),
            rng.maybe(rng.hot(TEXTS)),
            rng.maybe(
                rng.choice([0, -5, 1, 1, 2, 3, 6, 1_000, 60_000_000, 600_000_000]), 0.05
            ),
            rng.maybe(rng.choice([0, 4, 90, 5_000, -1])),
            rng.maybe(rng.choice([0, -2, 1, 9, 10, 999, 1_000, 10**15 - 1, 10**15])),
        )
        for index, key in enumerate(event_ids)
    ]
    statement_types = ["select", "select", "insert", "update", "SELECT", "delete"]
    return {
        "trace_events": rng.redelivered(events),
        "query_catalog": [
            (
                query,
                *(
                    rng.maybe(rng.choice(texts))
                    for texts in (statement_types, ["t", "T"], TEXTS)
                ),
            )
            for query in [*QUERIES[:-2], "never run"]
        ],
    }


def _generate_advice_tables(rng: EdgeCaseRandom) -> dict[str, list[tuple]]:
    handles = rng.ids(300)

    def generate_column(column_id: int, usage: str) -> dict | None:
        fields = {
            "column_id": column_id,
            "column_name": rng.choice(TEXTS),
            "column_usage": usage,
        }
        return rng.maybe(
            {name: rng.maybe(value, 0.03) for name, value in fields.items()}, 0.03
        )

    def generate_index_columns() -> list:
        usages = ["EQUALITY", "INEQUALITY", "equality"]
        keys = [
            generate_column(rng.randint(1, 2), rng.hot(usages))
            for _ in range(rng.hot([1, 0, 2]))
        ]
        num_included = rng.choice([0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 18])
        columns = keys + [
            generate_column(rng.randint(-1, 22), "INCLUDE") for _ in range(num_included)
        ]
        rng.shuffle(columns)
        return columns

    memberships = {
        (rng.randint(1, 20), rng.choice([*handles, 7_777])) for _ in range(350)
    }
    return {
        "index_advice": [
            (
                key,
                rng.hot([1, 2]),
                rng.maybe(rng.hot(TEXTS[2:7])),
                rng.maybe(generate_index_columns()),
            )
            for key in handles
        ],
        "index_groups": [
            (*membership, rng.maybe(rng.choice([0, -3, 1, 5, 5, 2**40])))
            for membership in sorted(memberships)
        ],
    }
