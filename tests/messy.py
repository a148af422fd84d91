"""Generate small synthetic raw tables with deliberate data quality issues.

Codes have low cardinality, so overlapping versions, duplicate keys and null-to-null comparisons
occur far more often than in real exports.
"""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from routemart.models.visits import WEEKDAY_FLAGS
from routemart.sources import catalog
from tests.support import make_arrow_table, day, write_source

# Fiscal months as (year, month, weeks); the first includes a 53rd week.
MONTHS = [(2020, 12, 6), (2021, 1, 4), (2021, 2, 4), (2021, 3, 5)]
FIRST, LAST_EXPORT = -42, 86

CUSTOMERS = [f"00{number}" for number in range(1, 41)]
# These customers have visit plans only in the last three weeks of exports.
LATE_ARRIVING_CUSTOMERS = CUSTOMERS[-6:]
VENDORS = ["V1", "V2", "V3", "003"]
ROUTES = ["R1", "R2", "R3", "V1"]
PRODUCTS = [f"P{number}" for number in range(1, 7)]
GROUPS = ["G1", "G2", "G3"]
BAD_DATES = [
    None,
    "",
    "31-02-2021",
    "1-1-2021",
    "2021-01-05",
    "05-01-2021\n",
    " 05-01-2021",
]


def make_calendar_rows() -> list[tuple]:
    rows, current_date = [], day(FIRST)
    for year, month, weeks in MONTHS:
        month_end = current_date + timedelta(days=7 * weeks - 1)
        for offset in range(7 * weeks):
            week, weekday = offset // 7 + 1, offset % 7 + 1
            week_end = current_date + timedelta(days=7 - weekday)
            rows.append(
                (
                    current_date,
                    year,
                    month,
                    month_end,
                    week,
                    week_end,
                    weekday,
                    int(week == weeks),
                )
            )
            current_date += timedelta(days=1)
    return rows


class MessyDataGenerator:
    """Generate reproducible dirty source tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        tables = {
            catalog.SALES_DATA: self.sales(),
            catalog.USER_CHANGELOG: self.changelog(),
            catalog.VISIT_PLAN_APPEND: self.plans(),
            catalog.ORG_CHART: self.org_chart(),
            catalog.SKU_MASTER: self.products(),
            catalog.ASSESSMENT_CONDITION_MAPPING: self.rules(),
        } | _LOOKUPS
        for source, rows in tables.items():
            rows = list(rows)
            rows += self.random.choices(rows, k=len(rows) // 15 + 1)
            self.random.shuffle(rows)
            write_source(output_dir, source, rows)
            tables[source] = rows
        write_source(output_dir, catalog.MASTER_EXPORTS, self.master_exports(tables))
        write_source(output_dir, catalog.DIM_DATE, make_calendar_rows())
        return str(output_dir)

    def mostly(self, default, *alternatives, odds: float = 0.08):
        return (
            self.random.choice(alternatives or (None,))
            if self.random.random() < odds
            else default
        )

    def any_of(self, values, *rare_values):
        return self.mostly(self.random.choice(values), None, *rare_values, odds=0.05)

    def text_date(self, day_offset: int) -> str | None:
        return self.mostly(f"{day(day_offset):%d-%m-%Y}", *BAD_DATES, odds=0.04)

    def master_exports(self, tables):
        """Yield repeated exports for sampled keys of each master table, with errors and deletes."""
        corruption_specs = {
            catalog.USER_CHANGELOG: (
                ["userid"],
                {"ranking": "K1", "routeid": ROUTES[0]},
            ),
            catalog.ORG_CHART: (
                ["year", "month", "week", "route_id"],
                {"is_using": "No"},
            ),
            catalog.SKU_MASTER: (["sku_code", "__export_date"], {"sku_group": "G9"}),
            catalog.ASSESSMENT_CONDITION_MAPPING: (
                ["sales_region_code", "channel_code", "ranking_code"],
                {"min_qty_ea_mix": 1},
            ),
            catalog.DIM_QTY_CONDITION: ([], {"qty_condition": 2}),
        }
        for source, (key_columns, bad_values) in corruption_specs.items():
            rows_by_key = defaultdict(list)
            for row in make_arrow_table(source.schema, tables[source]).to_pylist():
                rows_by_key[tuple(row[name] for name in key_columns)].append(row)
            for rows in self.random.sample(
                list(rows_by_key.values()), min(len(rows_by_key) // 2 + 1, 15)
            ):
                for export_day in self.random.sample([10, 40, 70, 83, 84, 86], 3):
                    overrides = self.mostly({}, bad_values, odds=0.4)
                    header = {
                        "export_date": day(export_day),
                        "is_deleted": self.any_of("0001"),
                    }
                    yield from (header | {source.name: row | overrides} for row in rows)
            yield {"export_date": day(0), "is_deleted": "0", source.name: {}}

    def sales(self):
        for i in range(1200):
            order_day = self.random.randint(FIRST - 10, LAST_EXPORT)
            header = {
                "order_code": f"O{i % 1000}",
                "customer_code": self.any_of(
                    CUSTOMERS + ["001"] * 20, "", " 002", "0099"
                ),
                "vendor_code": self.any_of(VENDORS, "V9"),
            }
            items = [
                (self.any_of(PRODUCTS, "P9", ""), self.any_of([1, 6, 6, 12, 24], 0, -6))
                for _ in range(self.random.randint(1, 5))
            ]
            for lag_days in (
                0,
                *self.random.choices(range(45), k=self.random.randint(0, 2)),
            ):
                settlement_date = (
                    self.text_date(order_day + self.random.randint(-2, lag_days))
                    if lag_days
                    else None
                )
                for product, quantity in items:
                    yield header | {
                        "order_date": self.text_date(
                            self.mostly(order_day, order_day - 9)
                        ),
                        "settlement_date": self.mostly(settlement_date),
                        "invoice_code": self.any_of(["I1", "I2"]),
                        "invoice_date": self.text_date(
                            order_day + self.random.randint(0, 2)
                        ),
                        "sku_code": product,
                        "quantity_sold": self.mostly(quantity, 7),
                        "net_revenue": self.any_of(
                            [*map(Decimal, ("1.10", "25", "-3.33"))]
                        ),
                        "isgift": self.mostly("0", "1", None),
                        "__export_date": day(min(order_day + lag_days, LAST_EXPORT)),
                    }

    def changelog(self):
        for i, user_id in enumerate(CUSTOMERS + VENDORS):
            is_customer = i < len(CUSTOMERS)
            starts = [
                FIRST - 30,
                *sorted(self.random.choices(range(FIRST, 90), k=i % 4)),
            ]
            for start, next_start in zip(starts, [*starts[1:], None]):
                end = (
                    None
                    if next_start is None
                    else day(next_start + self.random.randint(-4, 9))
                )
                row = {
                    "userid": user_id,
                    "username": self.any_of(["Café A", " café  a", "Shop"], "", "  "),
                    "country": self.mostly("VN", "vn", odds=0.03),
                    "region": self.any_of(["N", "S"]),
                    "subchannel": self.any_of(["101", "101", "101", "102"], "103"),
                    "ranking": self.any_of(["K1", "K2"], "K9"),
                    "routeid": self.mostly(ROUTES[i % 4], None, *ROUTES, odds=0.2),
                    "vendorid": self.any_of(VENDORS, "V9"),
                    "latitude": self.mostly(
                        10 + self.random.random() / 1500, None, 0.0, 106.0
                    ),
                    "longitude": self.mostly(
                        106 + self.random.random() / 1500, None, -0.0, 0.0
                    ),
                    "isactive": self.mostly("1", "0", None),
                    "createdate": self.mostly(
                        f"{day(9 * i - 50):%Y%m%d}", "00000000", "20210231"
                    ),
                    "__start_date": day(start),
                    "__end_date": self.mostly(
                        end, None, day(start - 3), date(2099, 12, 31)
                    ),
                    "primaryindicator": self.mostly("1", "0", odds=0.03),
                    "is_customer": str(int(is_customer)),
                    "is_vendor": str(int(not is_customer)),
                }
                yield row
                if self.random.random() < 0.2:
                    yield row | self.random.choice(
                        [{"routeid": "R1"}, {"ranking": "K2"}]
                    )

    def plans(self):
        for i, customer in enumerate(CUSTOMERS):
            flags = {name: self.any_of(["0", "0", "1"], "X") for name in WEEKDAY_FLAGS}
            plan = flags | {
                "frequency": self.any_of(["1", "2", "4"], "0"),
                "starting_week_visit": self.any_of(["1", "2", "3", "4"]),
            }
            plan_without_weekday = {
                "customerid": customer[2:],
                "routeid": ROUTES[i % 4],
                "active": "1",
            }
            yield plan_without_weekday | {"visitmonday": "X", "__export_date": day(i)}
            first_export = (
                LAST_EXPORT - 20 if customer in LATE_ARRIVING_CUSTOMERS else FIRST - 2
            )
            for export_day in range(first_export, LAST_EXPORT + 1):
                for _ in range(self.mostly(1, 0, 0, 0, 2, odds=0.3)):
                    yield plan | {
                        "customerid": self.mostly(
                            customer[2:], None, customer, odds=0.02
                        ),
                        "routeid": self.mostly(
                            ROUTES[i % 4], None, "R1", "R1", odds=0.2
                        ),
                        "active": self.mostly("1", "0", None, odds=0.04),
                        "__export_date": day(export_day),
                    }

    def org_chart(self):
        for year, month, _ in MONTHS:
            for week in (1, 2, 3, 4):
                for i, route in enumerate(ROUTES):
                    for _ in range(self.mostly(1, 0, 2, 2, odds=0.15)):
                        yield {
                            "year": year,
                            "month": month,
                            "week": week,
                            "asm_code": self.mostly(f"A{i // 3}"),
                            "asm_name": self.mostly("Ann", "Ana", None),
                            "tsm_code": self.mostly(f"T{i // 2}"),
                            "tsm_name": self.mostly("Tom", "Tim", None),
                            "sales_rep_code": self.mostly(f"S{i}", "S0", None),
                            "sales_rep_name": self.mostly("ab", "a"),
                            "email": self.mostly("c", "bc", None),
                            "route_id": self.mostly(route, odds=0.03),
                            "route_id_pace": self.mostly(route, "R1", None),
                            "is_using": self.mostly("Yes", "No", "yes"),
                            "channel": self.mostly("GT", None, "Blank", odds=0.3),
                            "target_new_customer": self.any_of(
                                ["1", "1", "0"], "n/a", "2\n"
                            ),
                            "region": self.any_of(["n", "n", "s"], "x"),
                        }

    def products(self):
        for product in [*PRODUCTS, None]:
            state = self.product_state()
            for export_day in range(
                FIRST - 3, self.mostly(LAST_EXPORT + 1, 56, 70, odds=0.3)
            ):
                state = self.mostly(state, self.product_state(), odds=0.06)
                conflicting_states = [
                    self.product_state() for _ in range(self.mostly(0, 1, 2, odds=0.04))
                ]
                for exported_state in self.mostly([state, *conflicting_states], []):
                    yield exported_state | {
                        "sku_code": product,
                        "__export_date": day(export_day),
                    }

    def product_state(self) -> dict:
        size, conversion = self.random.choice(
            [("33", "024"), ("330", "24"), ("500", "12")]
        )
        return {
            "sku_description": self.random.choice([None, "Blank"]),
            "sku_group": self.any_of(GROUPS, "Blank"),
            "sku_category": self.mostly("Cola", "Tea", None),
            "pack_size": size,
            "conversion": conversion,
        }

    def rules(self):
        requirements = [
            ("COR", "A"),
            ("COR", "A"),
            ("REG", "B"),
            ("STR", "A"),
            ("EDR", "C"),
            ("COR", "D"),
        ]
        profiles = [(r, c, k) for r in "NS" for c in ("C1", "C2") for k in ("K1", "K2")]
        for profile in profiles:
            for segment, group in self.random.sample(
                requirements, self.random.randint(1, 4)
            ):
                codes = self.any_of(GROUPS), self.mostly(segment), self.mostly(group)
                change_day = self.random.randint(FIRST, LAST_EXPORT)
                for start, end in (
                    (-400, change_day),
                    (change_day + self.random.randint(-5, 5), 400),
                ):
                    minimums = self.any_of([0, 1, 6, 12]), self.any_of([0, 6, 24, 48])
                    yield (
                        *profile,
                        *codes,
                        *minimums,
                        day(start),
                        self.mostly(day(end)),
                    )


_LOOKUPS = {
    catalog.DIM_QTY_CONDITION: [
        (day(-400), day(3), 30),
        (day(-2), day(40), 48),
        (day(45), day(400), 24),
        (day(60), day(70), None),
        (day(50), None, 1),
        (day(44), day(41), 1),
    ],
    catalog.MAPPING_AREA_REGION: [
        ("A1", "Up", "N", "n", "North"),
        ("A1", "up", "S", "s", "South"),
        (None, None, "S2", "s", None),
        (None, None, None, None, None),
    ],
    catalog.CHANNEL_CODE_MAPPING: [
        ("101", "Kiosk", "Retail", "C1"),
        ("102", "Cafe", "Drinking", "C1"),
        ("102", "Cafe", "Drinking", "C2"),
        ("103", None, None, "C9"),
        (None, "None", None, "C1"),
    ],
    catalog.SKU_GROUP: [
        ("G1", "One", None, "b", "c"),
        ("G2", "Two", "f", "b", "c"),
        (None,) * 5,
    ],
    catalog.CODE_LISTS: [
        ("channel", "C1", "Retail", "CG", "General"),
        ("channel", "C1", "retail", "CG", "General"),
        ("channel", "C2", "Bars", None, None),
        ("customer_ranking", "K1", "Gold", None, None),
        ("customer_ranking", "K2", None, None, None),
        ("customer_ranking", None, "Unranked", None, None),
        ("location_hierarchy", "N", "North", None, None),
        ("location_hierarchy", "N", "Northern", None, None),
        ("sku_category_group", "Cola", "Sparkling", None, None),
        ("sku_category_group", "Tea", "Still", None, None),
        ("sku_category_group", "Tea", "Hot", None, None),
    ],
}
