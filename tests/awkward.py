"""A small synthetic marketplace dataset with many nulls, duplicates, ties and malformed values.

Keys are unique and non-null only where the real tables guarantee it.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from ordertrail.schemas import SOURCE_TABLES
from tests.support import item, order, review, update

NAN = float("nan")
STATES = [
    *(f"X{letter}" for letter in "AAAABCDEFGHIJ"),
    "xa",
    "XA ",
    "",
    "Ｘ",
    "\U0001d54f",
]
STATUSES = ["delivered"] * 5 + [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "created ",
    "",
]
ZIP_PREFIXES = ["01037", "1037", "20000", "30000", "40000", "50000", ""]
PRICES = ["0", "0.05", "10", "10", "10", "19.99", "250.50", "-3.10", "99999.99"]
COMMENTS = [
    "",
    " ",
    "late, again",
    'said "no"',
    "two\nlines",
    "back\\slash\\",
    "NA",
    "caixa 📦",
]
NULL_MARKERS = ["", "NA", "NaN", "NULL"]
SIZES = [0.0, 5.0, 10.0, 25.0, 50.0, NAN, float("inf"), -1.0]
WEIGHTS = [0.0, 250.0, 251.0, 1000.0, 5000.0, 15000.0, 15000.5, NAN]

# Dates near the date dimension's bounds, model cutoffs and DST changes in the session time zone.
DAYS = [
    *(
        "2015-12-30",
        "2016-01-01",
        "2016-02-29",
        "2016-08-14",
        "2017-05-13",
        "2017-08-13",
    ),
    *(
        "2018-02-09",
        "2018-03-31",
        "2018-04-02",
        "2018-05-20",
        "2018-06-01",
        "2018-08-12",
    ),
    *("2018-09-30", "2018-10-01", "2018-11-20", "2018-12-31", "2019-02-08"),
]
FEED_DAYS = [
    "2018-11-01",
    "2018-11-14",
    "2018-11-15",
    "2018-12-01",
    "2018-12-14",
    "2018-12-15",
]
EXPORT_DAYS = ["2019-01-15 23:59:59.999999", "2019-01-16", "2019-02-01"]
BEFORE_EPOCH = datetime(1969, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


class _MarketplaceGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.08):
        return None if self.random() < null_rate else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, prefix: str, count: int) -> str:
        """Sample from `count` valid keys and a few orphan keys, skewing 20% of draws to the first."""
        return (
            f"{prefix}{0 if self.random() < 0.2 else self.randrange(count * 11 // 10)}"
        )

    def near(self, time: datetime, *hours: int) -> datetime:
        return (
            time
            + timedelta(hours=self.choice(hours))
            + self.choice([0, 0, 1, -1]) * ONE_MICROSECOND
        )

    def repeated(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)

    def order(self, order_id: str) -> dict:
        order_date = datetime.fromisoformat(self.choice(DAYS))
        due_date = order_date + timedelta(days=self.choice([-1, 3, 10]))
        timestamps = {
            "bought": self.near(order_date, 0, 0, 13),
            "approved": self.near(order_date, -1, 13, 14),
            "handed": self.near(order_date, 14, 48, 72),
            "arrived": self.near(due_date, -100, -48, -24, 0, 5, 96, 192, 800),
            "due": due_date,
        }
        nullable_times = {
            event: self.maybe(timestamp) for event, timestamp in timestamps.items()
        }
        return order(
            order_id,
            self.maybe(self.key("c", 250)),
            self.pick(STATUSES),
            **nullable_times,
        )

    def item(self, item_id: int, orders: dict) -> dict:
        order_id = self.key("o", 300)
        handoff_at = (
            orders.get(order_id, {}).get("order_delivered_carrier_date") or BEFORE_EPOCH
        )
        return item(
            order_id,
            item_id,
            self.maybe(self.key("s", 20)),
            self.pick(PRICES),
            product_id=self.maybe(self.key("p", 40)),
            shipping_limit_date=self.maybe(self.near(handoff_at, -96, -5, 0, 24)),
            freight_value=self.pick(PRICES),
        )

    def review(self, orders: dict) -> dict:
        order_id = self.key("o", 300)
        delivered_at = (
            orders.get(order_id, {}).get("order_delivered_customer_date")
            or BEFORE_EPOCH
        )
        return review(
            f"r{self.randrange(900)}",
            order_id,
            self.pick([1, 1, 2, 3, 4, 5, 5, 0, 11]),
            self.maybe(self.near(delivered_at, -720, 0, 24, 720)),
            review_comment_title=self.pick(COMMENTS),
            review_comment_message=self.pick(COMMENTS),
        )

    def party(self, role: str, key: str) -> dict:
        return {
            f"{role}_id": key,
            f"{role}_zip_code_prefix": self.pick(ZIP_PREFIXES),
            f"{role}_city": self.pick(["são", "são", "sao"]),
            f"{role}_state": self.pick(STATES),
        }

    def product(self, index: int) -> dict:
        sizes = {
            f"product_{dim}_cm": self.pick(SIZES)
            for dim in ("length", "height", "width")
        }
        category = self.pick(["casa", "Casa", "jogos", "livros", "novo"])
        base_fields = {"product_id": f"p{index}", "product_category_name": category}
        return {**base_fields, "product_weight_g": self.pick(WEIGHTS), **sizes}

    def point(self) -> dict:
        values = {
            "zip_code_prefix": self.choice(
                [*ZIP_PREFIXES[:5], f"9{self.randrange(20)}"]
            ),
            "lat": self.pick(
                [0.0, 90.0, 90.5, NAN, *(self.uniform(-30, 5) for _ in "abc")]
            ),
            "lng": self.pick(
                [0.0, -180.0, -181.0, *(self.uniform(-60, -40) for _ in "abc")]
            ),
            "city": self.pick(["são", "sao", "São"]),
            "state": self.pick(STATES[-5:]),
        }
        return {f"geolocation_{name}": value for name, value in values.items()}

    def payment(self, sequence_number: int) -> dict:
        return {
            "order_id": self.key("o", 330),
            "payment_sequential": sequence_number,
            "payment_type": self.pick(["card", "wallet", "CARD", ""]),
            "payment_value": self.pick(PRICES),
        }

    def update(self, update_id: int) -> dict:
        ts = self.near(datetime.fromisoformat(self.choice(FEED_DAYS)), 0, 0, 1, 23)
        return update(
            update_id, ts, self.order(self.key("o", 300)), self.near(ts, 0, 1, 24, 400)
        )

    def csv_record(self, table_name: str, row: dict) -> dict:
        header = SOURCE_TABLES[table_name].names
        if self.random() < 0.3:
            header = ["extra", *reversed(header)]
        fields = [
            _to_text(row.get(column), self.choice(NULL_MARKERS)) for column in header
        ]
        fields[self.randrange(len(fields))] += self.choice(
            [""] * 30 + [".0", " ", ",5", "\r\n"]
        )
        fields = self.choice([fields] * 20 + [fields[:1], fields[:-1], [*fields, ""]])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        text = self.choice([buffer.getvalue().removesuffix("\r\n")] * 30 + ["", None])
        return {
            "dataset_name": table_name,
            "header_line": ",".join(header),
            "record_text": text,
        }

    def document(self, name: str, row: dict, ids: int = 50) -> dict:
        ts = self.near(datetime.fromisoformat(self.choice(FEED_DAYS)), 0, 3).isoformat()
        fields = {
            "_id": self.choice(
                [{"$oid": f"{self.randrange(ids):024x}"}] * 20 + [{"$oid": 7}, "x"]
            ),
            "updated_at": self.pick(
                [{"$date": text} for text in (f"{ts}Z", f"{ts}+03:00", "?")]
            ),
            "audit": {"tries": [1]},
            **{column: self.wrapped(value) for column, value in row.items()},
        }
        line = json.dumps(
            {key: value for key, value in fields.items() if self.random() > 0.03}
        )
        return {
            "collection_name": name,
            "doc_json": self.choice([line] * 30 + [line[:-9], "[1]"]),
        }

    def wrapped(self, value):
        if value is None:
            return self.choice([None, {"$numberDouble": "NaN"}])
        if isinstance(value, datetime):
            return self.choice(
                [_to_text(value, ""), {"$date": f"{value.isoformat()}Z"}, "soon"]
            )
        if isinstance(value, int):
            extended_json = {"$numberLong": str(value)}
            return self.choice([value, float(value), value + 0.5, extended_json, True])
        return self.choice([str(value)] * 8 + [{"$numberDecimal": "1.005"}, 1037, [1]])


def _to_text(value, null_marker: str) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return null_marker if value is None else str(value)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    gen = _MarketplaceGenerator(seed)
    orders = {f"o{i}": gen.order(f"o{i}") for i in range(300)}
    reviews = [gen.review(orders) for _ in range(350)]
    edited_reviews = [
        {**row, "review_score": gen.pick([1, 2, 5])} for row in gen.sample(reviews, 40)
    ]
    account_ids = [
        gen.maybe(gen.choice([gen.key("a", 150)] * 30 + [""]), 0.15) for _ in range(250)
    ]
    translations = {
        "casa": "home",
        "jogos": "games",
        "livros": None,
        "unused": "unused",
    }
    sources = {
        "shop_orders": list(orders.values()),
        "order_items": gen.repeated([gen.item(i, orders) for i in range(900)]),
        "order_reviews": gen.repeated(reviews + edited_reviews),
        "order_payments": gen.repeated([gen.payment(i) for i in range(400)]),
        "customers": [
            {**gen.party("customer", f"c{i}"), "customer_unique_id": account_id}
            for i, account_id in enumerate(account_ids)
        ],
        "sellers": [gen.party("seller", f"s{i}") for i in range(20)],
        "products": [gen.product(i) for i in range(40)],
        "geolocation": gen.repeated([gen.point() for _ in range(200)]),
        "product_category_name_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in translations.items()
        ],
    }
    exported_rows = gen.repeated(
        [(name, row) for name, rows in sources.items() for row in rows]
    )
    csv_records = [gen.csv_record(name, row) for name, row in exported_rows]
    documents = [gen.document(name, row) for name, row in exported_rows]
    updates = gen.repeated([gen.update(i) for i in range(600)])
    changes = [
        {**gen.document(name, row, ids=70), "exported_at": gen.choice(EXPORT_DAYS)}
        for name, row in gen.sample(exported_rows, 1200)
    ]
    return {
        **sources,
        "order_updates": updates,
        "document_changes": [
            {"line_id": i, **row} for i, row in enumerate(changes, len(documents))
        ],
        "csv_records": [{"record_id": i, **row} for i, row in enumerate(csv_records)],
        "landing_documents": [{"line_id": i, **row} for i, row in enumerate(documents)],
    }
