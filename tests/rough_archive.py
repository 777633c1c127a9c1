"""A small archive, made up for the tests, that is dense in ties, bounds and damaged rows.

Values come from short lists, so that keys collide and times fall on and just beside the limits
that the jobs care about. A third of the rows belong to one device, product or transaction.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.support import START, START_MS, START_S, write_archive
from tidehouse.sources.archive import RULE_FIELDS

MISSING = object()

DEVICES = ["hot"] * 12 + [
    "",
    "HOT",
    "hot ",
    7,
    "7",
    "设备",
    *(f"d{n}" for n in range(18)),
]
USERS = [1, "1", 2, 3, 4, 5, 7, 10, "01", ""]
PRODUCTS = [1, 1, "1", "1", 2, 3, 4, 5, 10, "02", "", "é"]
PAGES = ["detail"] * 4 + [
    "home",
    "search",
    "cart",
    "cart",
    "checkout",
    "confirm",
    "",
    5,
]
OFFSETS_MS = [
    0,
    0,
    -1,
    1,
    10_000,
    10_001,
    300_000,
    300_001,
    599_999,
    1_800_000,
    1_800_001,
]
KEYWORDS = [
    "Red  shoe",
    "shoe\tSHOE\n",
    "ΟΔΟΣ İz",
    "红\N{IDEOGRAPHIC SPACE}鞋",
    "no\N{NO-BREAK SPACE}break",
    " ",
    42,
]
BLANK_NAMES = ["", " \t\N{EM SPACE}", "\N{NO-BREAK SPACE}"]
AMOUNTS = [5, 5.0, "5.00", 19.99, -3.5, "07.1", 999_999_999.99, "1.234", " 5", 1e3]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    '"text"',
    '{"common":',
    "{'a':1}",
    '{"a":1} x',
]
ACCOUNT_DELETE_EVENT = {
    "table": "user_info",
    "type": "delete",
    "ts": 2 * START_S,
    "data": {"id": 2},
}
SOURCE_FIELDS = {
    "order_info": ["user_id", "area_id", "status", "total", "coupon_code", "delivery"],
    "order_detail": ["order_id", "sku_id", "quantity", "unit_price"],
    "payment_info": ["tx_id", "channel", "amount"],
    "refund_info": ["order_id", "sku_id", "amount"],
    "cart_info": ["user_id", "sku_id", "quantity"],
    "wish_info": ["brand", "model"],
    "user_info": ["nick", "email", "tier", "area_id", "Tier", "a.b`c"],
    "sku_info": ["title", "brand", "category_id", "price", "on_sale"],
    "coupon_info": ["code", "title"],
}
WORDS = ["a", "b", "A", "", "O'Neil", 'say "hi" 😀']
IDS = [*range(1, 30), "1", "01", ""]
TRANSACTIONS = ["hot"] * 20 + ["", "HOT", '"hot"', *(f"t{n}" for n in range(40))]
CHANNELS = ["card", "card", "wallet", "CARD", ""]
FIELD_VALUES = {
    "user_id": USERS,
    "sku_id": PRODUCTS,
    "order_id": IDS,
    "area_id": [1, 2, 3, 4, 99],
    "category_id": [1, 2, 3],
    "status": [
        "created",
        "paid",
        "shipped",
        "done",
        "cancelled",
        "refunded",
        "PAID",
        "",
    ],
    "quantity": [1, 2, "3", 0, -1, 1.5, 999_999_999],
    "tx_id": TRANSACTIONS,
    "channel": CHANNELS,
    "on_sale": [True, False],
    "delivery": [{"slot": None, "floor": 2}, {}, [1, None]],
    **dict.fromkeys(["total", "unit_price", "amount", "price"], AMOUNTS),
}


class _RecordGenerator(Random):
    def mostly(self, typical_values: list, *edge_cases: object) -> object:
        return self.choice(
            [MISSING, None, *edge_cases] if self.random() < 0.12 else typical_values
        )

    def record(self, **fields: object) -> dict:
        present = [item for item in fields.items() if item[1] is not MISSING]
        return dict(self.sample(present, len(present)))

    def moment_ms(self) -> int:
        return (
            START_MS
            + self.choice([0, 1, 24, 47, 48, 49]) * 3_600_000
            + self.choice(OFFSETS_MS)
        )

    def log(self) -> dict:
        ts = self.moment_ms()
        common = self.record(
            mid=self.mostly(DEVICES),
            is_new=self.mostly(["1", 1, "0", "0"], "yes", True, 1.0),
            uid=self.choice([MISSING, self.mostly(USERS)]),
            channel=self.mostly(["store", "web"]),
            version=self.mostly(["1.0", "1.1"]),
        )
        page = self.record(
            page_id=self.mostly(PAGES),
            last_page_id=self.choice([MISSING, None, "home", ""]),
            item=self.mostly(PRODUCTS),
            keyword=self.choice([MISSING, *KEYWORDS]),
            stay_ms=self.mostly([0, 900, "1200", 70_000], -1, "n/a", 10**9),
        )
        displays = [
            (
                self.record(
                    item=self.mostly(PRODUCTS),
                    kind=self.mostly(["ad", "promo"]),
                    page_id=self.choice([MISSING, MISSING, "own"]),
                )
                if self.random() < 0.85
                else self.choice([None, 3, "{}", [], {}])
            )
            for _ in range(self.randrange(4))
        ]
        start = self.record(load_ms=self.mostly([100, 100, 250, "300", 4000], "slow"))
        return self.record(
            common=self.mostly([common] * 2, common, common, "text"),
            ts=self.mostly([ts, str(ts)], 0, -5, f"{ts}\n", ts * 10),
            start=self.choice([MISSING] * 12 + [start, start, start, None, "{}", []]),
            page=self.mostly([page], {}, [page]),
            displays=self.mostly([displays], {"item": 1}),
            err=self.choice([MISSING, MISSING, {}, {"code": 1}, "text"]),
            Ts=self.choice(
                [MISSING] * 6 + [None, 2**60, {"deep": {"er": [None, 0.25]}}]
            ),
        )

    def change(self) -> dict:
        source = self.choice(
            [*SOURCE_FIELDS, "order_detail", "order_detail", "order_info"]
        )

        def make_row_image() -> dict:
            names = SOURCE_FIELDS[source]
            return {name: self.mostly(FIELD_VALUES.get(name, WORDS)) for name in names}

        ids_by_source = {
            "sku_info": PRODUCTS,
            "user_info": USERS,
            "order_detail": list(range(150)),
        }
        row = self.record(
            id=self.mostly(ids_by_source.get(source, IDS)), **make_row_image()
        )
        operations = [
            "insert",
            "insert",
            "bootstrap-insert",
            "update",
            "update",
            "delete",
        ]
        return self.record(
            database="shop",
            table=self.mostly([source], *BLANK_NAMES, source.upper(), "../表"),
            type=self.mostly(operations, "INSERT", "bootstrap-start"),
            ts=self.mostly([self.moment_ms() // 1000], START_MS),
            data=self.mostly([row], {}, []),
            old=self.mostly(
                [self.record(**make_row_image() | {"delivery": MISSING})], []
            ),
        )

    def arrivals(self, items: list) -> list[tuple[int, object]]:
        """Add duplicates, assign sequence numbers with gaps, and return the items out of order."""
        items = items + self.choices(items, k=len(items) // 8)
        self.shuffle(items)
        return self.sample(
            [(3 * n + 10**12, item) for n, item in enumerate(items)], len(items)
        )

    def topic(self, documents: list[dict]) -> list[dict]:
        def serialize(document: dict) -> str:
            text = json.dumps(
                document,
                indent=self.choice([None, 1]),
                ensure_ascii=self.random() < 0.5,
            )
            return (
                text.replace("detail", "d\\u0065tail") if self.random() < 0.1 else text
            )

        return [
            {"seq": seq, "arrived_at": self.broker_time(), "payload": payload}
            for seq, payload in self.arrivals(
                [*map(serialize, documents), *MALFORMED_PAYLOADS]
            )
        ]

    def broker_time(self):
        hours = 12 * self.randrange(-6, 6)
        return START + timedelta(hours=hours, microseconds=self.choice([0, -1]))

    def csv_lines(self, make_fields, count: int) -> list[dict]:
        """Generate CSV lines whose event time advances past midnight, with some very late events."""
        lines, now = [], START_S - 200
        for _ in range(count):
            now += self.choice([0, 0, 0, 1, 1, 2, 4])
            now += 3_300 if len(lines) == count * 3 // 4 else 0
            ts = now - self.choice([0] * 14 + [1, 1, 2, 6, 900, 3_600, 86_400])
            rare_tx_id = f"r{(ts - START_S) // 8}"
            fields = make_fields(
                self.choice([self.choice(TRANSACTIONS)] * 2 + [rare_tx_id]), str(ts)
            )
            malformed = [fields[:-1], [*fields, "more"], [*fields[:-1], f" {ts}"], [""]]
            lines.append(
                ",".join(self.choice(malformed) if self.random() < 0.08 else fields)
            )
            lines += lines[-1:] * self.choice([0] * 20 + [1, 3])
        rows = [{"seq": 2 * i, "line": line} for i, line in enumerate(lines)]
        return self.sample(rows, len(rows))

    def order_fields(self, tx_id: str, ts: str) -> list[str]:
        user = self.choice(
            ["1", "1", "2", "-3", "01", "guest", "", str(self.randrange(60))]
        )
        return [
            user,
            self.choice(["pay"] * 5 + ["create", "create", "PAY", ""]),
            tx_id,
            ts,
        ]

    def receipt_fields(self, tx_id: str, ts: str) -> list[str]:
        return [tx_id, self.choice(CHANNELS), ts]

    def rule(self, source: str, operation: str | None, corruption_rate: float) -> dict:
        def maybe_corrupt(value: str | None, *edge_cases: str | None) -> str | None:
            return self.choice(edge_cases) if self.random() < corruption_rate else value

        is_dimension = source in ("user_info", "sku_info", "coupon_info")
        name = source.removesuffix("_info")
        fields = SOURCE_FIELDS[source]
        sink_columns = ",".join(
            ["id", *(field for field in fields if self.random() > corruption_rate)]
        )
        values = (
            source,
            operation,
            maybe_corrupt("hbase" if is_dimension else "kafka", "KAFKA", "other", None),
            maybe_corrupt(
                f"dim_{name}" if is_dimension else f"dwd_{name}",
                "007",
                "a b",
                "x\n",
                None,
            ),
            maybe_corrupt(
                sink_columns,
                None,
                "",
                f"{sink_columns},id,",
                sink_columns.replace(",", ", "),
                fields[0],
            ),
            maybe_corrupt(
                "code" if source == "coupon_info" else None, "id", fields[0], ""
            ),
            None,
        )
        return dict(zip(RULE_FIELDS, values))

    def rule_change(self, seq: int) -> dict:
        source = self.choice(list(SOURCE_FIELDS))

        def make_rule_image() -> dict | None:
            operation = self.choice(
                ["insert", "insert", "update", "update", "delete", None]
            )
            return self.rule(source, operation, 0.15) if self.random() < 0.9 else None

        return {
            "seq": seq,
            "committed_at": START + timedelta(hours=12 * self.randrange(-2, 6)),
            "op": self.choice("ccruuudUm"),
            "origin": self.choice([None, {"db": "config", "tbl": "rules"}]),
            "before_rule": make_rule_image(),
            "after_rule": make_rule_image(),
        }

    def dimension(self, ids: list[str], **columns: list) -> list[dict]:
        return [
            {
                "id": key,
                **{
                    name: self.choice([None, *values])
                    for name, values in columns.items()
                },
            }
            for key in ids
        ]


def write_fuzzed_archive(folder: Path, seed: int = 1) -> str:
    generator = _RecordGenerator(seed)
    snapshot = [
        generator.rule(source, operation, corruption_rate)
        for corruption_rate in (0.3, 0.0)
        for source in SOURCE_FIELDS
        for operation in ("insert", "update", "delete")
        if generator.random() < 0.85
    ]
    rule_changes = [generator.rule_change(seq) for seq in range(60)]
    parent_ids = [None, "1", "2", "3", "6", "5", "5", "99", "9", None]
    return write_archive(
        folder,
        app_logs=generator.topic([generator.log() for _ in range(900)]),
        db_changes=generator.topic(
            [*(generator.change() for _ in range(1500)), ACCOUNT_DELETE_EVENT]
        ),
        order_log=generator.csv_lines(generator.order_fields, 400),
        receipt_log=generator.csv_lines(generator.receipt_fields, 400),
        route_rules=[{"seq": seq, **rule} for seq, rule in enumerate(snapshot)],
        rule_changes=rule_changes + generator.choices(rule_changes, k=6),
        dim_user=generator.dimension(
            ["1", "2", "3", "77", ""], nick=WORDS, tier=WORDS, area_id=["1"]
        ),
        dim_sku=generator.dimension(
            ["1", "2", "3", "10", "", *map(str, range(20, 40))],
            title=WORDS,
            brand=WORDS,
            model=WORDS[:2],
            category_id=["1", "3", "4", "5", "7", "8", "42"],
            price=["5", "100", "99.99", "250.5", "1e3", " 100", "100.001", ""],
        ),
        dim_category=[
            {
                "id": str(key),
                "title": generator.choice([None, *WORDS]),
                "parent_id": parent_id,
            }
            for key, parent_id in enumerate(parent_ids, start=1)
        ],
        dim_area=generator.dimension(
            ["1", "2", "3", "4"], province=["north"], city=["port"]
        ),
    )
