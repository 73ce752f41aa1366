"""Small edge-case input tables with many ties, nulls, duplicates and boundary values.

All names, contact details and malformed payloads are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

TRUCKS = ["t1", "t2", "t3", "t4", "é5"]
CUSTOMERS = [f"c{i:02}" for i in range(60)]
ITEMS = [f"m{i}" for i in range(7)]

_DAYS = [
    "1969-12-31",
    "2025-03-09",
    "2025-03-31",
    "2025-04-01",
    "2025-04-03",
    "2025-04-04",
    "2025-05-30",
    "2025-05-31",
    "2025-06-01",
    "2025-06-22",
    "2025-06-23",
    "2025-06-29",
    "2025-06-30",
    "2025-07-01",
]
# 02:30 on 9 March falls in New York's DST gap; the other times are spaced to hit thresholds.
_TIMES_OF_DAY = [
    "00:00:00",
    "00:30:00",
    "02:00:00",
    "02:30:00",
    "04:30:00.000001",
    "18:00:00",
    "18:00:00.250000",
    "22:00:00",
    "23:15:00",
    "23:59:59.999999",
]
_AMOUNTS = {
    "SPEED_KMH": ["30", "31", "32.01", "33", "255"],
    "IDLE_MIN": ["120", "120", "240", "0.01", "240.01", "-120"],
    "FUEL_GALLONS": ["0", "1.25", "-1.25"],
    "FRIDGE_TEMP_C": ["8", "8", "8.01", "7.99", "16", "26", "-40"],
    "MAINT_COST": ["500", "0.01", "99999999.99"],
    "idle_min": ["300"],
    None: ["1"],
}
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{",
    "[1]",
    "7",
    "null",
    "{}",
    '{"a":1,"a":2}',
    '{"a":1} x',
]


class _RowFactory:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def or_null(self, value):
        return None if self.random.random() < 0.08 else value

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def time(self) -> str | None:
        return self.or_null(f"{self.pick(*_DAYS)}T{self.pick(*_TIMES_OF_DAY)}")

    def truck(self) -> str | None:
        return self.pick(*["t1"] * 6, "t2", "t2", "t3", "é5", "T1", "t1 ", None)

    def customer(self) -> str | None:
        return self.pick(
            "c00", "c00", self.pick(*CUSTOMERS), self.pick("", "nobody", None)
        )

    def flag(self) -> bool | None:
        return self.pick(False, False, False, None, True)

    def transport(self, message_no: int) -> dict:
        since_epoch = datetime.fromisoformat(self.time() or "2025-06-01") - datetime(
            1970, 1, 1
        )
        delay_ms = self.pick(-1, 0, 300_000, 300_001, 3_600_000, 3_600_001)
        return {
            "topic": ("feed", "Feed")[message_no % 2],
            "partition_no": message_no % 3,
            "offset_no": message_no // 6
            + 2**22
            - 60
            + (2**43 if message_no % 97 == 0 else 0),
            "create_time": self.or_null(
                since_epoch // timedelta(milliseconds=1) + delay_ms
            ),
        }

    def event(self) -> dict:
        kind = self.pick(*_AMOUNTS, "FRIDGE_TEMP_C", "FRIDGE_TEMP_C", "IDLE_MIN")
        amount = self.or_null(self.pick(*_AMOUNTS[kind]))
        return dict(
            event_ts=self.time(), truck_id=self.truck(), event_type=kind, amount=amount
        )

    def payload(self) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(*_MALFORMED_PAYLOADS)
        event = self.event()
        amount = event["amount"] and float(event["amount"])
        event["amount"] = self.pick(*[amount] * 8, event["amount"], "n/a", 1e9, [1])
        case_fns = (*[str.upper] * 12, *[str.lower] * 6, str.title)
        return json.dumps(
            {self.pick(*case_fns)(key): value for key, value in event.items()}
        )

    def placement(self, order_no: int) -> dict:
        return {
            "order_id": f"o{order_no:03}",
            "truck_id": self.truck(),
            "customer_id": self.customer(),
            "order_ts": self.time(),
            "order_channel": self.pick("walkup", "delivery", "delivery", "Walkup"),
            "order_status": self.pick("placed", "paid"),
            "payment_method": self.pick("card", "cash", None),
        }

    def order(self, order_no: int) -> dict:
        amounts = self.pick(
            ("10.10", "0.86", "0.51", "11.47"),
            ("10.10", "0.86", "1.01", "11.97"),
            ("-21.00", "-1.79", "-2.10", "-24.89"),
            ("0", "0", "0", "0"),
            ("1", "0.08", "0.1", "99999999.99"),
        )
        return self.placement(order_no) | dict(
            zip(("subtotal", "tax", "tip", "total"), amounts)
        )

    def review(self, review_no: int) -> dict:
        return {
            "review_id": f"r{review_no:03}",
            "truck_id": self.truck(),
            "customer_id": self.customer(),
            "review_ts": self.time(),
            "rating": self.pick(-3, 0, 1, 5, 6, 7, 8, 9, 10, 11, None),
            "review_text": self.pick("Cold fries!", "great\nwrap 🌮", "", " ", None),
            "source": self.pick("app", "App", None),
            "useful_count": self.pick(0, 3, None),
        }

    def line(self) -> dict:
        item = self.pick(*ITEMS, *ITEMS[:4] * 3, "gone", None)
        return {
            "menu_item_id": item,
            "qty": self.pick(*[1, 2] * 6, 0, -1, 2**31 - 1, None),
        }

    def ride(self) -> dict:
        return {
            "prep_time_min": self.or_null(self.pick(0, 5, 9, 2**31 - 1)),
            "delivery_time_min": self.or_null(self.pick(10, 20, 1500)),
            "distance_km": self.or_null(Decimal(self.pick("0", "-1", "2.505", "7"))),
        }

    def request(self, request_id: int) -> dict:
        lines = [self.or_null(self.line()) for _ in range(self.pick(0, 1, 1, 1, 2, 3))]
        request = self.placement(self.random.randrange(240, 300))
        return request | {
            "request_id": request_id,
            "order_channel": self.or_null(request["order_channel"]),
            "order_status": self.or_null(request["order_status"]),
            "order_lines": self.or_null(lines),
            "delivery_info": self.or_null(
                {"delivery_id": self.or_null("new"), **self.ride()}
            ),
        }

    def change(self, seq: int) -> dict:
        changed_at = f"2025-07-02T{self.pick(*_TIMES_OF_DAY)}"
        return dict(
            change_seq=seq * 2**17, op=self.pick(*"IUUDd"), changed_at=changed_at
        )

    def review_change(self, seq: int) -> dict:
        change = self.change(seq)
        review = self.review(self.random.randrange(150, 220))
        return change | (
            {"review_id": review["review_id"]} if change["op"] == "D" else review
        )

    def person(self, customer_id: str) -> dict:
        email = f"p{self.random.randrange(14)}@a.example"
        suffix = self.random.randrange(30)
        return {
            "customer_id": customer_id,
            "full_name": self.or_null("Made Up"),
            "email": self.pick(
                email, f" {email.upper()} ", self.pick("", None), *["-"] * 3
            ),
            "phone": self.pick(
                f"555-01{suffix:02}", f"(555) 01{suffix:02}", "555", None
            ),
            "source_system": self.pick("app", "till", None),
            "created_at": self.time(),
            "is_deleted": self.flag(),
        }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    rng = factory.random
    prices = ["10.10", "4.50", "12.00", "0", "0.01", "60000000", None]
    return {
        "truck": [
            {"truck_id": truck, "truck_name": name}
            for truck, name in zip(TRUCKS, ["Twin", "Twin", None, "Silent", " Café "])
        ],
        "menu_item": [
            {
                "menu_item_id": item,
                "item_name": factory.pick("Wrap", None),
                "base_price": price,
            }
            for item, price in zip(ITEMS, prices)
        ],
        "fleet_customer": [factory.person(customer_id) for customer_id in CUSTOMERS],
        "telemetry_reading": factory.repeated(
            [
                factory.transport(i) | factory.event()
                for i in rng.sample(range(900), 800)
            ]
        ),
        "telemetry_message": factory.repeated(
            [
                factory.transport(i) | {"payload": factory.payload()}
                for i in rng.sample(range(700, 1200), 400)
            ]
        ),
        "order_header": [
            factory.order(i) | {"is_deleted": factory.flag()} for i in range(250)
        ],
        "order_item": [
            {
                "order_item_id": f"l{i:03}",
                "order_id": factory.or_null(
                    f"o{rng.randrange(factory.pick(20, 260)):03}"
                ),
                "unit_price": factory.or_null("10.10"),
                "line_total": factory.pick("10.10", "10.10", "20.20", "-10.10", None),
                **factory.line(),
            }
            for i in range(600)
        ],
        "delivery": [
            {"delivery_id": f"d{i:03}", "order_id": f"o{i:03}", **factory.ride()}
            for i in rng.sample(range(270), 150)
        ],
        "review": [
            factory.review(i) | {"is_deleted": factory.flag()} for i in range(200)
        ],
        "order_request": [factory.request(i) for i in rng.sample(range(200), 150)],
        "order_change": factory.repeated(
            [
                factory.change(seq)
                | factory.order(factory.pick(7, rng.randrange(200, 270)))
                for seq in range(200)
            ]
        ),
        "review_change": factory.repeated(
            [factory.review_change(seq) for seq in range(150)]
        ),
    }
