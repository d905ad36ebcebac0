"""A small e-commerce dataset of edge cases: nulls, duplicates, ties, boundary values and hot keys.

All rows, including the malformed JSON, are synthetic test data.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal

from tests.support import (
    SECONDS_PER_DAY,
    change,
    clock,
    messages,
    millis,
    add_sequence_numbers,
    rule,
    write_input_tables,
)

SECONDS_TO_MIDNIGHT = 14 * 3600
PAGES = [
    "home",
    "item",
    "item",
    "item",
    "cart",
    "checkout",
    "pay",
    "search",
    "",
    "?",
    "a>b",
    None,
]
ITEMS = ["1", "2", "3", "4", "5", "07", "", " Red\tSHOE red\n", "straße ÉTÉ", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-01-20",
    "2024/01/20 10:00:00",
    "2024-02-30 10:00:00",
    "2024-01-20 10:00:00\n",
]
INVALID_TIMESTAMPS += [
    "2024-01-20T10:00:00",
    " 2024-01-20 10:00:00",
    "2024-1-20 10:00:00",
    "2024-01-20 10:00:60",
]

MALFORMED_LOG_LINES = [
    None,
    "",
    "null",
    "42",
    "[]",
    '[{"common":{"mid":"a"},"ts":1}]',
    '{"common":{"mid":"a"},"ts":17',
    '{"common":{"mid":"a"},"ts":1} and more',
    '{"common":{"mid":"a"},"ts":1},{"common":{"mid":"b"},"ts":2}',
    "{'common':{'mid':'a'},'ts':1}",
    '{"common":5,"ts":1}',
    '{"common":{"mid":null},"ts":1}',
    '{"Common":{"mid":"a"},"ts":1}',
    '{"common":{"mid":"a"},"ts":1.5}',
    '{"common":{"mid":"a"},"ts":" 1"}',
    '{"common":{"mid":"a"},"ts":99999999999999999999}',
]
EDGE_CASE_LOG_LINES = [
    '{"common":{"mid":""},"ts":"-5","page":7,"start":[1],"displays":{"item":"1"}}',
    '{ "ts" : 1705716000000 ,\n "common" : {"mid":7,"is_new":1,"vc":true}, "page":{}, "start":{"entry":null} }',
    '{"common":{"mid":"\\u00e9\\"x"},"ts":1705716000000,"page":{"during_time":"soon"},"displays":[1,null,{"pos":"2"}]}',
    '{"common":{"mid":"a"},"ts":1705716000000,"start":{},"displays":[{"item":9,"page_id":"own","pos":1.5}]}',
    '{"common":{"mid":"a"},"ts":1705716000001,"start":{"other":1,"loading_time":"12"},"displays":[{"item":"1"}]}',
]
MALFORMED_CDC_EVENTS = [
    None,
    "heartbeat",
    '{"table":"user_info","type":"insert","data":{"id":1',
    '{"type":"insert","data":{"id":1}}',
    '{"table":"user_info","type":"insert","data":null}',
    '{"table":"user_info","type":"insert","data":[]}',
    '{"table":"user_info","data":{"id":1}}',
    '{"table":"USER_INFO","type":"insert","data":{"id":1}}',
    '{"table":"user_info","type":"bootstrap-start","data":{}}',
    '{"table":"cart_info","type":"insert","data":{}}',
    '{"table":"order_info","type":"update","data":{"id":3,"total_amount":"1,5","user_id":"x"}}',
    '{"table":"order_info","type":"update","data":{"id":4,"total_amount":123456789.01}}',
]

ROUTING_RULES = [
    rule("order_info", "insert", "kafka", "dwd_order_info"),
    rule(
        "order_info",
        "update",
        "kafka",
        "dwd_order_status",
        "id,order_status, operate_time,never,",
    ),
    rule(
        "order_detail",
        "insert",
        "kafka",
        "dwd_order_detail",
        "id,order_id,sku_id,sku_name,create_time",
    ),
    rule("payment_info", "insert", "kafka", "dwd_payment_info", ""),
    rule("cart_info", "insert", "kafka", None),
    rule("order_detail", "update", "clickhouse", "somewhere"),
    rule("order_info", "delete", None, None),
    rule("user_info", "insert", "hbase", "DIM_USER_INFO", "id,birthday,gender,level"),
    rule("user_info", "update", "hbase", "dim_user_info", "id,gender"),
    rule("user_info", "delete", "hbase", "dim_user_info"),
    rule("sku_info", "insert", "hbase", "dim_sku_info"),
    rule("sku_info", "update", "hbase", "dim_sku_info", ""),
    rule(
        "code_list",
        "insert",
        "hbase",
        "dim_code_list",
        "code,label, odd.name",
        "code",
        "buckets=2",
    ),
    rule("code_list", "update", "hbase", "dim_never_created", "code,label", "code"),
]


def write(output_dir):
    generator = _ShopDataGenerator(random.Random(7))
    orders = [generator.order(order_id) for order_id in range(1, 61)]
    order_lines = [generator.line(line_id, orders) for line_id in range(1, 301)]
    payments = [generator.payment(payment_id, orders) for payment_id in range(1, 91)]
    return write_input_tables(
        output_dir,
        dwd_page_log=add_sequence_numbers(generator.page_rows(900)),
        ods_base_log=generator.over_three_days(
            [
                *map(generator.log_line, generator.page_rows(300)),
                *MALFORMED_LOG_LINES,
                *EDGE_CASE_LOG_LINES,
            ]
        ),
        ods_base_db_m=generator.over_three_days(
            generator.changes() + MALFORMED_CDC_EVENTS
        ),
        table_process=ROUTING_RULES,
        dwd_order_info=generator.with_copies(orders),
        dwd_order_detail=generator.with_copies(order_lines),
        dwd_payment_info=generator.with_copies(payments),
        dim_user_info=[generator.user(str(user_id)) for user_id in range(1, 9)],
        dim_sku_info=[
            generator.sku(sku_id)
            for sku_id in ("1", "2", "3", "4", "07", "9", "10", "")
        ],
        dim_base_province=[{"id": "1", "name": "North", "iso_code": "N"}, {"id": "2"}],
        dim_base_category3=[{"id": "1", "name": "same"}, {"id": "2", "name": "same"}],
        dim_base_trademark=[{"id": "1", "tm_name": "商标"}, {"id": "2"}],
    )


class _ShopDataGenerator:
    def __init__(self, rng):
        self.chance = rng

    def pick(self, *values):
        return self.chance.choice(values)

    def money(self):
        return self.pick(
            None,
            Decimal("0.00"),
            Decimal("-3.33"),
            Decimal("0.01"),
            Decimal("10.00"),
            Decimal("99.99"),
        )

    def with_copies(self, rows):
        rows = rows + self.chance.choices(rows, k=len(rows) // 10)
        return self.chance.sample(rows, len(rows))

    def over_three_days(self, payloads):
        payloads = self.with_copies(payloads)
        size = len(payloads) // 3 + 1
        daily_batches = (
            messages(
                payloads[n * size : (n + 1) * size], n * size, (n + 9) * SECONDS_PER_DAY
            )
            for n in range(3)
        )
        return [message for batch in daily_batches for message in batch]

    def page_rows(self, count):
        crawler_rows = [
            self.page_row("crawler", millis(1790 + i * 0.5)) for i in range(count // 12)
        ]
        pre_epoch_rows = [
            self.page_row("old", ts) for ts in (-86_400_001, -10_001, -1, 0)
        ]
        rows = [
            self.page_row(
                self.pick("hot", "hot", "hot", "a", "A", "", None, f"d{n % 30}")
            )
            for n in range(count)
        ]
        return self.with_copies(
            rows + crawler_rows + pre_epoch_rows + [{"ts": millis(0)}]
        )

    def page_row(self, mid, ts=None):
        seconds = self.pick(0, 0, 1, 2, 7, 8) * SECONDS_PER_DAY + self.pick(
            0, 1800, 3600, SECONDS_TO_MIDNIGHT
        )
        seconds += self.pick(-10, -5, -0.001, 0, 0, 0.001, 4, 9.999, 10, 20, 31)
        common = {
            "mid": mid,
            "vc": self.pick("v1", "v1", None),
            "ch": self.pick("web", "web", "web", "Web", "", None),
            "ar": self.pick("1", "2", None),
            "is_new": self.pick("0", "0", "1", None),
            "uid": self.pick(
                None, None, "", "1", str(self.chance.randrange(2, 200)), "01"
            ),
        }
        page = {
            "page_id": self.pick(*PAGES),
            "last_page_id": self.pick(
                None, "", " ", *["home"] * (30 if mid == "hot" else 4)
            ),
            "during_time": self.pick(None, -1, 0, 1500, 10**10),
            "item": self.pick(*ITEMS),
        }
        displays = [
            {"item": self.pick(*ITEMS), "pos": self.pick(1, 2, None)}
            for _ in range(self.pick(0, 1, 3))
        ]
        return {
            "common": common,
            "page": self.pick(*[page] * 30, None),
            "displays": self.pick(None, displays, [*displays, None]),
            "ts": self.pick(*[millis(seconds)] * 30, None) if ts is None else ts,
        }

    def log_line(self, row):
        start = self.pick(
            None,
            None,
            None,
            None,
            {},
            {"entry": "icon", "loading_time": 900},
            {"loading_time": 5},
        )
        return json.dumps(
            row
            | {"start": start, "ts": self.pick(row["ts"], row["ts"], str(row["ts"]))}
        )

    def time(self, seconds):
        return (
            clock(seconds)
            if self.chance.random() < 0.9
            else self.pick(*INVALID_TIMESTAMPS)
        )

    def order(self, order_id):
        # Includes the last seconds of a day, a pre-epoch timestamp, and a time in New York's daylight saving gap.
        seconds = self.pick(
            0,
            3,
            9,
            10,
            SECONDS_TO_MIDNIGHT - 2,
            7 * SECONDS_PER_DAY,
            -20_000 * SECONDS_PER_DAY,
            50 * SECONDS_PER_DAY - 27_000,
        )
        amount_columns = (
            "total_amount",
            "activity_reduce_amount",
            "coupon_reduce_amount",
            "original_total_amount",
        )
        return {
            "id": order_id,
            "seconds": seconds,
            "province_id": self.pick(1, 2, 3, None),
            "order_status": self.pick("created", "review", "", None),
            "user_id": self.pick(1, 1, 1, None, *range(2, 13)),
            "create_time": (
                clock(seconds) if order_id % 100 == 1 else self.time(seconds)
            ),
            **{name: self.money() for name in (*amount_columns, "feight_fee")},
        }

    def child(self, row_id, orders, *offsets):
        parent = self.pick(orders[0], self.pick(*orders), self.pick(*orders))
        order_id = self.pick(*[parent["id"]] * 20, None, 999)
        return {
            "id": row_id,
            "order_id": order_id,
            "create_time": self.time(parent["seconds"] + self.pick(*offsets)),
        }

    def line(self, line_id, orders):
        amount_columns = (
            "order_price",
            "split_total_amount",
            "split_activity_amount",
            "split_coupon_amount",
        )
        return self.child(line_id, orders, -6, -5, 0, 0, 0, 5, 6) | {
            "sku_id": self.pick(1, 1, 1, 2, 2, 3, 3, 4, 4, None, *range(5, 12)),
            "sku_num": self.pick(1, 2, None),
            "sku_name": self.pick("as sold", "", 'a "quoted"\nname', None),
            **{name: self.money() for name in amount_columns},
        }

    def payment(self, payment_id, orders):
        return self.child(payment_id, orders, -6, -5, 60, 1800, 1801) | {
            "user_id": self.pick(1, 2, None),
            "total_amount": self.money(),
            "payment_type": self.pick("card", "Card", None),
            "callback_time": self.time(0),
        }

    def user(self, user_id):
        birthday = self.pick(
            "1990-12-15",
            "2004-02-05",
            "2024-02-02",
            "2031-05-06",
            "1990-02-30",
            "1990-1-1",
            "",
            None,
        )
        return {
            "id": user_id,
            "birthday": birthday,
            "gender": self.pick("F", "m", "", None),
        }

    def sku(self, sku_id):
        foreign_keys = {
            name: self.pick("1", "1", "2", "3", "02", "", "x", None)
            for name in ("category3_id", "spu_id", "tm_id")
        }
        return {
            "id": sku_id,
            "sku_name": self.pick("kettle", "mug", None),
            **foreign_keys,
        }

    def changes(self):
        def build_cdc_events(table, rows, *ops, full_row=False):
            return [
                change(table, self.pick(*ops), **self.as_data(row, full_row))
                for row in rows
            ]

        def sample_skewed_keys(max_key, count):
            return [
                self.pick(1, *(self.chance.randint(1, max_key) for _ in range(2)))
                for _ in range(count)
            ]

        insert_ops = ("insert", "bootstrap-insert")
        mixed_ops = ("insert", "update", "update", "delete")
        orders = [self.order(order_id) for order_id in range(101, 121)]
        status_updates = [
            self.order(key)
            | {
                "order_status": self.pick("paid", "done"),
                "operate_time": self.time(self.pick(0, 60, 61)),
            }
            for key in sample_skewed_keys(70, 120)
        ]
        codes = [
            {
                "code": self.pick("a", "b", ""),
                "label": self.pick("x", None),
                " odd.name": "y",
            }
            for _ in range(9)
        ]
        return [
            *build_cdc_events("order_info", orders, *insert_ops, full_row=True),
            *build_cdc_events(
                "order_detail",
                [self.line(key, orders) for key in range(290, 340)],
                *insert_ops,
                full_row=True,
            ),
            *build_cdc_events(
                "payment_info",
                [self.payment(key, orders) for key in range(101, 131)],
                *insert_ops,
                full_row=True,
            ),
            *build_cdc_events("order_info", status_updates, "update", *mixed_ops),
            *build_cdc_events(
                "order_detail",
                [self.line(key, orders) for key in sample_skewed_keys(350, 60)],
                *mixed_ops,
            ),
            *build_cdc_events(
                "user_info",
                [self.user(key) for key in sample_skewed_keys(11, 40)],
                *mixed_ops,
            ),
            *build_cdc_events(
                "sku_info",
                [self.sku(key) for key in sample_skewed_keys(8, 60)],
                *mixed_ops,
            ),
            *build_cdc_events("code_list", codes, *mixed_ops),
        ]

    def as_data(self, row, full_row):
        """Convert a row to a CDC payload, randomly quoting numbers and, unless ``full_row`` is set, omitting fields."""
        data = {}
        for name, value in row.items():
            if name != "seconds" and (
                full_row or self.chance.random() < (0.95 if name == "id" else 0.7)
            ):
                is_quoted = (
                    isinstance(value, int | Decimal) and self.chance.random() < 0.2
                )
                data[name] = (
                    str(value)
                    if is_quoted
                    else float(value) if isinstance(value, Decimal) else value
                )
        return data
