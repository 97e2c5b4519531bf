"""Generate small, synthetic raw tables with a high density of edge cases.

Ids are drawn from narrow ranges to force key collisions, timestamps fall on and around every boundary, and any field
may be missing, null, empty or malformed. All text, including the corrupted messages, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import FIRST_ARRIVAL, MARCH_1_MS, add_file, change, write_table
from tillhouse.functions.times import DAY_MS

OFFSETS_MS = (
    0,
    0,
    0,
    1,
    2999,
    3000,
    10_000,
    -5000,
    -5001,
    60_000,
    60_001,
    -60_000,
    1_800_000,
    1_800_001,
    DAY_MS,
)
DAYS = (-3, -1, 0, 1, 5, 9)

AMOUNTS = (
    "19.99",
    "10",
    10,
    "#19.90",
    "#12345678.90",
    "0.005",
    "-3.50",
    "0.00",
    "AQID",
    "1" * 15,
    "#1e2",
)
QUANTITIES = (1, 2, 3, "5", 0, -1, "two", "1.0", 2**31)
COMMENTS = (
    *(
        "fine",
        "ok,zorp",
        "ok,zorp,,",
        "zorp,ok",
        "ok, zorp",
        "Zorp",
        ",,",
        " ",
        "好，咕噜",
        "好,咕噜",
    ),
    *("BLIMBO blim b.+m", "迷雾幽迷雾 😀 blim", 'a\nb "c":1.50,'),
)
SEARCH_PHRASES = (
    "手机壳",
    "红色手机壳5G",
    "手机 手机",
    "Mini+台灯罩",
    "台灯的𠮷",
    "zorp",
    "zorp ",
    "+++",
    "",
    "Ｋ７ x20",
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "[]",
    "null",
    "12",
    "not json",
    '{"op":"c"',
    '{"a":1}{"a":2}',
    "{}",
    '{"op":"x","ts":1}',
)

SOURCE_FIELDS = {
    "cart_info": "user_id sku_id sku_name sku_num is_ordered create_time operate_time",
    "order_info": "user_id province_id consignee total_amount order_status create_time operate_time gift_note",
    "order_detail": """order_id sku_id sku_name order_price sku_num create_time
        split_total_amount split_activity_amount split_coupon_amount""",
    "order_detail_activity": "order_id order_detail_id activity_id activity_rule_id",
    "order_detail_coupon": "order_id order_detail_id coupon_id",
    "payment_info": "order_id user_id payment_type total_amount payment_status callback_time",
    "order_refund_info": """user_id order_id sku_id refund_type refund_num refund_amount refund_reason_type
        refund_reason_txt refund_status create_time""",
    "refund_payment": "order_id sku_id payment_type total_amount refund_status callback_time",
    "comment_info": "user_id nick_name sku_id spu_id order_id appraise comment_txt create_time",
    "favor_info": "user_id sku_id create_time",
    "sku_info": "sku_name spu_id category3_id tm_id price",
    "base_trademark": "tm_name",
    "base_dic": "dic_code dic_name",
}

CODES_BY_FIELD = {
    "order_status": ("1001", "1001", "1002", "1003", "1003", "1004", "1005", "1006"),
    "payment_status": ("1601", "1602", "1602"),
    "refund_status": ("0705", "1602", 705),
    "payment_type": ("1101", "1102", "1104"),
    "refund_type": ("1501", "1501", "1503"),
    "refund_reason_type": ("1301", "1301", "1307"),
    "appraise": ("1201", "1202", "1203", "1204"),
    "dic_code": ("1101", "0705"),
    "is_ordered": (0, "0", 1),
    "comment_txt": COMMENTS,
}

STATIC_TABLE_ROWS = {
    "dim_sku_info": [
        ("1", "lamp", "1", "1", "1", "19.99"),
        ("2", " 台灯 ", "2", "2", "2", "10"),
        ("3", "", "9", "9", None, "n/a"),
        ("10", None, None, "3", "9", None),
    ],
    "dim_spu_info": [
        ("1", "lamps", "", "1", "1"),
        ("2", None, "long " * 9000, None, None),
    ],
    "dim_base_trademark": [("1", "Lumo"), ("2", None), ("3", "Lumo")],
    "dim_base_province": [("1", "North"), ("2", None), ("01", "Other")],
    "dim_base_category": [
        *(("1", 3, "desk", "1"), ("2", 3, None, "2"), ("3", 3, "loose", "7")),
        *(("1", 2, "light", "2"), ("2", 2, "rootless", None), ("2", 1, "home", None)),
    ],
    "dim_base_dic": [
        *(
            ("1101", "wallet", "11"),
            ("1102", None, "11"),
            ("1301", None, "13"),
            ("1501", "money", "15"),
        ),
        *(("1201", "good", "12"), ("1202", None, "12"), ("1203", "", "12")),
    ],
    "routing_rules": [
        ("sku_info", "dim", None, "dim_sku_info", "id,sku_name", "info", "id"),
        (
            "base_trademark",
            "dim",
            None,
            "dim_base_trademark",
            "id, tm_name ,id",
            "info",
            "id",
        ),
        ("base_dic", "dim", None, "dim_base_dic", None, "info", "dic_code"),
        ("favor_info", "dim", None, "../Odd Name", None, None, "sku_id"),
        ("cart_info", "dim", "c", "../Odd Name", "", None, "sku_id"),
        ("order_info", "dim", None, None, None, None, "id"),
        ("comment_info", "dim", None, "dim_keyless", None, None, None),
        ("favor_info", "dwd", "c", "dwd_favor_add", " id,nothing", None, None),
        ("favor_info", "dwd", None, "dwd favor/trace", None, None, None),
        ("cart_info", "dwd", "d", "dwd_never", None, None, None),
        ("sku_info", "dwd", None, "dwd_gone", None, None, None),
    ],
    "word_files": [
        ("banned/a.txt", "zorp\r\n咕噜,　two words \n\n"),
        ("banned/more/b.txt", "zorp"),
        ("banned/c.TXT", "fine"),
        ("banned/d.txt", None),
        ("suspect/a.txt", "blim\nBlimbo\nb.+m\n迷雾,迷雾幽\nBLIM"),
        ("search/a.txt", "手机\n手机壳\n台灯,台灯罩\n5g\n的𠮷\n红，色"),
        ("loose.txt", "word"),
    ],
    "listing_pages": [],
}


def _rule_changes() -> list[str | None]:
    sku_rule = {
        "source_table": "sku_info",
        "sink_table": "dim_sku_info",
        "sink_row_key": "id",
    }
    old_rule, new_rule = (
        {"source_table": "refund_payment", "sink_table": name, "sink_row_key": "id"}
        for name in ("old", "new")
    )
    return [
        change("table_process_dim", "c", MARCH_1_MS, **old_rule),
        change(
            "table_process_dim",
            "u",
            MARCH_1_MS + 9,
            sku_rule,
            **sku_rule,
            sink_columns="tm_id,price",
        ),
        change("table_process_dim", "d", MARCH_1_MS + 5, **sku_rule),
        None,
        change("table_process_dim", "u", MARCH_1_MS + 7, old_rule, **new_rule),
        change("table_process_dim", "c", MARCH_1_MS, **old_rule),
        change("table_process_dim", "c", MARCH_1_MS, sink_table="ruleless"),
        change("table_process_dwd", "d", MARCH_1_MS, source_table="sku_info"),
        change("other_table", "d", MARCH_1_MS + 99, **sku_rule),
        '{"op":"d","before":{"source_table":"sku_',
    ]


class _MessageGenerator(random.Random):
    def time_near(self, anchor: int) -> int:
        midnight_ms = MARCH_1_MS + DAYS[anchor % len(DAYS)] * DAY_MS
        return midnight_ms - (anchor % 4) * 1500 + self.choice(OFFSETS_MS)

    def spoiled(self, fields: dict) -> dict:
        """Return a copy of `fields` with a few entries randomly dropped or set to null or an empty string."""
        retained_fields = {
            name: value for name, value in fields.items() if self.random() > 0.03
        }
        return {
            name: self.choice((None, "")) if self.random() < 0.05 else value
            for name, value in retained_fields.items()
        }

    def value(self, name: str, order_id: int):
        if name in CODES_BY_FIELD:
            return self.choice(CODES_BY_FIELD[name])
        if name.endswith(("amount", "price")):
            return self.choice(AMOUNTS)
        if name.endswith("_num"):
            return self.choice(QUANTITIES)
        if name.endswith("_time"):
            return self.choice((self.time_near(order_id),) * 4 + (MARCH_1_MS // 1000,))
        if name.endswith("_id"):
            max_ids = {"order_detail_id": 40, "user_id": 6}
            id_value = (
                order_id
                if name == "order_id"
                else self.randint(1, max_ids.get(name, 4))
            )
            return self.choice((id_value, str(id_value)))
        return self.choice(("a", "b|c=d", "名"))

    def change(self) -> str:
        table = self.choice(
            [
                *SOURCE_FIELDS,
                "order_info",
                "order_info",
                "order_detail",
                "order_refund_info",
            ]
        )
        order_id = self.randint(1, 16)
        row_id = (
            order_id
            if table == "order_info"
            else self.randint(1, 4 if table.startswith(("sku", "base")) else 40)
        )

        def make_row_image() -> dict:
            fields = {
                name: self.value(name, order_id)
                for name in SOURCE_FIELDS[table].split()
            }
            return self.spoiled(
                fields if table == "base_dic" else {"id": row_id, **fields}
            )

        op = self.choice("rcccuuuuud")
        envelope = json.loads(
            change(
                table,
                op,
                self.time_near(order_id),
                make_row_image() if op == "u" else None,
                **make_row_image(),
            )
        )
        if self.random() < 0.06:
            envelope[self.choice(list(envelope))] = self.choice(
                (None, [], "x", 1740787200)
            )
        text = json.dumps(envelope, ensure_ascii=self.random() < 0.3)
        for amount in AMOUNTS:
            # A leading # marks a value to emit verbatim as an unquoted JSON number.
            if str(amount).startswith("#"):
                text = text.replace(f'"{amount}"', amount[1:])
        return (
            text.replace('"order_info"', r'"order_info"')
            if self.random() < 0.1
            else text
        )

    def log_line(self) -> str:
        page_id = self.choice(
            ("home", "good_detail", "good_detail", "good_list", "login")
        )
        is_search = page_id == "good_list"
        common = {
            "mid": self.choice(("shared",) * 6 + tuple(f"m{n}" for n in range(12))),
            "uid": self.choice((None, "", *"123456")),
            "is_new": self.choice(("1", "1", 1, "0")),
            "vc": self.choice(("v1.0", "v2")),
            "ch": self.choice(("web", "Web")),
            "ar": "1",
        }
        page = {
            "page_id": page_id,
            "last_page_id": (
                "search"
                if is_search
                else self.choice((None, "", "login", "home", *["good_detail"] * 3))
            ),
            "item": self.choice(SEARCH_PHRASES if is_search else "123456789"),
            "item_type": "keyword" if is_search else "sku_id",
            "during_time": self.choice((0, 7, 1200, "30", -4, "long", 1.5)),
        }
        displays = [
            self.spoiled({"item": self.choice("1234"), "item_type": "sku_id"})
            for _ in range(3)
        ]
        optional_fields = {
            "start": self.choice(({"entry": "icon"}, {}, "icon", None)),
            "err": self.choice(({"error_code": self.choice((9, 10))}, {}, [1], None)),
            "displays": self.choice(
                (displays, displays, [*displays, 5, None], [], {"item": "1"})
            ),
            "actions": self.choice(
                (
                    [{"action_id": "tap", "ts": MARCH_1_MS}],
                    [7, {"action_id": "swipe"}],
                    "tap",
                )
            ),
        }
        event = {
            "common": self.spoiled(common),
            "page": self.spoiled(page),
            "ts": self.time_near(self.randrange(12)),
        }
        if self.random() < 0.06:
            event["ts"] = self.choice(
                (event["ts"] // 1000, str(event["ts"]), -5, 0, 10**13, "soon")
            )
        event = self.spoiled(event) | {
            name: value
            for name, value in optional_fields.items()
            if self.random() < 0.2
        }
        return json.dumps(
            event,
            ensure_ascii=self.random() < 0.3,
            indent=1 if self.random() < 0.02 else None,
        )

    def stream(self, make_payload, count: int) -> list[str | None]:
        """Generate payloads in arrival order, including malformed messages and duplicate deliveries."""
        payloads = [make_payload()]
        while len(payloads) < count:
            roll = self.random()
            payloads.append(
                self.choice(MALFORMED_PAYLOADS)
                if roll < 0.04
                else self.choice(payloads) if roll < 0.12 else make_payload()
            )
        return payloads


def _add_arrival_metadata(payloads: list[str | None]) -> list[tuple]:
    interval = timedelta(days=8) / len(payloads)
    return [
        (7 * n + 1, FIRST_ARRIVAL + n * interval, payload)
        for n, payload in enumerate(payloads)
    ]


def write_adversarial_tables(
    output_dir: Path, seed: int = 1, num_files: int = 3, in_order: bool = True
) -> Path:
    """Write all raw tables. The two large streams are split into `num_files` files, by arrival order or at random."""
    generator = _MessageGenerator(seed)
    log_rows = [
        (
            seq,
            arrived_at,
            generator.choice((None, "MID_00000000", "15", "m1", "")),
            f"app {seq % 3}+.log",
            payload,
        )
        for seq, arrived_at, payload in _add_arrival_metadata(
            generator.stream(generator.log_line, 700)
        )
    ]
    for name, rows in {
        "app_log": log_rows,
        "db_changes": _add_arrival_metadata(generator.stream(generator.change, 1400)),
    }.items():
        if not in_order:
            generator.shuffle(rows)
        for n in range(num_files):
            chunk = rows[n * len(rows) // num_files : (n + 1) * len(rows) // num_files]
            add_file(
                output_dir / f"{name}.parquet",
                name,
                generator.sample(chunk, len(chunk)),
            )
    for name, rows in {
        **STATIC_TABLE_ROWS,
        "rule_changes": _add_arrival_metadata(_rule_changes()),
    }.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return output_dir
