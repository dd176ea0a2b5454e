"""Generate small captures of edge-case rows.

All data is synthetic, including the deliberately corrupted payloads and the
malicious names and arguments.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from lakemirror.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from lakemirror.sources.capture import MEMBER_COLUMNS, ORDER_COLUMNS
from tests.support.messages import (
    MESSAGE_ARROW_SCHEMA,
    START_MS,
    Payload,
    make_arrow_table,
    make_envelope,
    make_record,
    truncate,
)


def _string_fields(*names: str) -> dict:
    return dict.fromkeys(names, pa.string())


SCHEMAS = {
    "binlog_messages": MESSAGE_ARROW_SCHEMA,
    "lake_trade_order": pa.schema(_string_fields(*ORDER_COLUMNS, "dt")),
    "lake_member": pa.schema(_string_fields(*MEMBER_COLUMNS)),
    "stock_dump": pa.schema(
        _string_fields("sku_code", "depot")
        | {
            "on_hand": pa.int64(),
            "reserved": pa.int64(),
            "unit_cost": pa.decimal128(10, 2),
        }
        | {"dumped_at": pa.timestamp("us", "UTC")}
    ),
    "sync_settings": pa.schema(_string_fields("setting_key", "setting_value")),
    "source_columns": pa.schema(
        _string_fields("db_name", "source_table", "col_name")
        | {"col_no": pa.int32(), "mysql_type": pa.string(), "jdbc_type": pa.int32()}
        | {"is_nullable": pa.bool_(), "is_key": pa.bool_()}
    ),
    "compaction_requests": pa.schema({"request_id": pa.int64(), "args": pa.string()}),
}

SEED = 7

KEYS = [
    "1",
    1,
    "2",
    "3",
    "007",
    "7",
    "",
    "null",
    "-4000001",
    "4000001",
    "9" * 19,
    "x y",
    None,
]
TEXT_VALUES = [
    "a",
    "a",
    "A",
    "",
    " ",
    "null",
    "p|q=r",
    "it's",
    "line\nbreak",
    "ü😀",
    "￮",
    True,
    None,
]
MONEY_VALUES = [
    "1.50",
    "20",
    "-3.1",
    7,
    "0.005",
    "1e3",
    " 1",
    "1\n",
    "1" * 13,
    "",
    None,
]
TIMESTAMP_VALUES = [
    "2024-03-01 10:00:00",
    "2024-02-29 23:59:59.123456",
    "2023-02-29 00:00:00",
    "0000-00-00 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    None,
]
SKUS = ["HOT", "HOT", "HOT", "hot", "HOT ", "o'k", "ü", "A", "B"]
STATUSES = ["settled", "settled", "Settled", "new", "", None]
NUMBERS = [
    "0",
    "1",
    "-01",
    "TRUE",
    "2147483648",
    "18446744073709551615",
    "2.5",
    "-0.125",
    "1e39",
]

PROBE_TYPES = {
    "id": ("bigint(20) unsigned", -5),
    "online": ("bit(1)", -7),
    "muted": ("tinyint(1)", -6),
    "beats": ("INT(10) UNSIGNED ZEROFILL", 4),
    "drift": ("float(7,3)", 6),
    "gain": ("double", 8),
    "plain": ("decimal", 3),
    "rate": ("DECIMAL( 10 , 2 ) unsigned", 3),
    "huge": ("decimal(65,30)", 3),
    "built": ("date", 91),
    "wake": ("time", 92),
    "seen_at": ("datetime(6)", 93),
    "spec": ("JSON", -4),
    "spot": ("point", 1111),
}

# Candidate column values for each group of physical tables.
SOURCES = [
    (
        [
            "mall.trade_order_20240326",
            "mall.trade_order_20240326_new",
            "mall.trade_order_007",
        ],
        {
            "id": KEYS,
            "status": STATUSES,
            "amount": MONEY_VALUES,
            "channel": ["web", None],
        },
    ),
    (
        ["mall.order_line_01", "mall.order_line_1", "mall.order_line"],
        {"id": KEYS, "order_id": KEYS},
    ),
    (
        ["pay_0.payment_00", "pay_00.payment_00", "pay_0.payment", "pay.payment_00"],
        {"id": KEYS, "order_id": KEYS, "status": STATUSES, "amount": MONEY_VALUES},
    ),
    (["crm.member"], {"member_no": KEYS, "nickname": TEXT_VALUES, "tier": TEXT_VALUES}),
    (["wms.sku_stock"], {"sku_code": SKUS, "depot": ["D1"], "on_hand": ["1", 1, "-2"]}),
    (["cms.post"], {"id": [*"12345678"], "parent_id": [*"123456789", None]}),
    (
        ["ops.device_probe"],
        dict.fromkeys(PROBE_TYPES, NUMBERS)
        | {
            "seen_at": TIMESTAMP_VALUES,
            "built": [time and time[:10] for time in TIMESTAMP_VALUES],
        },
    ),
    (
        ["../ü %41._5", "../ü %41._5_new"],
        dict.fromkeys(
            ["ID", "dt", "src_dt", "_pk", "ref. no", "a`b", "x,{y}=", ""], TEXT_VALUES
        )
        | {"id": KEYS},
    ),
]

SETTINGS = {
    "crm.member.primerKey.name": "member_no",
    "crm.member.update.strategy": "MERGE",
    "wms.sku_stock.primerKey.name": "sku_code",
    "mall.order_line.update.strategy": "other",
    "mall.order_line.if_rowPartition": "TRUE",
    "mall.order_line_01.primerKey.name": "order_id",
    "pay_0.payment.if_rowPartition": "true",
    "cms.post.primerKey.name": None,
    "cms.post.update.strategy": "Delete_Insert",
    "startingOffsets": "latest",
    "applyTruncates": "true",
}

COMPACTION_REQUESTS = [
    '{"ifPartition": true, "partitionValue": 20240326, "path": "mall/trade_order"}',
    '{"ifPartition": "TRUE", "partitionValue": "x\' or \'1\'=\'1", "path": "mall/trade_order"}',
    '{"ifPartition": null, "path": "crm/member"}',
    '{"ifPartition": "true", "path": "crm/member"}',
    '{"ifPartition": 1, "path": "crm/member"}',
    '{"path": "../crm/member"}',
    '{"path": "crm/mem',
    '["path"]',
    "",
    None,
]


def _random_timestamp(rng: Random) -> int:
    """Pick from a small set of timestamps, so that ties and midnight boundaries are common."""
    return START_MS + rng.randrange(28) * 6 * HOUR_MS


def _random_data_message(rng: Random) -> dict:
    tables, columns = rng.choice(SOURCES)
    db, _, table = rng.choice(tables).rpartition(".")

    def random_image(column_prob: float) -> dict:
        return {
            name: rng.choice(columns[name])
            for name in columns
            if rng.random() < column_prob
        }

    images = [random_image(0.9) for _ in range(rng.choice([0, 1, 1, 1, 2, 5]))]
    ts = _random_timestamp(rng)
    type_overrides = {
        "amount": rng.choice([("decimal(12,2)", 3), ("DECIMAL(12,2)", 3), ("int", 4)])
    }
    return make_envelope(
        rng.choice(["INSERT", "insert", "UPDATE", "Update", "UPDATE", "DELETE"]),
        ts,
        *images,
        db=db,
        table=table,
        types=(
            PROBE_TYPES
            if table == "device_probe"
            else type_overrides if "amount" in columns else None
        ),
        old=rng.choice([None, [random_image(0.4) for _ in range(rng.randrange(4))]]),
        pkNames=rng.choice([None, [], [*columns][:1], [*columns][1:3]]),
        es=rng.choice([None, ts - 1, ts + DAY_MS]),
        isDdl=rng.random() < 0.02,
    )


def _maybe_corrupt(rng: Random, message: dict) -> dict:
    """Return the message, with a 10% chance of a missing, inconsistent or out-of-range field."""
    dropped_field = rng.choice(list(message))
    variants = [
        {name: value for name, value in message.items() if name != dropped_field},
        message | {"sqlType": dict(list(message["sqlType"].items())[1:])},
        message | {"mysqlType": {"unsent": "Char( 3 )"} | message["mysqlType"]},
        message | {"ts": rng.choice([0, -1, START_MS - 1, START_MS + 9000 * DAY_MS])},
        message | {"type": rng.choice(["ALTER", "truncate"]), "isDdl": True},
    ]
    return rng.choice(variants) if rng.random() < 0.1 else message


def _edge_case_payloads() -> Iterator[Payload]:
    image = {"id": "5", "status": "é"}
    valid = make_envelope("UPDATE", START_MS, image, db="mall", table="trade_order_9")
    encoded = json.dumps(valid, ensure_ascii=False).encode()
    yield from (None, b"", b" ", b"null", b"17", b"[]", b"{}", b"[" + encoded + b"]")
    yield from (
        encoded[:-1],
        encoded + b"x",
        encoded + encoded,
        encoded[: encoded.index("é".encode()) + 1],
    )
    yield encoded.replace("é".encode(), b"\xff")
    yield encoded.replace(b"trade_order", rb"trade\u005forder").replace(b'"5"', b'"6"')
    yield json.dumps(valid, indent=2, sort_keys=True).encode() + b"\r\n"
    yield from ({**valid, name: None} for name in valid)
    yield from ({**valid, "type": op} for op in ("QUERY", "UPDATE ", ""))
    yield {**valid, "data": [{}], "mysqlType": {}, "sqlType": {}, "table": "bare"}
    yield {**valid, "items": [1], "corrupt": {"a": 1}, "TYPE": "DELETE"}
    ddl = truncate(START_MS, "post", "cms") | {
        "type": "alter",
        "sql": "ALTER TABLE t ADD c int",
    }
    yield from ({**ddl, name: None} for name in ddl)
    yield truncate(None, "post", "cms")
    yield truncate(START_MS + 5 * DAY_MS, "trade_order_20240326_new", "mall")
    yield truncate(START_MS + 2 * DAY_MS, "member", "crm")
    yield truncate(START_MS + 6 * DAY_MS, "member", "crm") | {"type": "Truncate"}
    yield truncate(START_MS, "never_seen", "crm")


def generate_edge_case_records(seed: int = SEED) -> list[tuple]:
    """Return shuffled topic records with late arrivals, resends, duplicates and offset gaps."""
    rng = Random(seed)
    payloads = [_maybe_corrupt(rng, _random_data_message(rng)) for _ in range(480)]
    payloads += _edge_case_payloads()
    payloads += rng.sample(payloads, 30)
    records, offsets = [], [5, 5, 1 << 40]
    for payload in payloads:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 9])
        arrived_ms = _random_timestamp(rng) + rng.choice(
            [0, 19_999, 20_000, 30 * MINUTE_MS]
        )
        jitter_us = rng.choice([0, 0, 1, -1])
        records.append(
            make_record(payload, offsets[partition], partition, arrived_ms, jitter_us)
        )
    records += rng.sample(records, 40)
    rng.shuffle(records)
    return records


def write_edge_case_capture(folder: Path, seed: int = SEED) -> str:
    rng = Random(seed)

    def random_rows(count: int, *choices: list) -> list[tuple]:
        string_choices = [
            [value for value in c if value is None or isinstance(value, str)]
            for c in choices
        ]
        rows = [tuple(map(rng.choice, string_choices)) for _ in range(count)]
        return rows + rows[:5]

    keys = [*KEYS, "50", "51", "52"]
    shards = ["20240326", "20240325", "007"]
    dumped_us = (START_MS + 3 * DAY_MS) * 1000
    catalog = [
        (
            "ops",
            "device_probe",
            PROBE_TYPES | {"gain": ("DOUBLE", 8), "plain": ("numeric(0)", 2)},
        ),
        ("crm", "member", {"member_no": ("varchar(32)", 12), "fax": (" char (3) ", 1)}),
        ("fin", "quiet", {"a": ("decimal(5,-2)", 3), "b": ("enum('1','unsigned')", 1)}),
    ]
    return _write(
        folder,
        binlog_messages=generate_edge_case_records(seed),
        lake_trade_order=random_rows(
            90,
            keys,
            TEXT_VALUES,
            STATUSES,
            MONEY_VALUES,
            NUMBERS,
            NUMBERS,
            TEXT_VALUES,
            TIMESTAMP_VALUES,
            TIMESTAMP_VALUES,
            TIMESTAMP_VALUES,
            shards,
        ),
        lake_member=random_rows(40, keys, *[TEXT_VALUES] * 8),
        stock_dump=[
            (
                sku,
                "D1",
                1,
                None,
                Decimal("0.50") if sku == "ü" else None,
                dumped_us + n * 10**10,
            )
            for n, sku in enumerate(["HOT", "hot", "o'k", "ü", "unseen"])
        ],
        sync_settings=SETTINGS.items(),
        source_columns=[
            (db, table, name, ordinal, *column_type, True, ordinal == 1)
            for db, table, columns in catalog
            for ordinal, (name, column_type) in enumerate(columns.items(), 1)
        ],
        compaction_requests=enumerate(COMPACTION_REQUESTS),
    )


def write_empty_capture(folder: Path) -> str:
    return _write(folder)


def _write(folder: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
