"""Generate the standard tables with edge-case values for each column type.

All data is synthetic, including the malformed strings. A third of each table consists of duplicates
of one row, and deliveries span tables or are missing from the log.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.schema import CHARGE_COLUMNS
from meterlake.sources import feed

TIMESTAMP_TYPE = pa.timestamp("us")

EDGE_TIMES = [
    None,
    datetime(1, 1, 2),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 12, 31, 23, 59, 59, 999_999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 1, 45),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 5, 31, 23, 59, 59),
    datetime(2023, 6, 1),
    datetime(9998, 11, 5, 1, 30),
]
NOT_FINITE = [math.nan, math.inf, -math.inf]

DELIVERY_LOG = [
    (1, "trips_2023-01.parquet", 1, True),
    (2, "trips_2023-02.parquet", 2, False),
    (3, "trips_2023-02.parquet", 3, True),
    (4, "trips_2023-02.parquet", 3, True),
    (5, "trips_2023-02.parquet", 9, False),
    (6, "a b+c [é] 2023-13 12023-04.parquet", 4, True),
    (7, "old/trips_2023-03.parquet", 5, True),
    (8, "TRIPS_2023-01.PARQUET", 5, True),
    (9, "withdrawn.parquet", 6, True),
    (-9, "withdrawn.parquet", 7, True),
    (10, "Trips_2023-01.parquet", 8, True),
    (11, ".parquet", 8, True),
]

NUMBER_TEXTS = [
    *(
        None,
        "",
        " ",
        "1",
        "2",
        "+2",
        "-0",
        " 3\n",
        "\x0b4\x0c",
        "\x001",
        "2\xa0",
        "２",
        "٣_٤",
        "𝟗",
    ),
    *(
        "2.0",
        ".5",
        "5.",
        ".",
        "1E3",
        "1e999",
        "1e-999",
        "5d",
        "0x10",
        "NaN",
        "Infinity",
        "23,40",
    ),
    *("1_000", "1__0", "_1", "2_", "2 2", "2147483648", "-2147483648"),
    *("0" * 5_000 + "7", "9" * 400),
]
TIME_TEXTS = [
    *(
        None,
        "",
        "x",
        "2023-02-01 10:00:00",
        "2023-03-12 02:30:00",
        "2024-02-29 23:59:59",
    ),
    *(
        "0001-01-01 00:00:00",
        "0000-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "1900-02-29 00:00:00",
    ),
    *(
        "2023-02-30 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-1-01 00:00:00",
    ),
    *(
        "2023-01-01T00:00:00",
        "2023-01-01 00:00:00\n",
        " 2023-01-01 00:00:00",
        "2023-01-01",
    ),
    *("2023-01-01 00:00:00.5", "2023-01-01 00:00:00-05:00", "２０２３-01-01 00:00:00"),
]


def write(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write four trip tables of about ``rows`` rows each and the delivery log; return the directory."""
    rng = random.Random(seed)
    shared_trips = [_generate_trip(rng) for _ in range(rows // 6)]

    def make_typed_table(delivery_ids: list[int], is_old_layout: bool) -> pa.Table:
        unique_trips = [_generate_trip(rng, is_old_layout) for _ in range(rows // 2)]
        trips = unique_trips + shared_trips + shared_trips[:1] * (rows // 3)
        records = [{"delivery_id": rng.choice(delivery_ids), **trip} for trip in trips]
        return pa.Table.from_pylist(records, make_raw_schema(is_old_layout))

    pq.write_table(make_typed_table([1, 9, 99], True), output_dir / feed.JANUARY)
    pq.write_table(
        make_typed_table([1, 2, 3, 6], False),
        output_dir / feed.MAIN,
        row_group_size=200,
    )
    later_table = make_typed_table([1, 4, 5, 6, 7, 8, 10, 99], False)
    (output_dir / feed.LATER).mkdir()
    pq.write_table(later_table[: rows // 2], output_dir / feed.LATER / "part-0.parquet")
    pq.write_table(later_table[rows // 2 :], output_dir / feed.LATER / "part-1.parquet")

    value_pools = {
        "tpep_dropoff_datetime": TIME_TEXTS,
        "tpep_pickup_datetime": TIME_TEXTS + TIME_TEXTS[3:6] * 7,
        "total_amount": NUMBER_TEXTS + ["23.40"] * 30,
        "passenger_count": NUMBER_TEXTS + ["1"] * 30,
        "vendorid": NUMBER_TEXTS + ["2"] * 30,
        "meter_note": [None, "line\nbreak", "メモ"],
    }
    text_columns = {
        "delivery_id": pa.array(rng.choices([6, 11, 98], k=rows), pa.int64())
    }
    for name, pool in value_pools.items():
        text_columns[name] = pa.array(rng.choices(pool, k=rows), pa.string())
    pq.write_table(pa.table(text_columns), output_dir / feed.TEXT)
    write_log(output_dir / feed.LOG, DELIVERY_LOG)
    return str(output_dir)


def write_log(path: Path, deliveries: list[tuple[int, str, int, bool]]) -> str:
    """Write a delivery log from (delivery ID, file name, landing day, completion flag) tuples."""
    ids, names, days, is_complete = zip(*deliveries)
    landed_at = pa.array([datetime(2023, 7, day) for day in days], TIMESTAMP_TYPE)
    columns = {
        "delivery_id": ids,
        "file_name": names,
        "landed_at": landed_at,
        "is_complete": is_complete,
    }
    pq.write_table(pa.table(columns), path)
    return str(path)


def _generate_trip(rng: random.Random, is_old_layout: bool = False) -> dict:
    def sample_value(default, edge_values):
        return rng.choice(edge_values) if rng.random() < 0.15 else default

    # April has no trips, and only March has non-finite or extreme values that break an unfiltered mean.
    month = rng.choice([1, 2, 3, 5])
    base_pickup = datetime(2023, month, 1) + timedelta(
        minutes=rng.randrange(28 * 24 * 60)
    )
    pickup = sample_value(base_pickup, EDGE_TIMES)
    outliers = [*NOT_FINITE, 1e30] if pickup and pickup.month == 3 else []
    seconds = sample_value(
        rng.randrange(60, 3_000), [None, 0, -30.5, 0.000_001, 900, 200 * 86_400]
    )
    charges = {
        name: sample_value(rng.randrange(20) / 4, [None, *outliers])
        for name in CHARGE_COLUMNS
    }
    total = sum(charge or 0 for charge in charges.values())
    dropoff = (
        None
        if seconds is None
        else (pickup or base_pickup) + timedelta(seconds=seconds)
    )
    edge_vendors = [None, -(2**31), 2**32 + 1 if is_old_layout else 0]
    edge_passengers = [2.5, -0.0, *outliers] if is_old_layout else []
    return {
        "vendorid": sample_value(rng.choice([1, 2]), edge_vendors),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": sample_value(
            rng.choice([1, 1, 2, 5]), [None, 0, -1, 12, *edge_passengers]
        ),
        "trip_distance": sample_value(
            rng.randrange(1, 90) / 10, [None, 0.0, -1.0, 2e5, *NOT_FINITE]
        ),
        "ratecodeid": sample_value(
            1, [None, 2, 2**53, math.nan if is_old_layout else 99]
        ),
        "store_and_fwd_flag": sample_value("N", [None, "Y", "n", "N ", ""]),
        "pulocationid": sample_value(
            rng.choice([77, 77, 4, 5]), [None, 0, -1, 2**31 - 1]
        ),
        "dolocationid": sample_value(
            rng.randrange(1, 9), [None, 0, 2**62 if is_old_layout else 77]
        ),
        "payment_type": sample_value(
            1, [None, 2, 2**53, 2**53 + 1, 2**63 - 1, 2**63 - 2]
        ),
        "total_amount": sample_value(
            total, [None, 0.0, -0.0, -0.01, -20.0, 20.0, 5_000.0, *outliers]
        ),
        **charges,
    }


def make_raw_schema(is_old_layout: bool) -> pa.Schema:
    id_type, count_type = (
        (pa.int64(), pa.float64()) if is_old_layout else (pa.int32(), pa.int64())
    )
    return pa.schema(
        {
            "delivery_id": pa.int64(),
            "vendorid": id_type,
            "tpep_pickup_datetime": TIMESTAMP_TYPE,
            "tpep_dropoff_datetime": TIMESTAMP_TYPE,
            "passenger_count": count_type,
            "trip_distance": pa.float64(),
            "ratecodeid": count_type,
            "store_and_fwd_flag": pa.string(),
            "pulocationid": id_type,
            "dolocationid": id_type,
            "payment_type": pa.int64(),
            **dict.fromkeys((*CHARGE_COLUMNS, "total_amount"), pa.float64()),
        }
    )
