"""A small adversarial dataset covering edge cases that are rare in realistic logs.

All data is synthetic, including the deliberately malformed dates and CSV records. Timestamps lie on a half-hour grid
with up to a microsecond of jitter, so they tie and fall exactly on gap, horizon and midnight boundaries.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.rows import (
    make_conversion,
    make_csv_records,
    make_attribution_link,
    make_touch,
)

EDGE_CASE_NAMES = [
    "a,b",
    'say "hi"',
    " pad ",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\",
    "# hash",
    "雲波",
    "",
    "Organic",
    None,
]

_ANCHOR_DATES = [
    "2015-09-30",
    "2015-10-01",
    "2015-10-18",
    "2015-10-31",
    "2015-11-01",
    "2015-11-16",
    "2015-11-30",
]
_HOUR_OFFSETS = [
    0,
    0,
    0.5,
    0.5,
    1,
    1.5,
    2,
    -2,
    24,
    25,
    48,
    72,
    72,
    168,
    168,
    169,
    336,
    720,
    744,
]
_EVENTS = ["registration", "tutorial_complete", "purchase"] * 2 + [
    "refund",
    "share",
    "Share",
    "rated",
    "𝒳",
    "ｘ",
]
_FIRST_TYPES = ["install"] * 9 + ["open"]
_LATER_TYPES = ["open", "event", "event"] * 5 + ["install", "update", "Open"]
_PUBLISHERS = [0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 99]

_HEADER = "entry_id,created,install_date,publisher_name,postal_code,events,revenues,is_reengagement,note"
_GOOD_RECORDS = [
    "9223372036854775807,2015-2-3 4:5:6.000007,2016-2-29,NULL,00101, +7 ,-1.5e3,TRUE,x",
    '-1,"2015-02-03 23:59:59.5",2015-02-03,"a,""b""\nc", ,0, .5 ,yes,"\\"',
    ",,,,,,,,",
    '"","","","","","","","",""',
    "1,2015-02-03 00:00:00,2015-02-03,short",
    "",
]
_BAD_RECORDS = [
    "9223372036854775808,2015-02-03 24:00:00,2015-02-29,x,y,12.50,$4.99,1,z",
    "１,2015-02-03,2015-02-03 00:00:00,x,y, ,NaN,1,z",
    '"1\n",2015-02-03 00:00:60,15-02-03,x,y,0x10,1d,1,z',
    "1,2015-02-03 00:00:00.1234567, 2015-02-03,x,y,1e3,.,1,z",
    ",,,,,,,,,",
    ",,,,,,,,,tenth,eleventh",
]


def _inject_nulls(row: dict, rng: Random, keep: tuple[str, ...] = ()) -> dict:
    return {
        name: None if name not in keep and rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _random_time_near(anchor: datetime, rng: Random) -> datetime:
    return anchor + timedelta(
        hours=rng.choice(_HOUR_OFFSETS), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _generate_user_conversions(
    user_id: str, num_rows: int, first_id: int, rng: Random
) -> list[dict]:
    choice = rng.choice
    install_time = datetime.fromisoformat(choice(_ANCHOR_DATES)) + timedelta(
        hours=choice([0, 0, 11.5, 23.5])
    )
    install_fields = {
        "advertiser_id": choice([1, 1, 2]),
        "site_id": choice([1, 2, 3]),
        "install_publisher_id": choice(_PUBLISHERS),
    }
    rows, reengagement_fields = [], {}
    for log_id in range(first_id, first_id + num_rows):
        event_time = (
            install_time if log_id == first_id else _random_time_near(install_time, rng)
        )
        log_type = choice(_FIRST_TYPES if log_id == first_id else _LATER_TYPES)
        starts_reengagement = rng.random() < 0.15
        if starts_reengagement:
            reengagement_fields = {
                "reengagement_id": log_id,
                "reengagement_created": event_time,
                "reengagement_publisher_id": choice([-1, 0, 1, 1, 2, 3]),
                "reengagement_ad_network_id": choice([0, 1]),
                "reengagement_attributable_type": choice(
                    ["click", "click", "impression"]
                ),
                # Touch IDs deliberately use the same format as user IDs.
                "reengagement_attributable_id_unique1": f"u{rng.randrange(400)}",
            }
        mismatched_fields = (
            {"advertiser_id": 3, "site_id": choice([1, 99])}
            if rng.random() < 0.05
            else {}
        )
        row = make_conversion(
            user_id,
            event_time,
            log_type,
            **{**install_fields, **reengagement_fields, **mismatched_fields},
            log_id=log_id,
            log_received=_random_time_near(event_time, rng),
            install_created=install_time,
            install_interval_day=(event_time.date() - install_time.date()).days
            + choice([0] * 9 + [1]),
            reengagement_interval_day=choice([0, 0, 1, -1]),
            is_reengagement=int(starts_reengagement),
            log_status=choice(["approved"] * 20 + ["rejected", "pending", "Approved"]),
            debug_mode=choice([0] * 25 + [1]),
            test_profile_id=choice([0] * 25 + [7]),
            event_type=choice(_EVENTS) if log_type == "event" else None,
            revenues_usd=choice([0] * 14 + [0.99, 0.99, 5, 0.000001, -0.99]),
            costs=choice([0, 0, 0, 0.5]),
            campaign_id=choice([0, 1, 2, 99]),
            site_event_id=choice([0, 1, 2]),
            install_ad_network_id=choice([1, 1, 2]),
            package_name=choice(["ｘ", "𝒳", ""]),
            device_type=choice(["phone", "Phone", "Unknown"]),
            device_carrier=choice(["0", "x", ""]),
            country_code=choice(["A", "B", "ZZ"]),
            region_code=choice(["A1", "00"]),
            postal_code=choice(["007", "7"]),
        )
        rows.append(_inject_nulls(row, rng, keep=("log_id", "log_received")))
    return rows


def _generate_attribution_links(conversions: list[dict], rng: Random) -> list[dict]:
    links = []
    for conversion in conversions:
        for _ in range(
            rng.randrange(5)
            if conversion["log_type"] == "install"
            else rng.random() < 0.1
        ):
            conversion_time = conversion["log_created"] or conversion["log_received"]
            edge_case_overrides = [
                {"conversion_id": -5},
                {"advertiser_id": 2},
                {"conversion_type": "install"},
                {"conversion_created": _random_time_near(conversion_time, rng)},
                {"conversion_created": conversion_time - timedelta(hours=24)},
                {"is_nonwindowed_attribution": rng.choice([1, 2])},
            ]
            row = make_attribution_link(
                conversion,
                rng.choice(_PUBLISHERS),
                **rng.choice(edge_case_overrides + [{}] * 8),
            )
            links.append(_inject_nulls(row, rng))
    return links


def _generate_touches(rng: Random) -> list[dict]:
    choice = rng.choice
    rows = (
        make_touch(
            _random_time_near(datetime.fromisoformat(choice(_ANCHOR_DATES)), rng)
            + timedelta(minutes=choice([0, 5, 10])),
            advertiser_id=choice([1, 2]),
            site_id=choice([1, 2]),
            publisher_id=choice([0, 1, 2, 99]),
            campaign_id=choice([0, 1, 2]),
            log_type=choice(["click"] * 6 + ["impression", "Click"]),
            device_type=choice(["phone", "Unknown"]),
            clicks=choice([0, 1, 10, 19, 20]),
            costs=choice([0, 0.01]),
        )
        for _ in range(600)
    )
    return [_inject_nulls(row, rng) for row in rows]


def _generate_requests(rng: Random) -> list[dict]:
    dates = [
        *_ANCHOR_DATES,
        *_ANCHOR_DATES,
        "2015-10-2",
        "2015-11-31",
        " 2015-10-01",
        "2015-10-01\n",
        "today",
        "",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(_ANCHOR_DATES),
            "advertiser_id": rng.choice([1, 2, 3, 4, None]),
            "module_name": rng.choice(["UA"] * 6 + ["LTV", "Engagement", "ua", None]),
            "start_date": rng.choice(dates),
            "end_date": rng.choice([*dates, "9999-12-31"]),
        }
        for request_id in range(150)
    ]


def _generate_exposures(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    for exposure_id in range(400):
        exposure_time = _random_time_near(
            datetime.fromisoformat(choice(_ANCHOR_DATES)), rng
        )
        row = {
            "exposure_id": exposure_id,
            "advertiser_id": choice([1, 2]),
            "publisher_id": choice([1] * 30 + _PUBLISHERS),
            "install_id_unique1": choice(
                ["clone", f"u{rng.randrange(110)}", f"u{rng.randrange(110)}"]
            ),
            "log_created": exposure_time,
            "log_received": exposure_time,
            "held_out": rng.random() < 0.4,
        }
        rows.append(_inject_nulls(row, rng, keep=("exposure_id", "log_received")))
    return rows + rows[::10]


def generate_adversarial_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables, with duplicates in every log and a third of the conversions skewed to one user."""
    rng = Random(seed)
    conversions = _generate_user_conversions("clone", 600, 0, rng)
    for user_index in range(100):
        conversions += _generate_user_conversions(
            f"u{user_index}", rng.randrange(1, 24), len(conversions), rng
        )
    logs = {
        "log_conversions": conversions,
        "log_attributions": _generate_attribution_links(conversions, rng),
        "log_attributables": _generate_touches(rng),
    }
    for rows in logs.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)

    dimension_rows = [
        {
            "id": n,
            "advertiser_id": [None, 1, 2, 1][n],
            "name": [None, "x", "x", None][n],
        }
        for n in range(4)
    ]
    export_records = make_csv_records("good", _GOOD_RECORDS * 2) + make_csv_records(
        "good_h", [_HEADER, *_GOOD_RECORDS], True
    )
    for i, record in enumerate(_BAD_RECORDS):
        export_records += make_csv_records(f"bad{i}", [record, "1"]) + make_csv_records(
            f"bad{i}_h", [_HEADER, "1", record], True
        )
    return {
        **logs,
        "export_records": export_records,
        "refresh_requests": _generate_requests(rng),
        "reengagement_exposures": _generate_exposures(rng),
        "sites": dimension_rows,
        "campaigns": dimension_rows,
        "site_events": dimension_rows,
        "publishers": [
            {
                "id": n,
                "ad_network_id": n % 3 or None,
                "name": name,
                "status": "active" if n % 3 else "Active",
            }
            for n, name in enumerate(EDGE_CASE_NAMES, start=1)
        ],
        "countries": [{"code": "A", "name": "Aland"}, {"code": "B"}],
        "regions": [{"code": "A1", "name": "North"}],
        "postal_codes": [
            {
                "postal_code": "007",
                "country_code": "A",
                "region_code": "A1",
                "latitude": 1.5,
            }
        ],
    }
