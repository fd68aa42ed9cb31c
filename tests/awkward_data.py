"""Generate small tables that cover the edge cases the schemas allow.

All data is synthetic, and much of the text is deliberately malformed. One pooled number is a hot key with a third of
the rows, and one record and one log each have hundreds of duplicates.
"""

import math
import random
from datetime import datetime, timedelta

from celltrail.sources.schemas import RECORD_COLUMNS
from tests.support import record

POOLED_SUBSCRIBER = "pooled"
SUBSCRIBERS = [
    *(f"person{i}" for i in range(24)),
    "Person1",
    " padded ",
    "",
    "naïve",
    "😀",
    "￮",
]
TOWNS = [
    (46.0, 2.0),
    (46.5, 2.5),
    (44.0, -1.0),
    (48.8, 7.0),
    (-21.3, 55.4),
    (0.0005, -0.0005),
]
OFFICES = [
    (46.2, 2.2),
    (46.2, 2.2),
    (44, -1),
    (44.3, -1.3),
    (48, 6),
    (10, 10),
    (-80, -170),
    (89, 2),
]
START = datetime(2018, 12, 17)

EDGE_CASE_VALUES = {
    "hash_number_a": [None],
    "hash_tariff": [None, "", "￮", "😀"],
    "network_service_direction": [
        None,
        "",
        "INCOMING",
        "outgoing",
        "Incoming ",
        "Forwarded",
        "İncoming",
        "ıncoming",
    ],
    "event_start_date": [
        *(
            None,
            "",
            ".",
            "07JAN19",
            "7JAN19:10:03:59",
            " 08JAN19:14:22:10",
            "08JAN19:14:22:10\n",
            "08ſEP19:14:22:10",
        ),
        *(
            "29FEB19:10:00:00",
            "00JAN19:10:00:00",
            "08JAN19:24:00:00",
            "08JAN19:23:59:60",
            "08ANF19:10:00:00",
        ),
        *(
            "29FEB16:10:00:00",
            "31dec18:23:59:59",
            "01Jan19:00:00:00",
            "10MAR19:02:30:00",
            "04NOV18:01:30:00",
        ),
        *(
            "08JAN18:10:00:00",
            "01JAN21:10:00:00",
            "31DEC99:23:59:59",
            "03JAN00:00:00:00",
        ),
    ],
    "lat": [
        None,
        "",
        "46",
        "46.",
        ".5",
        " 46.5",
        "46.5\n",
        "4.6E1",
        "NaN",
        "４６.５",
        "+46,50",
        "-0.0",
        "90.0",
        "90.1",
    ],
    "lon": [
        None,
        "n/a",
        "2",
        "1.2,5",
        "2,500",
        "0.0",
        "-180.0",
        "180.0",
        "-999.0",
        "0.00001",
    ],
    "cost": [None, "", "-2,5", "3.", "1e3", "+7"],
    "hash_number_b": [None, "", POOLED_SUBSCRIBER],
    "call_duration_minutes": [None, "0,25", "long"],
    "data_volume_mb": [None, "12", " 1"],
    "device_type": [None, ""],
    "phone_price_category": [None, "", "4", "4 ", "04", "4.0", "n/a", "1234567890"],
    "interest_1": [
        None,
        "",
        " ",
        "news, local",
        'the "slow" life',
        "tv\\radio",
        "ends in \\",
        '\\"',
        "a,\\",
        '""',
    ],
    "interest_5": ["将棋", "#tag", "two\nlines", "x\\\\y, z", "long, " * 900],
}


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        subscriber = (
            POOLED_SUBSCRIBER if rng.random() < 1 / 3 else rng.choice(SUBSCRIBERS)
        )
        town = rng.choice(
            TOWNS
            if subscriber == POOLED_SUBSCRIBER
            else TOWNS[len(subscriber) % 4 :][:2]
        )
        lat, lon = (
            degrees
            + rng.randrange(6 if subscriber == POOLED_SUBSCRIBER else 2)
            * rng.choice([0.013, 0.031])
            for degrees in town
        )
        event_time = START + timedelta(
            days=rng.randrange(90), hours=rng.choice([2, 9, 17, 22])
        )
        event_time += timedelta(seconds=rng.randrange(4) * 150)
        row = record(
            subscriber,
            event_time,
            lat,
            lon,
            network_service_direction=rng.choice(["Incoming", "Outgoing"]),
        )
        row |= {
            "hash_tariff": rng.choice("abc"),
            "hash_number_b": rng.choice(SUBSCRIBERS),
            "cost": "0.35",
        }
        row |= {
            "device_type": rng.choice(["phone", "modem"]),
            "interest_2": rng.choice(["Music", "music"]),
        }
        rows.append(
            row
            | {
                column: rng.choice(values)
                for column, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.08
            }
        )
    return rows


def _generate_call_records(rng: random.Random) -> list[dict]:
    rows = _generate_records(rng, 2000)
    rows += (
        rng.sample(rows, 50)
        + [record(POOLED_SUBSCRIBER, "2019-01-15 12:00:00", 44.25, -1.25)] * 300
    )
    rows += [
        row | {"event_start_date": None}
        for row in rows[:400]
        if row["hash_number_a"] == POOLED_SUBSCRIBER
    ]
    visits = [(START + timedelta(weeks=n), 45 + n * n / 7, 3 - n / 3) for n in range(7)]
    rows += [
        record(f"places{n_locations}", *visit)
        for n_locations in range(1, 8)
        for visit in visits[:n_locations]
    ]
    rows += [record(f"twin{i}", "2019-02-05 10:00:00") for i in range(60)]
    return rng.sample(rows, len(rows))


def _generate_late_records(
    rng: random.Random, existing_records: list[dict]
) -> list[dict]:
    new_records = _generate_records(rng, 300)
    rows = []
    for i, delivered_at in enumerate(
        ["2019-01-14 04:00:00", "2019-03-10 02:30:00", "2019-03-10 02:30:00.5"]
    ):
        event_times = [START + timedelta(hours=i, minutes=n) for n in range(90)]
        new_subscriber_records = [
            record("newcomer", event_time, *rng.choice(TOWNS))
            for event_time in event_times
        ]
        delivery = (
            rng.choices(new_records, k=150)
            + rng.sample(existing_records, 40)
            + new_subscriber_records
        )
        rows += [
            row | {"delivered_at": datetime.fromisoformat(delivered_at)}
            for row in delivery
        ]
    return [*rows, {"delivered_at": datetime(2019, 4, 1)}]


def _generate_call_files(rng: random.Random) -> list[dict]:
    header = ",".join(RECORD_COLUMNS)
    fields = [
        "",
        "plain",
        " padded ",
        "back\\slash",
        '""',
        '"a,b"',
        '"say \\"hi\\""',
        '"\\\\"',
        '"将棋"',
        "4,5",
    ]
    malformed_fields = [
        '"cut',
        'mid"quote',
        '"a"b',
        '"bad \\escape"',
        '"a""b"',
        '"open\\"',
        ' "padded"',
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([1, 5, 19, 20, 21, 25])))
        for _ in range(120)
    ]
    lines += [f"x,{field},y" for field in malformed_fields] + [
        "",
        " ",
        ",",
        header,
        '"' + 'long \\" ' * 5000 + '"',
    ]
    files = {
        "mixed_case.csv": [header.title(), *lines],
        "quoted.csv": ['"' + header.replace(",", '","') + '"', *lines[:5], *lines[:5]],
        "swapped.csv": [header.replace("lat,lon", "lon,lat"), *lines[:3]],
        "header_only.csv": [header],
        "empty_header.csv": ["", *lines[:2]],
        "broken_header.csv": ['"cut', *lines[:2]],
    }
    rows = [
        {"file_name": file_name, "line_no": 3 * i - 7, "line": line}
        for file_name, file_lines in files.items()
        for i, line in enumerate(file_lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_app_logs(rng: random.Random) -> list[dict]:
    apps = [
        None,
        "",
        " ",
        "maps",
        "Maps",
        "café",
        "café",
        "😀",
        "￮",
        *(f"app{n}" for n in range(70)),
    ]
    edge_cases = {
        "hash_number_a": [None],
        "logged_at": [None],
        "lat": [None, math.nan, -999.0, 90.0],
        "lon": [None, 180.5],
    }
    offsets = [0, 0.25, 299.999999, 300, 300.5, 600]
    rows = []
    for _ in range(2700):
        subscriber = (
            POOLED_SUBSCRIBER if rng.random() < 1 / 3 else rng.choice(SUBSCRIBERS)
        )
        town = rng.choice(
            TOWNS
            if subscriber == POOLED_SUBSCRIBER
            else TOWNS[len(subscriber) % 4 :][:2]
        )
        lat, lon = (
            round(
                rng.gauss(
                    degrees, 0.0012 if subscriber == POOLED_SUBSCRIBER else 0.0005
                ),
                5,
            )
            for degrees in town
        )
        logged_at = datetime(2019, 3, 9, 2) + timedelta(
            hours=rng.randrange(12) * 12, seconds=rng.choice(offsets)
        )
        row = {
            "hash_number_a": subscriber,
            "logged_at": logged_at,
            "app_name": rng.choice(apps),
            "lat": lat,
            "lon": lon,
        }
        rows.append(
            row
            | {
                column: rng.choice(values)
                for column, values in edge_cases.items()
                if rng.random() < 0.04
            }
        )
    hours = [START + timedelta(hours=n) for n in range(70)]
    rows += [
        {"hash_number_a": "still", "logged_at": hour, "lat": 0.1, "lon": 0.7}
        for hour in hours
    ]
    rows += [
        {
            "hash_number_a": "road",
            "lat": 1.0 + n // 3 * 0.001,
            "lon": 0.1 - n // 3 * 0.001,
        }
        for n in range(900)
    ]
    rows += [{"hash_number_a": "indoors", "app_name": "maps"}] * 50
    rows += [{"hash_number_a": "once", "lat": 1.0, "lon": 1.0}]
    rows = [
        row | {"log_id": i - 100} for i, row in enumerate(rng.sample(rows, len(rows)))
    ]
    duplicate_log = next(
        row
        for row in rows
        if row["hash_number_a"] == POOLED_SUBSCRIBER
        and all(row.values())
        and abs(row["lat"]) < 90
    )
    rows += rng.sample(rows, 100) + [duplicate_log] * 300
    return rng.sample(rows, len(rows))


def _generate_label_lines() -> list[dict]:
    lines = [
        f"{subscriber}|{i % 2}"
        for i, subscriber in enumerate(
            ["still", POOLED_SUBSCRIBER, "indoors", *SUBSCRIBERS, "unknown"]
        )
    ]
    lines += [
        " person2 | 1 ",
        "person3|1",
        "person3|0",
        "\tperson4|1",
        "person5|1|x",
        "person6,1",
        "person7|yes",
    ]
    lines += [
        "",
        "|",
        "|1",
        "person8|",
        "person9|01",
        '"person10"|1',
        *[f"{POOLED_SUBSCRIBER}|1"] * 100,
    ]
    return [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    def generate_vector(mean: float) -> list[float]:
        return [rng.gauss(mean, 0.1) for _ in range(64)]

    duplicate_vector = generate_vector(0)
    zeros = [0.0] * 63
    rows = (
        [(0, generate_vector(i % 4)) for i in range(130)]
        + [(1, generate_vector(0)) for _ in range(9)]
        + [(2, duplicate_vector)] * 4
    )
    rows += [
        (None, duplicate_vector),
        (3, None),
        (3, []),
        (1, zeros),
        *((1, [invalid, *zeros]) for invalid in (None, math.nan, math.inf)),
    ]
    return [
        {"vec_id": vec_id, "label": label, "embedding": embedding}
        for vec_id, (label, embedding) in enumerate(rows)
    ]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    call_records = _generate_call_records(rng)
    return {
        "call_records": call_records,
        "late_records": _generate_late_records(rng, call_records),
        "call_files": _generate_call_files(rng),
        "app_logs": _generate_app_logs(rng),
        "label_lines": _generate_label_lines(),
        "service_areas": [
            {"area_id": 50 - 3 * n, "lat": lat, "lon": lon}
            for n, (lat, lon) in enumerate(OFFICES)
        ],
        "embeddings": _generate_embeddings(rng),
    }
