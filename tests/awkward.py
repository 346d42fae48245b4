"""A small synthetic register with malformed values, ties, duplicates and hot keys."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone

from housebook.schema import REGISTER_COLUMNS

START_TIME = datetime(2025, 3, 11, tzinfo=timezone.utc)

# Malformed and boundary values for each column.
EDGE_CASE_VALUES = {
    "house_id": [
        "0",
        "-4",
        " 12 ",
        "12.0",
        "12.7",
        "1 2",
        "1e3",
        "x",
        "2147483647",
        "2147483648",
    ],
    "latitude": ["0", "-0.0", "NaN", "55,7", "91", "-90", "inf", " 55.0 ", "5 5"],
    "longitude": ["0", "NaN", "37,1", "181", "180", "-180", "-0.005", "1e1"],
    "maintenance_year": [
        *(
            "1799",
            "1800",
            "1900",
            "1969",
            "1970",
            "2025",
            "2026",
            "1985.0",
            "+1985",
            "01985",
        ),
        *("1985\n", "1985\r\n", "1985\n\n", " 1985", "１９８５", "1985\u2028"),
    ],
    "square": [
        *(
            "60",
            "60.01",
            "0",
            "-0.0",
            "-41.5",
            "NaN",
            "Infinity",
            "-inf",
            "1 200.50",
            "1200.5",
        ),
        *(
            "1.2e3",
            ".5",
            "5.",
            "75,5",
            "1\xa0000",
            "\t88.4",
            "99 м²",
            "1e400",
            "9 999 999",
        ),
    ],
    "population": [
        "0",
        "-1",
        "-0.9",
        "12.7",
        ".7",
        "+8",
        "1 200",
        "1e3",
        "NaN",
        "3000000000",
    ],
    "region": ["СЕВЕР", "Север ", "север", "Юг  край", "\uffee", "😀"],
    "locality_name": [
        "АЛЬФА",
        " Альфа",
        "Aльфа",
        "Берёза",
        "Береза",
        "Бере\xa0за",
        "Бере за",
    ],
    "address": [
        "ул Мира д 1",
        "УЛ. МИРА, Д. 1",
        "ул. Мира, д. 1 2",
        "ул. Мира, д. 12",
        "!",
        "я",
    ],
    "full_address": [
        "без номера",
        "СЕВЕР, д. 1",
        " север ,д 1",
        "Север",
        ",",
        "Юг, 😀 7",
    ],
    "communal_service_id": ["0", "-0.0", "NaN", "101", "1 204.0", "-5"],
    "description": [
        'ЖК "Заря", корп. 1',
        "а\r\nб\n\nв",
        "а\rб",
        '"',
        "архив\\",
        "🏠",
        "конец ",
    ],
}
NULL_AND_BLANK_VALUES = [None, None, None, "", " ", "—"]

TOWNS = [
    ("Север", "Альфа", 55.0, 37.0),
    ("Север", "Бета", -33.0, -70.0),
    ("Юг", "Альфа", 0.0, 0.0),
    ("Восток", "Гамма", 65.0, 180.0),
    ("Полюс", "Дельта", 89.9995, 10.0),
]
STREETS = [
    "Мира",
    "Мора",
    "Мирна",
    "Мир",
    "Имра",
    "Миира",
    "Лесная",
    "Лесная 2",
    "😀ира",
]
EXPORT_DAYS = [date(2025, 3, day) for day in (3, 4, 5, 8, 9)]


def record(rng: random.Random) -> dict:
    region, town, latitude, longitude = rng.choices(TOWNS, [5, 2, 2, 2, 1])[0]
    jitter = rng.choice([0, 0.0004, 0.0004, 0.015])
    wrapped_longitude = (longitude + rng.uniform(-jitter, jitter) + 180) % 360 - 180
    address = f"ул. {rng.choice(STREETS)}, д. {rng.randint(1, 25)}"
    area = rng.lognormvariate(5.5, 0.6)
    fields = {
        "house_id": str(7 if rng.random() < 0.1 else rng.randint(1, 400)),
        "latitude": f"{latitude + rng.uniform(-jitter, jitter):.6f}",
        "longitude": f"{wrapped_longitude:.6f}",
        "maintenance_year": str(rng.randint(1940, 2025)),
        "square": f"{round(area, -1):,.2f}".replace(",", " "),
        "population": str(round(area / rng.uniform(20, 40))),
        "region": region,
        "locality_name": town,
        "address": address,
        "full_address": f"{region}, г. {town}, {address}",
        "communal_service_id": f"{rng.randint(100, 110)}.0",
        "description": f"Жилой дом, этажей: {rng.randint(0, 9)}, стены: кирпич.",
    }
    for name in fields:
        if rng.random() < 0.15:
            fields[name] = rng.choice(EDGE_CASE_VALUES[name] + NULL_AND_BLANK_VALUES)
    return fields


def raw_rows(rng: random.Random) -> list[dict]:
    rows = [record(rng) for _ in range(700)]
    base_row = {
        **rows[0],
        "house_id": "9",
        "maintenance_year": "1999",
        "population": "1",
    }
    base_row |= {"square": "70", "region": "Север", "full_address": "Север, д. 9"}
    edge_cases = [
        dict.fromkeys(REGISTER_COLUMNS),
        {**base_row, "description": "я🏠" * 15_000},
        {**base_row, "region": "Без площади", "square": "—"},
        {**base_row, "region": "Только NaN", "square": "NaN"},
        {**base_row, "square": "inf", "latitude": "-Infinity"},
    ]
    all_rows = [*rows, *rows[:30], *[base_row] * 300, *edge_cases]
    rng.shuffle(all_rows)
    return all_rows


def build_csv_text(
    rows: list[dict], columns=REGISTER_COLUMNS, newline="\r\n", quote_all=False
) -> str:
    def format_line(fields) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + newline

    return "".join(
        map(
            format_line,
            [columns, *([row.get(name) for name in columns] for row in rows)],
        )
    )


def encode_utf16le_with_bom(text: str) -> bytes:
    return b"\xff\xfe" + text.encode("utf-16-le", "surrogatepass")


def make_file_records(contents: list[bytes]) -> list[dict]:
    return [
        {
            "file_id": n,
            "file_name": f"{n}.csv",
            "received_at": START_TIME,
            "content": content,
        }
        for n, content in enumerate(contents, start=1)
    ]


def generate_file_rows(rng: random.Random) -> list[dict]:
    def make_csv(*args, **kwargs) -> str:
        return build_csv_text([record(rng) for _ in range(40)], *args, **kwargs)

    valid_file = encode_utf16le_with_bom(make_csv())
    return make_file_records(
        [
            valid_file,
            b"\xfe\xff" + make_csv(newline="\n").encode("utf-16-be"),
            make_csv(quote_all=True).encode("utf-16-be"),
            encode_utf16le_with_bom(
                make_csv(["line_no", *reversed(REGISTER_COLUMNS), "wear"]).rstrip(
                    "\r\n"
                )
            ),
            encode_utf16le_with_bom(
                make_csv([name for name in REGISTER_COLUMNS if name != "square"])
            ),
            encode_utf16le_with_bom(
                "\n" + make_csv() + '\r\n\n5,55.1\n""\n \n' + "1," * 14 + "\n"
            ),
            encode_utf16le_with_bom("house_id,square,region\n1,3000000000,\n+2,-1,\n"),
            encode_utf16le_with_bom(build_csv_text([])),
            valid_file,
            b"",
            b"",
            b"\xff\xfe",
            make_csv().encode("utf-16-le"),
            make_csv().encode("utf-8"),
            valid_file + b"\x00",
            encode_utf16le_with_bom(make_csv() + "\ud83d\n"),
            encode_utf16le_with_bom("id,name\n1,а\n"),
        ]
    )


def generate_export_rows(rng: random.Random) -> list[dict]:
    current = [record(rng) for _ in range(200)]
    rows = []
    for day in EXPORT_DAYS:
        for fields in rng.sample(current, 15):
            name = rng.choice(REGISTER_COLUMNS)
            fields[name] = record(rng)[name]
        snapshot = [fields for fields in current + current[:10] if rng.random() < 0.9]
        if day == EXPORT_DAYS[2]:
            snapshot = [fields for fields in snapshot if fields["region"] != "Юг"]
        if day == EXPORT_DAYS[3]:
            snapshot = [{**fields, "maintenance_year": "1985.0"} for fields in snapshot]
        rows += [{"export_date": day, **fields} for fields in snapshot]
    # Add rows with the same values per column but paired differently, and a day with no valid rows.
    for day, towns in zip(EXPORT_DAYS, ("аб", "ба")):
        for town, address in zip(towns, "12"):
            rows.append(
                {
                    "export_date": day,
                    "house_id": "900",
                    "locality_name": town,
                    "address": address,
                }
            )
    rows.append({"export_date": date(2025, 3, 1)})
    rng.shuffle(rows)
    return rows


def generate_change_rows(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(10_000), 600):
        event_time = START_TIME + timedelta(minutes=30 * rng.randint(0, 20))
        kind = rng.choices(["upsert", "delete", "UPSERT", None], [30, 5, 1, 1])[0]
        fields = record(rng)
        rows.append(
            {
                "change_id": change_id,
                "changed_at": None if rng.random() < 0.02 else event_time,
                "logged_at": event_time
                + timedelta(seconds=rng.choice([-5, 9, 3600, 3601, 400_000])),
                "change_kind": kind,
                **({"house_id": fields["house_id"]} if kind == "delete" else fields),
            }
        )
    rows += [*rng.sample(rows, 60), *[rows[0]] * 200]
    rng.shuffle(rows)
    return rows


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "houses_raw": raw_rows(rng),
        "house_files": generate_file_rows(rng),
        "house_exports": generate_export_rows(rng),
        "house_changes": generate_change_rows(rng),
        "house_addresses": [
            {"address_id": address_id, "full_address": row.get("full_address")}
            for address_id, row in enumerate(raw_rows(rng))
        ],
    }
