"""Tests for address parsing and matching. All addresses and typos are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from housebook.catalog import QUERIES
from housebook.operators import matching
from housebook.operators.descriptions import extract_description_attributes
from housebook.operators.matching import match_addresses
from housebook.operators.spelling import canonical_addresses, split_addresses
from tests.support import create_df, make_house, to_tuples

CANONICAL_ADDRESS = "Лесная область, г. Березов, ул. Мира, д. 12а корп. 2"
ADDRESS_VARIANTS = [
    CANONICAL_ADDRESS,
    "ЛЕСНАЯ ОБЛАСТЬ, Г. БЕРЁЗОВ, УЛ. МИРА, Д. 12А КОРП. 2",
    " Лесная  обл. ,  город Березов,  улица Мира, дом 12-а, корпус 2 ",
    "Лесная область г.Березов ул.Мира д.12а корп.2",
    "123456, Лесная область, г.\xa0Бepeзов, ул. Mиpa, 12a к2",
]
# Input address -> region|district|town type|town|street type|street|house|wings|remaining text.
EXPECTED_ADDRESS_PARTS = {
    "Южный край, с. Новые Горки, пр-кт 8 Марта, д. 7/1 стр. 3": (
        "Южный край||с.|Новые Горки|пр-т|8 Марта|7/1|стр. 3|"
    ),
    "Республика Озерная, Тихое, Садовая 5к1": "Республика Озерная|||Тихое||Садовая|5|корп. 1|",
    "г. Березов, пер. С. Разина, д. 1, кв. 4": "||г.|Березов|пер.|С Разина|1||кв 4",
    "Южный край, дер. Тихая, д. 3": "Южный край||дер.|Тихая|||3||",
    "ул. Мира, д. 3": "||||ул.|Мира|3||",
    "ул. Мира, д. 5 корп. 2 стр. 1": "||||ул.|Мира|5|корп. 2 стр. 1|",
    "ул. Мира, д. 5, корпус 2, строение 3": "||||ул.|Мира|5|корп. 2 стр. 3|",
    "ул. Мира, д. 5 корп. А": "||||ул.|Мира|5|корп. а|",
    "ул. Мира, д. 21 Б кв. 7": "||||ул.|Мира|21б||кв 7",
    "Лесная область, Ивановский район, с. Тихое, ул. Мира, д. 5": (
        "Лесная область|Ивановский|с.|Тихое|ул.|Мира|5||"
    ),
    "обл Лесная р-н Ивановский Тихое село Садовая ул 5 вход со двора": (
        "Лесная область|Ивановский|с.|Тихое|ул.|Садовая|5||вход со двора"
    ),
    "Респ. Озерная, г. Березов, Ленинский проспект, 9б": (
        "Республика Озерная||г.|Березов|пр-т|Ленинский|9б||"
    ),
    "Озерная респ с Новые Горки Братьев Петровых ул д 1": (
        "Республика Озерная||с.|Новые Горки|ул.|Братьев Петровых|1||"
    ),
    "Березов г., Набережная ул., д. 2": "||г.|Березов|ул.|Набережная|2||",
    "г. Березов ул. Дивизии 50 лет д. 2": "||г.|Березов|ул.|Дивизии 50 Лет|2||",
    "Южный край, г. Березов, ул. Мира, звонить заранее": (
        "Южный край||г.|Березов|ул.|Мира|||звонить заранее"
    ),
    "адрес уточняется": "||||||||адрес уточняется",
}


def count_by_canonical_address(spark, rows):
    return (
        canonical_addresses(create_df(spark, rows)).groupBy("canonical_address").count()
    )


def test_address_variants_normalize_to_one_canonical_address(spark):
    rows = [make_house(full_address=text) for text in ADDRESS_VARIANTS]
    assert to_tuples(count_by_canonical_address(spark, rows)) == [
        (CANONICAL_ADDRESS, len(ADDRESS_VARIANTS))
    ]


def test_parses_long_unlabelled_and_missing_address_parts(spark):
    parts_df = split_addresses(
        create_df(spark, [{"full_address": text} for text in EXPECTED_ADDRESS_PARTS])
    )
    assert {
        text: "|".join(p or "" for p in parts)
        for _, text, *parts in to_tuples(parts_df)
    } == EXPECTED_ADDRESS_PARTS


def test_distinct_addresses_have_distinct_canonical_forms(spark):
    assert count_by_canonical_address(
        spark, [{"full_address": text} for text in EXPECTED_ADDRESS_PARTS]
    ).count() == len(EXPECTED_ADDRESS_PARTS)


def test_missing_address_parts_fall_back_to_separate_columns(spark):
    rows = [
        make_house(full_address="—"),
        make_house(full_address=None, region=None),
        {},
    ]
    rows.append(make_house(full_address="ул. Мира, д. 1", region="СЕВЕР "))
    expected = {"Север, Альфа, ул. Мира, д. 1": 2, "Альфа, ул. Мира, д. 1": 1, None: 1}
    assert dict(to_tuples(count_by_canonical_address(spark, rows))) == expected


def test_corrects_only_rare_spellings_of_a_common_street_in_the_same_town(spark):
    counts = {
        ("А", "Лесная"): 8,
        ("А", "Лесая"): 1,
        ("А", "Лосная"): 3,
        ("Б", "Лесая"): 1,
    }
    rows = [
        {"full_address": f"г. {town}льфа, ул. {street}, д. 1"}
        for (town, street), count in counts.items()
        for _ in range(count)
    ]
    assert dict(to_tuples(count_by_canonical_address(spark, rows))) == {
        "г. Альфа, ул. Лесная, д. 1": 9,
        "г. Альфа, ул. Лосная, д. 1": 3,
        "г. Бльфа, ул. Лесая, д. 1": 1,
    }


def test_parses_over_99_percent_of_register_addresses(spark, register_dir):
    addresses_df = QUERIES["canonical_addresses"](spark, register_dir)
    required_columns = ["region", "locality_name", "street_type", "street", "house"]
    assert (
        addresses_df.dropna(subset=required_columns).count()
        > 0.99 * addresses_df.count()
    )
    assert addresses_df.select(F.count_distinct("region")).first()[0] <= 60


def test_canonicalization_preserves_row_count_for_edge_cases(
    spark, awkward_dir, empty_dir
):
    row_count = spark.read.parquet(f"{awkward_dir}/houses_raw.parquet").count()
    assert QUERIES["canonical_addresses"](spark, awkward_dir).count() == row_count
    assert QUERIES["canonical_addresses"](spark, empty_dir).count() == 0


def test_input_addresses_match_exactly_or_within_one_edit(spark):
    town = "Лесная область, г. Березов"
    register = [
        ("7", "Мира, д. 1"),
        ("7", "Мира, д. 1"),
        ("3", "МИРА, дом 1"),
        ("0", "Мира, д. 2"),
    ]
    register += [("8", "Мора, д. 1"), ("3", "Мара, д. 1"), ("9", "Мира, д. 1 корп. 2")]
    raw_df = create_df(
        spark,
        [{"house_id": i, "full_address": f"{town}, ул. {a}"} for i, a in register],
    )
    expected = {
        "обл. Лесная, Южный р-н, Березов город, Мира улица, 1, кв. 5": ("exact", 2, 3),
        f"{town}, ул. Мира, д. 1 корпус 2": ("exact", 1, 9),
        f"{town}, ул. Мура, д. 1": ("slip", 3, 3),
        f"{town}, ул. Морра, д. 1": ("slip", 1, 8),
        f"{town}, ул. Мир, д. 1": ("slip", 2, 3),
        f"{town}, ул. Имра, д. 1": ("unknown", 0, None),
        f"{town}, пер. Мира, д. 1": ("unknown", 0, None),
        f"{town}, ул. Мира, д. 2": ("unknown", 0, None),
        f"{town}, ул. Мира": ("incomplete", 0, None),
        "г. Березов, ул. Мира, д. 1": ("incomplete", 0, None),
        None: ("incomplete", 0, None),
    }
    rows = [
        {"address_id": n, "full_address": text}
        for n, text in enumerate([*expected] * 2)
    ]
    actual = to_tuples(
        match_addresses(create_df(spark, rows, "house_addresses"), raw_df)
    )
    assert sorted(actual) == [
        (*row.values(), *expected[row["full_address"]]) for row in rows
    ]


def test_fuzzy_matching_generates_deletion_variants_once_per_street(spark, monkeypatch):
    def format_address(street: str, number: int, town: str = "Березов") -> str:
        return f"Лесная область, г. {town}, ул. {street}, д. {number}"

    register = {n: format_address("Садовая", n) for n in range(1, 201)}
    register |= {
        201: format_address("Садовоя", 1),
        202: format_address("Садовая", 300, "Дубов"),
    }
    expected = {format_address("Садовоя", n): ("slip", 1, n) for n in range(2, 201)}
    expected[format_address("Садовоя", 1)] = ("exact", 1, 201)
    expected[format_address("Садовоя", 300)] = ("unknown", 0, None)
    raw_df = create_df(
        spark, [{"house_id": str(n), "full_address": a} for n, a in register.items()]
    )
    rows = [{"address_id": n, "full_address": text} for n, text in enumerate(expected)]
    variant_dfs = []
    with_remainders = matching._with_remainders

    def capture_variants(streets_df):
        variant_dfs.append(with_remainders(streets_df))
        return variant_dfs[-1]

    monkeypatch.setattr(matching, "_with_remainders", capture_variants)
    actual = to_tuples(
        match_addresses(create_df(spark, rows, "house_addresses"), raw_df)
    )
    assert sorted(actual) == [
        (*row.values(), *expected[row["full_address"]]) for row in rows
    ]
    # One input street and three register streets, each with its full name and seven deletions.
    assert sum(df.count() for df in variant_dfs) == 4 * 8


def test_most_input_addresses_match_a_building(spark, register_dir, empty_dir):
    matched_df = QUERIES["match_addresses"](spark, register_dir)
    outcome_counts = dict(to_tuples(matched_df.groupBy("outcome").count()))
    total = sum(outcome_counts.values())
    assert (
        outcome_counts["exact"] > 0.6 * total and outcome_counts["slip"] > 0.04 * total
    )
    assert outcome_counts["incomplete"] < 0.05 * total
    assert QUERIES["match_addresses"](spark, empty_dir).count() == 0


# Pattern for a well-formed register address, and expansions of its type abbreviations.
ADDRESS_PATTERN = re.compile(
    r"(\w+ (?:область|край|округ)), (г\.|с\.) (\w+), (ул\.|пер\.) (\w+), д\. (\S+)( корп\. \d+)?"
)
ABBREVIATION_EXPANSIONS = {
    "г.": "город",
    "с.": "село",
    "ул.": "улица",
    "пер.": "переулок",
}


def generate_address_variant(
    rng, region, town_type, town, street_type, street, number, wing
) -> str:
    def format_part(abbreviation: str, name: str) -> str:
        return " ".join(
            rng.sample(
                [
                    rng.choice([abbreviation, ABBREVIATION_EXPANSIONS[abbreviation]]),
                    name,
                ],
                2,
            )
        )

    parts = [
        rng.choice(["", "", "203188"]),
        region.replace("область", rng.choice(["область", "обл.", "обл"])),
        rng.choice(["", "", "Южный р-н"]),
        format_part(town_type, town),
        format_part(street_type, street),
        number and rng.choice(["д. ", "дом ", "д.\xa0", ""]) + number,
        wing.strip().replace("корп.", rng.choice(["корп.", "корпус"])),
        rng.choice(["", "", "кв. 5"]),
    ]
    text = rng.choice([", ", ", ", ",", " "]).join(filter(None, parts))
    return rng.choice([str, str, str.lower, str.upper])(text)


def is_one_edit_apart(left: str, right: str) -> bool:
    deletions = [
        [text[:i] + text[i + 1 :] for i in range(len(text))] for text in (left, right)
    ]
    return (
        left in deletions[1]
        or right in deletions[0]
        or any(a == b for a, b in zip(*deletions))
    )


def test_match_accuracy_is_at_least_97_percent_per_outcome(spark, register_dir):
    addresses = pq.read_table(f"{register_dir}/houses_raw.parquet")[
        "full_address"
    ].to_pylist()
    regex_matches = (
        ADDRESS_PATTERN.fullmatch((text or "").replace("ё", "е")) for text in addresses
    )
    valid_matches = [
        match
        for match in regex_matches
        if match and not re.search("[A-Za-z]", match[0])
    ]
    streets_by_key = defaultdict(list)
    for house_id, match in enumerate(valid_matches, start=1):
        region, _, town, street_type, street, *house_parts = map(
            str.lower, match.groups("")
        )
        streets_by_key[region, town, street_type, *house_parts].append(
            (street, house_id)
        )

    rng = random.Random(0)
    input_rows = []
    expected = []
    for match in rng.sample(valid_matches, 2000):
        parts = list(match.groups(""))
        mutations = [
            (0, parts[0]),
            (4, parts[4][:3] + "щ" + parts[4][4:]),
            (5, "9999"),
            (0, ""),
        ]
        part_index, parts[part_index] = rng.choice(mutations)
        region, _, town, street_type, street, *house_parts = map(str.lower, parts)
        candidates = streets_by_key[region, town, street_type, *house_parts]
        exact_ids = [n for name, n in candidates if name == street]
        ids = exact_ids or [
            n for name, n in candidates if is_one_edit_apart(name, street)
        ]
        outcome = (
            "exact"
            if exact_ids
            else "slip" if ids else "unknown" if region else "incomplete"
        )
        input_rows.append(
            {
                "address_id": len(input_rows),
                "full_address": generate_address_variant(rng, *parts),
            }
        )
        expected.append((outcome, len(ids), min(ids, default=None)))

    register = (
        {"house_id": str(n), "full_address": m[0]}
        for n, m in enumerate(valid_matches, start=1)
    )
    matched_df = match_addresses(
        create_df(spark, input_rows, "house_addresses"), create_df(spark, register)
    )
    correct_counts = Counter(
        row[2] for row in to_tuples(matched_df) if row[2:] == expected[row[0]]
    )
    totals = Counter(outcome for outcome, *_ in expected)
    assert len(totals) == 4 and all(
        correct_counts[outcome] >= 0.97 * totals[outcome] for outcome in totals
    ), correct_counts


def test_extracts_attributes_from_first_label_at_word_boundary(spark):
    expected = {
        'ЭТАЖЕЙ:\xa0 05, подъездов:2x. Стены: Ж/Б Панель \t, жк "Заря, 2"': (
            5,
            2,
            "ж/б панель",
            "Заря, 2",
        ),
        "полуэтажей: 1, 𝐀этажей: 2, 1этажей: 3": (3, None, None, None),
        'этажей: нет, этажей: 4, подъездов: 2147483648, стены: .ЖК Заря, ЖК "Закат"': (
            None,
        )
        * 4,
        'стены: кирпич\r\nЖК"не закрыто': (None, None, "кирпич", None),
        None: (None,) * 4,
    }
    df = create_df(
        spark, [{"full_address": text, "description": text} for text in expected]
    )
    assert {
        row[1]: row[2:] for row in to_tuples(extract_description_attributes(df))
    } == expected
