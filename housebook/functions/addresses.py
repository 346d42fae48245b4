"""Parse free-text Russian street addresses into their parts.

Parts are expected in the usual order: region, district, locality, street, house, building units.
They are identified by a type marker before or after the name, so commas are optional and any part
may be missing. Any text after the last parsed part is returned unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type markers: each maps a canonical spelling to its aliases.
REGION_TYPES = {
    "область": ("область", "обл"),
    "край": ("край",),
    "округ": ("округ", "окр"),
    "республика": ("республика", "респ"),
}
DISTRICT_TYPES = {"район": ("район", "р-н")}
LOCALITY_TYPES = {
    "г.": ("город", "гор", "г"),
    "с.": ("село", "с"),
    "пос.": ("поселок", "пос", "п"),
    "пгт": ("пгт",),
    "дер.": ("деревня", "дер"),
}
STREET_TYPES = {
    "ул.": ("улица", "ул"),
    "пр-т": ("проспект", "просп", "пр-кт", "пр-т"),
    "пер.": ("переулок", "пер"),
    "проезд": ("проезд", "пр-д"),
    "б-р": ("бульвар", "б-р"),
    "пл.": ("площадь", "пл"),
    "наб.": ("набережная", "наб"),
    "ш.": ("шоссе", "ш"),
}
HOUSE_TYPES = {"д.": ("дом", "д")}
BUILDING_UNIT_TYPES = {
    "корп.": ("корпус", "корп", "к"),
    "стр.": ("строение", "стр"),
    "лит.": ("литера", "лит"),
}
# A type marker that is also a common street name, as in 'Набережная ул.'.
AMBIGUOUS_STREET_TYPE = "набережная"

# Latin letters that look Cyrillic in upper or lower case, and their Cyrillic counterparts.
LATIN_HOMOGLYPHS = "abcehkmoptxy"
CYRILLIC_HOMOGLYPHS = "авсенкмортху"

MarkerAliases = Mapping[str, Sequence[str]]


def _list_aliases(*markers: MarkerAliases) -> list[str]:
    return [
        alias for marker in markers for aliases in marker.values() for alias in aliases
    ]


def _build_marker_pattern(*markers: MarkerAliases) -> str:
    return f"(?:{'|'.join(_list_aliases(*markers))})"


_WORD = "[^ ,]++"
_WORD_END = "(?![^ ,])"
_PART_END = r"(?= ?,|\z)"
_SEPARATOR = "[ ,]*+"
# Match names lazily, shortest first. The upper bound limits backtracking on any input.
_EXTRA_WORDS_QUANTIFIER = "{0,7}?"

_VALUE_SEPARATOR = "(?: ?(?=[0-9])| )"
_BUILDING_UNIT_VALUE = rf"[0-9]++(?:-?\p{{L}}{_WORD_END})?|\p{{L}}{_WORD_END}"
_ANY_BUILDING_UNIT = f"{_build_marker_pattern(BUILDING_UNIT_TYPES)}{_VALUE_SEPARATOR}(?:{_BUILDING_UNIT_VALUE})"
_BUILDING_UNIT = f"({_build_marker_pattern(BUILDING_UNIT_TYPES)}){_VALUE_SEPARATOR}({_BUILDING_UNIT_VALUE})"
_LETTER_SUFFIX = rf"(?:[ -]?(?!{_ANY_BUILDING_UNIT})\p{{L}}(?!\p{{L}}))?+"
_HOUSE_NUMBER = rf"[0-9]++{_LETTER_SUFFIX}(?:/[0-9]++{_LETTER_SUFFIX})?+(?={_WORD_END}|{_ANY_BUILDING_UNIT})"
_HOUSE_MARKER = rf"{_build_marker_pattern(HOUSE_TYPES)} ?(?=[0-9])"
# A bare number is the house number unless a house marker follows, as in 'ул. Дивизии 50 лет д. 5'.
_HOUSE_START = (
    rf"(?:{_HOUSE_MARKER}|(?={_HOUSE_NUMBER})(?![^,]{{0,80}} {_HOUSE_MARKER}))"
)

_PLACE_TYPE = (
    _build_marker_pattern(REGION_TYPES, DISTRICT_TYPES, LOCALITY_TYPES, STREET_TYPES)
    + _WORD_END
)
_PLACE_WORD = f"(?!{_PLACE_TYPE}|{_HOUSE_START}){_WORD}"
_PLACE_NAME = f"{_PLACE_WORD}(?: {_PLACE_WORD}){_EXTRA_WORDS_QUANTIFIER}"
# An adjective ending signals a multi-word town name, as in 'с. Новые Горки Садовая ул.'.
_TOWN_NAME = f"(?:{_PLACE_WORD}(?<=ое|ее|ые|ие|ая|яя|ый|ий) )?{_PLACE_NAME}"

_NOT_STREET_TYPE = f"(?:(?={AMBIGUOUS_STREET_TYPE})|(?!{_build_marker_pattern(STREET_TYPES)}{_WORD_END}))"
_STREET_NAME = f"(?!{_HOUSE_MARKER}){_NOT_STREET_TYPE}{_WORD}(?: (?!{_HOUSE_START}){_WORD}){_EXTRA_WORDS_QUANTIFIER}"
_UNMARKED_STREET = f"(?:(?={AMBIGUOUS_STREET_TYPE})|(?!{_PLACE_TYPE})){_STREET_NAME}"


def _build_marked_name_pattern(
    markers: MarkerAliases, name: str, leading_name: str | None = None
) -> str:
    """Build a regex for a name preceded or followed by one of the markers."""
    return f"{_build_marker_pattern(markers)} {name}|{leading_name or name} {_build_marker_pattern(markers)}{_WORD_END}"


def _build_unmarked_name_pattern(*next_markers: MarkerAliases) -> str:
    """Build a regex for an unmarked name followed by a comma or a later part's marker."""
    return f"{_PLACE_NAME}(?= ?,| {_build_marker_pattern(*next_markers)} )"


# Each part is optional and is one capturing group of the address pattern, in this order.
_PART_PATTERNS = {
    "region": f"({_build_marked_name_pattern(REGION_TYPES, _PLACE_NAME)}|{_build_unmarked_name_pattern(DISTRICT_TYPES, LOCALITY_TYPES)})",
    "district": f"({_build_marked_name_pattern(DISTRICT_TYPES, _PLACE_NAME)})",
    "locality": f"({_build_marked_name_pattern(LOCALITY_TYPES, _TOWN_NAME, _PLACE_NAME)}|{_build_unmarked_name_pattern(STREET_TYPES)})",
    "street": (
        f"({_build_marked_name_pattern(STREET_TYPES, _STREET_NAME, _UNMARKED_STREET)}|{_UNMARKED_STREET}(?={_SEPARATOR}{_HOUSE_START}))"
    ),
}
_CAPTURE_GROUPS = (*_PART_PATTERNS, "house", "wings", "unparsed")
_ADDRESS_PATTERN = (
    rf"(?s)\A(?:{_SEPARATOR}[0-9]{{6}}{_WORD_END})?+"
    + "".join(f"(?:{_SEPARATOR}{part})?" for part in _PART_PATTERNS.values())
    # Without a house number, the parts must end at a comma or end of input, or nothing is parsed.
    + rf"(?:{_SEPARATOR}{_HOUSE_START}({_HOUSE_NUMBER})((?:{_SEPARATOR}{_ANY_BUILDING_UNIT})*+)|{_PART_END}|\A)"
    + rf"{_SEPARATOR}(.*)"
)


def normalize_address_text(text: Column) -> Column:
    """Lowercase, replace ё with е, and collapse runs of dots and whitespace to one space."""
    lowered = F.replace(F.lower(text), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(lowered, r"[.\s\xA0]++", " "))


def replace_homoglyphs(text: Column) -> Column:
    """Replace Latin homoglyphs with Cyrillic if the normalized text has mixed-script words."""
    is_mixed_script = text.rlike(r"[a-z](?:[а-я]|(?<=[а-я0-9].))")
    return F.when(
        is_mixed_script, F.translate(text, LATIN_HOMOGLYPHS, CYRILLIC_HOMOGLYPHS)
    ).otherwise(text)


def split(text: Column) -> Column:
    """Split a normalized address with one regex match, for ``standardize_address_parts``."""
    replacement = "\t".join(f"${group}" for group in range(1, len(_CAPTURE_GROUPS) + 1))
    return F.split(F.regexp_replace(text, _ADDRESS_PATTERN, replacement), "\t")


def _standardize_marker(word: Column, markers: MarkerAliases) -> Column:
    return F.coalesce(
        *(
            F.when(word.isin(*aliases), canonical)
            for canonical, aliases in markers.items()
        )
    )


def proper_name(name: Column) -> Column:
    """Title-case a normalized name, or return null if it has no letters or digits."""
    return F.when(name.rlike(r"[\p{L}0-9]"), F.initcap(name))


def _split_type_and_name(part: Column, markers: MarkerAliases) -> tuple[Column, Column]:
    """Split a part into its canonical type marker (leading or trailing; null if none) and name."""
    first_word = F.substring_index(part, " ", 1)
    last_word = F.substring_index(part, " ", -1)
    aliases = _list_aliases(markers)
    is_multiword = part.contains(" ")
    has_suffix = is_multiword & last_word.isin(*aliases)
    has_prefix = (
        is_multiword
        & first_word.isin(*aliases)
        & ~(has_suffix & (first_word == AMBIGUOUS_STREET_TYPE))
    )
    name = (
        F.when(has_prefix, F.substr(part, F.length(first_word) + 2))
        .when(has_suffix, F.left(part, F.length(part) - F.length(last_word) - 1))
        .otherwise(part)
    )
    return _standardize_marker(
        F.when(has_prefix, first_word).when(has_suffix, last_word), markers
    ), proper_name(name)


def region_name(part: Column) -> Column:
    """Format a normalized region in canonical form: 'Лесная область', but 'Республика Озерная'."""
    region_type, name = _split_type_and_name(part, REGION_TYPES)
    return F.when(
        region_type == "республика", F.concat(F.lit("Республика "), name)
    ).otherwise(
        F.concat(name, F.coalesce(F.concat(F.lit(" "), region_type), F.lit("")))
    )


def _standardize_building_units(units: Column) -> Column:
    unit_types, values = (
        F.regexp_extract_all(units, F.lit(_BUILDING_UNIT), group) for group in (1, 2)
    )

    def format_unit(unit_type: Column, value: Column) -> Column:
        return F.concat_ws(
            " ",
            _standardize_marker(unit_type, BUILDING_UNIT_TYPES),
            F.replace(value, F.lit("-")),
        )

    return F.when(
        units.isNotNull(),
        F.array_join(F.zip_with(unit_types, values, format_unit), " "),
    )


def standardize_address_parts(raw_parts: Column) -> dict[str, Column]:
    """Return the parts of a split address in canonical form. Missing parts are null."""
    groups = {
        name: F.nullif(raw_parts[index], F.lit(""))
        for index, name in enumerate(_CAPTURE_GROUPS)
    }
    locality_type, locality_name = _split_type_and_name(
        groups["locality"], LOCALITY_TYPES
    )
    street_type, street = _split_type_and_name(groups["street"], STREET_TYPES)
    return {
        "region": region_name(groups["region"]),
        "district": _split_type_and_name(groups["district"], DISTRICT_TYPES)[1],
        "locality_type": locality_type,
        "locality_name": locality_name,
        "street_type": street_type,
        "street": street,
        "house": F.replace(F.replace(groups["house"], F.lit(" ")), F.lit("-")),
        "wing": _standardize_building_units(groups["wings"]),
        "unparsed": F.when(
            groups["unparsed"].rlike(r"[\p{L}\p{N}]"), groups["unparsed"]
        ),
    }
