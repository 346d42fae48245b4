"""Apply the corrections suggested by data quality checks to a register export.

Every correction is derived from the uncorrected rows, so none depends on another row's correction
or on row order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.repairs import repaired_count, repaired_number, repaired_year
from housebook.operators.cleaning import is_complete, known_year, parsed
from housebook.operators.duplicates import has_usable_id, record_sort_key
from housebook.operators.joins import join_lookup, join_materialized
from housebook.operators.spelling import (
    count_spellings,
    build_region_lookup,
    leading_address_name,
    find_name_variants,
)
from housebook.schema import REGISTER_COLUMNS, REQUIRED_COLUMNS
from housebook.sources.scratch import materialize

_REPAIR_FUNCTIONS = {
    "latitude": repaired_number,
    "longitude": repaired_number,
    "maintenance_year": repaired_year,
    "square": repaired_number,
    "population": repaired_count,
}
_PLACE_COLUMNS = ("region", "locality_name")


@dataclass(frozen=True)
class CorrectedRegister:
    """The corrected ``register``, its correction ``log`` and the rejected rows (``set_aside``).

    ``raw_rows`` is the export's row count before any joins or filtering.
    """

    register: DataFrame
    log: DataFrame
    set_aside: DataFrame
    raw_rows: int


def _parse_column(column: str) -> Column:
    return known_year() if column == "maintenance_year" else parsed(column)


def _parse_or_repair(column: str) -> Column:
    return F.coalesce(_parse_column(column), _REPAIR_FUNCTIONS[column](F.col(column)))


def _with_known_region(raw: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Add ``known_region``: the row's region, falling back to the one that starts its full address."""
    keyed = raw.withColumn(
        "name", F.when(F.col("region").isNull(), leading_address_name())
    )
    joined = join_lookup(keyed, region_lookup, ["name"], "left")
    return joined.withColumn("known_region", F.coalesce("region", "recovered_region"))


def _select_best_records(candidates: DataFrame) -> DataFrame:
    """Keep the best raw row per id, using an aggregate to combine duplicates before the shuffle."""
    sort_key = record_sort_key(
        _parse_or_repair("maintenance_year"), _parse_or_repair("square")
    )
    best = F.min(F.struct(sort_key.alias("raw"), "known_region")).alias("best")
    best_records = candidates.groupBy(parsed("house_id")).agg(
        best, F.count("*").alias("source_rows")
    )
    raw_columns = (f"best.raw.{name}" for name in REGISTER_COLUMNS)
    return best_records.select(*raw_columns, "best.known_region", "source_rows")


def _with_preferred_spellings(records: DataFrame, variants: DataFrame) -> DataFrame:
    """Add ``preferred_region`` and ``preferred_locality_name``."""
    variants = materialize(
        variants.filter(F.col("spelling") != F.col("preferred_spelling"))
    )
    for place_column, join_key in zip(
        _PLACE_COLUMNS, ("known_region", "locality_name")
    ):
        lookup = variants.filter(F.col("column_name") == place_column).select(
            "spelling", "preferred_spelling"
        )
        preferred_column = f"preferred_{place_column}"
        joined = join_materialized(
            records, lookup.toDF(join_key, preferred_column), [join_key], "left"
        )
        records = joined.withColumn(
            preferred_column, F.coalesce(preferred_column, join_key)
        )
    return records


def _apply_corrections(best_records: DataFrame) -> DataFrame:
    """Return corrected, typed records, each with a ``corrections`` array sorted by column name."""
    values = {name: _parse_or_repair(name) for name in _REPAIR_FUNCTIONS}
    is_changed = {
        name: _parse_column(name).isNull() & values[name].isNotNull()
        for name in _REPAIR_FUNCTIONS
    }
    for place_column in _PLACE_COLUMNS:
        values[place_column] = F.col(f"preferred_{place_column}")
        is_changed[place_column] = ~values[place_column].eqNullSafe(F.col(place_column))

    def build_correction(name: str) -> Column:
        value_fields = F.col(name).alias("raw_text"), values[name].cast("string").alias(
            "new_value"
        )
        return F.when(
            is_changed[name], F.struct(F.lit(name).alias("column_name"), *value_fields)
        )

    corrections = F.array_compact(F.array(*map(build_correction, sorted(is_changed))))
    identifiers = {name: parsed(name) for name in ("house_id", "communal_service_id")}
    typed = best_records.withColumns(
        {**values, **identifiers, "corrections": corrections}
    )
    records = typed.select(*REGISTER_COLUMNS, "source_rows", "corrections")
    return records.withColumnRenamed("maintenance_year", "year_built")


def correct_register(raw: DataFrame) -> CorrectedRegister:
    """Build one corrected, typed record for each positive building id.

    A missing region is recovered from the full address. Region and town names are normalised to
    their most frequent spelling. Numbers that fail to parse are repaired if unambiguous; ids are
    never repaired, and an unknown ``year_built`` is null. Rows are deduplicated by id as in
    ``select_best_records``, but year and area are compared after repair. ``corrected_columns``
    lists the columns changed in each record, and the log has one row per correction.

    Rows that are still incomplete or have no positive id are returned unchanged in ``set_aside``.
    Their count plus the sum of ``source_rows`` equals the export's row count.
    """
    # One scan of the place names provides the known regions, spelling variants and row count.
    spellings = count_spellings(raw, _PLACE_COLUMNS)
    region_counts = spellings.filter(F.col("column_name") == "region").select(
        F.col("spelling").alias("region"), F.col("row_count").alias("count")
    )
    variants = find_name_variants(raw, _PLACE_COLUMNS, spellings)
    with_region = _with_known_region(
        raw.select(*REGISTER_COLUMNS), build_region_lookup(raw, region_counts)
    )
    required = tuple(
        "known_region" if name == "region" else name for name in REQUIRED_COLUMNS
    )
    is_usable = is_complete(required) & has_usable_id()
    records = materialize(
        _apply_corrections(
            _with_preferred_spellings(
                _select_best_records(with_region.filter(is_usable)), variants
            )
        )
    )
    corrected_columns = F.array_join("corrections.column_name", ",")
    return CorrectedRegister(
        register=records.withColumn("corrected_columns", corrected_columns).drop(
            "corrections"
        ),
        log=records.select("house_id", F.inline("corrections")),
        set_aside=with_region.filter(~is_usable).select(*REGISTER_COLUMNS),
        raw_rows=region_counts.agg(F.sum("count")).first()[0] or 0,
    )
