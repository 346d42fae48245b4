"""Tests for register corrections, using synthetic rows with hand-computed expectations."""

import pytest

from housebook.jobs import triage
from housebook.sources.store import TableStore
from tests.support import create_df, make_house, to_tuples

INVALID_ROWS = [
    make_house(house_id="0"),
    make_house(house_id="1 2"),
    make_house(house_id="1", square=None),
    make_house(house_id="1", region=None, full_address="Запад, г. Альфа"),
]
VALID_ROWS = [
    make_house(house_id="1"),
    make_house(
        house_id="2", region=None, full_address=" СЕВЕР , д. 2", locality_name="АЛЬФА"
    ),
    make_house(
        house_id="3",
        region="север ",
        latitude="55,5",
        population="около 12,7",
        square="1,234",
    ),
    # Both duplicates have a year and an area after repair, so the lower raw year breaks the tie.
    make_house(house_id="4", maintenance_year="1980-1983", square="70 м²"),
    make_house(house_id="4"),
    make_house(house_id="5", maintenance_year="давно", communal_service_id="1,5"),
    # A recovered region still counts as null when ranking duplicates.
    make_house(house_id="6", region=None, latitude="1"),
    make_house(house_id="6"),
]


def test_export_is_scanned_once_each_for_locations_records_and_remaining_rows(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    raw_df = create_df(spark, VALID_ROWS + INVALID_ROWS)
    triage.apply_corrections(
        raw_df.mapInArrow(count_rows, raw_df.schema), TableStore(spark, str(tmp_path))
    )
    assert rows_read.value == 3 * len(VALID_ROWS + INVALID_ROWS)
