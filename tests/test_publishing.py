"""Tests for publishing, the daily job and merging corrections."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from housebook.cli import main
from housebook.jobs import triage
from housebook.jobs.merge import merge_changes
from housebook.operators.cleaning import clean
from housebook.sources.store import TableStore
from tests.awkward import START_TIME, build_csv_text, encode_utf16le_with_bom
from tests.support import create_df, make_house, get_physical_plan, to_tuples

REPORT_NAMES = {
    "year_stats",
    "top_regions",
    "top_localities",
    "region_area_extremes",
    "decade_histogram",
}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "target"))


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    rows = [
        make_house(house_id="2"),
        make_house(population="-1"),
        make_house(maintenance_year="1950"),
        make_house(square=None),
    ]
    (export_dir / "a.csv").write_bytes(encode_utf16le_with_bom(build_csv_text(rows)))
    (export_dir / "b.csv").write_bytes(
        encode_utf16le_with_bom(build_csv_text([make_house()], sorted(make_house())))
    )
    (export_dir / "c.csv").write_bytes(b"made-up junk")
    return str(export_dir)


def create_df_with_ids(spark, house_ids):
    return create_df(
        spark, (make_house(house_id=str(house_id)) for house_id in house_ids)
    )


def make_change_row(
    change_id, house_id, offset_minutes, change_kind="upsert", **fields
):
    changed_at = START_TIME + timedelta(minutes=offset_minutes)
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "logged_at": START_TIME,
        "change_kind": change_kind,
    }
    return {**metadata, **make_house(house_id=str(house_id), **fields)}


def test_rerun_overwrites_quarantine_table(spark, store):
    triage.quarantine_invalid_rows(create_df(spark, [make_house(square=None)]), store)
    triage.quarantine_invalid_rows(
        create_df(spark, [make_house(), make_house(maintenance_year="1900")]), store
    )
    assert [row.reason for row in store.read(triage.QUARANTINE).collect()] == [
        "before_1970"
    ]
    assert list(Path(store.root.path).rglob("reason=before_1970"))


def test_cli_subcommands(spark, store, export, awkward_dir, tmp_path, capsys):
    main(["refresh", export, store.root.path, "--view", "register"])
    assert spark.table("register").count() == 2
    main(["sql", store.root.path, "SELECT sum(house_id) * 111 AS total FROM houses"])
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("stored_rows=2", "333", "decade_histogram"))
    main(["run", "top_regions", awkward_dir, "--save", str(tmp_path / "saved")])
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 10
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "top_regions", awkward_dir, "--output-dir", str(tmp_path)])
