import pytest

from wattfleet.catalog import MAX_CATALOG_ROWS, MEASURE_GROUPS, Catalog, column_names
from wattfleet.sources import tables
from wattfleet.standard import build_standard_coils


def facts(entry) -> dict:
    fields = entry._replace(descr="")._asdict()
    return {
        name: list(value) if name == "phases" else value
        for name, value in fields.items()
    }


def test_generated_catalogs_match_catalog_tables(spark, data_dir, catalog):
    assert list(map(facts, catalog.measures)) == list(
        map(facts, tables.catalog(spark, data_dir).measures)
    )
    assert list(map(facts, build_standard_coils())) == list(
        map(facts, tables.read_coils(spark, data_dir))
    )


def test_resolves_measure_by_number_code_or_csv_code(catalog):
    assert column_names(catalog.resolve([16, "17", "P∑", "kWh SYS_exp"])) == [
        "p1",
        "p2",
        "psys",
        "kwhsys_exp",
    ]
    assert len(catalog.resolve()) == 165


def test_filters_measures_by_group_and_phase(catalog):
    assert [len(catalog.in_group(group)) for group in MEASURE_GROUPS] == [
        30,
        40,
        40,
        40,
        10,
        5,
    ]
    assert column_names(catalog.on_phase("2"))[:4] == ["v2n", "v12", "v23", "a2"]


@pytest.mark.parametrize(
    ("method", "name"),
    [("find", "p∑"), ("find", "167"), ("in_group", "state"), ("on_phase", "4")],
)
def test_rejects_unknown_names(catalog, method, name):
    with pytest.raises(ValueError, match="Unknown"):
        getattr(catalog, method)(name)


def test_rejects_table_exceeding_max_catalog_rows(spark, data_dir):
    oversized_df = tables.read_table(spark, data_dir, "measure_catalog").selectExpr(
        "*", "explode(sequence(1, 10))"
    )
    with pytest.raises(ValueError, match=str(MAX_CATALOG_ROWS)):
        Catalog.from_table(oversized_df)
