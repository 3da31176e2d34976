import pytest

from tests.builders import (
    at,
    replicate_for_meters,
    rows,
    make_meter_readings,
    write_files,
)
from wattfleet.cli import main


def test_ingest_series_and_export_end_to_end(spark, tmp_path, capsys):
    logs = write_files(
        tmp_path / "logs",
        {"A_1.csv": "Date;Time;P1\n8/3/2024;0:00:01;10\n8/3/2024;0:00:02;30\n"},
    )
    store_path = str(tmp_path / "meters.store")
    output_path = str(tmp_path / "series.parquet")

    main(["ingest", logs, store_path])
    assert "|added |A_1.csv" in capsys.readouterr().out

    main(
        [
            "--save",
            output_path,
            "series",
            store_path,
            "P1",
            "--range",
            "yesterday",
            "--today",
            "2024-03-09",
        ]
    )
    assert rows(spark.read.parquet(output_path)) == [("A", at(), 20)]

    main(["export", store_path, str(tmp_path / "export"), "--measures", "16"])
    [export_file] = (tmp_path / "export").glob("A_*.log")
    assert (
        export_file.read_text()
        == "Date&Time P1\n2024-03-08T00:00:01 10.000\n2024-03-08T00:00:02 30.000\n"
    )


def test_meter_filter_phase_filter_and_custom_resample_rule(spark, tmp_path):
    source_path = str(tmp_path / "readings.parquet")
    output_path = str(tmp_path / "series.parquet")
    replicate_for_meters(
        make_meter_readings(
            spark, [at(0), at(1800)], p1=[1, 1], p2=[2, None], f=[49, 51]
        ),
        3,
    ).write.parquet(source_path)

    main(
        [
            "--save",
            output_path,
            "series",
            source_path,
            "frequency",
            "--meters",
            "M1",
            "--range",
            "2024",
            "--rule",
            "1H",
        ]
    )
    assert rows(spark.read.parquet(output_path)) == [("M1", "frequency", "f", at(), 50)]

    main(
        [
            "export",
            source_path,
            str(tmp_path / "report"),
            "--meters",
            "M2",
            "--phase",
            "2",
            "--labelled",
        ]
    )
    [report] = (tmp_path / "report").glob("*.txt")
    assert report.name.startswith("M2_")
    assert [line.split()[0] for line in report.read_text().splitlines()] == [
        "P2",
        "2.000",
        "P2",
    ]


def test_lists_populated_measures_and_describes_date_range(spark, tmp_path):
    source_path, measures_path, stats_path = (
        str(tmp_path / f"{name}.parquet") for name in ("readings", "held", "described")
    )
    make_meter_readings(
        spark, [at(0), at(1), at(days=1)], p1=[1, 3, 99], f=[None] * 3
    ).write.parquet(source_path)

    main(["--save", measures_path, "measures", "--held-by", source_path])
    assert rows(spark.read.parquet(measures_path), "measure", "n_values") == [("p1", 3)]

    main(
        [
            "--save",
            stats_path,
            "describe",
            source_path,
            "--measure",
            "P1",
            "--range",
            "2024-03-08",
            "--percentiles",
            "2.5",
        ]
    )
    assert rows(
        spark.read.parquet(stats_path),
        "n",
        "get_json_object(stats_json, \"$['2.5%']\")",
    ) == [(2, "1.05")]


def test_lists_measures_with_all_identifiers(spark, capsys):
    main(["measures"])
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == 167
    assert output_lines[33].split()[:4] == ["33", "+kWh∑", "kWhSYS_imp", "Wh"]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "energy_per_century", "data"])
    assert "invalid choice" in capsys.readouterr().err
