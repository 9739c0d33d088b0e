"""End-to-end CLI tests for the warehouse lifecycle."""

import pytest

from hazeline.cli import main
from tests.support import (
    air,
    city,
    make_hourly_body,
    response,
    update,
    values,
    write_tables,
)

# Synthetic city list; the second entry is missing its time zone.
CITY_LIST_CSV = """entry_id,city_name,state_region,country,latitude,longitude,timezone
1,Aston,,United States,40.0,-105.0,America/Denver
2,Brill,,United States,41.0,-104.0,
"""


def test_end_to_end_from_setup_to_dashboard(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    cities_csv = tmp_path / "cities.csv"
    cities_csv.write_text(CITY_LIST_CSV)
    landing = write_tables(
        tmp_path / "landing",
        feed_responses=[
            response(1, 1, "air_quality", 1, make_hourly_body([0, 1], us_aqi=[40, 60]))
        ],
        air_quality_updates=[update(1, 5, air(1, 1, 160))],
    )
    outputs = {
        name: str(tmp_path / name)
        for name in ("history", "latest", "recent", "dashboard", "replayed")
    }
    commands = [
        ["setup", warehouse, str(cities_csv)],
        ["refresh", warehouse, landing, "--as-of", "2025-11-01T12:00"],
        ["merge", warehouse, landing],
        ["check", warehouse],
        ["publish", warehouse, outputs["dashboard"]],
        ["replay", warehouse, outputs["replayed"]],
        [
            "stream",
            warehouse,
            landing,
            "air_quality",
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ],
        [
            "query",
            warehouse,
            "city_history",
            "--city-name",
            "Aston",
            "--save",
            outputs["history"],
        ],
        [
            "sql",
            warehouse,
            "SELECT * FROM mart_latest_city_risk",
            "--save",
            outputs["latest"],
        ],
        [
            "sql",
            warehouse,
            "TABLE mart_city_hourly_risk",
            "--since",
            "2025-11-01T01:00Z",
            "--save",
            outputs["recent"],
        ],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)

    assert "Brill" in capsys.readouterr().out
    assert values(spark.read.parquet(outputs["history"]), "us_aqi") == [40, 160]
    assert values(spark.read.parquet(outputs["recent"]), "us_aqi") == [160]
    assert values(spark.read.parquet(outputs["latest"]), "city_name", "risk_label") == [
        ("Aston", "Severe")
    ]
    assert values(
        spark.read.parquet(f"{outputs['dashboard']}/risk_ranking.parquet"), "position"
    ) == [1]
    assert values(
        spark.read.parquet(f"{outputs['replayed']}/air_quality_hourly.parquet"),
        "us_aqi",
    ) == [40, 60]


@pytest.mark.parametrize(
    ("options", "statuses"),
    [([], [1, 0]), (["--feeds", "weather"], [1]), (["--from-run", "2"], [0])],
)
def test_failed_run_sets_exit_status_once(spark, tmp_path, options, statuses):
    rows = [
        response(1, 1, "weather", 1, None, status_code=503),
        response(2, 2, "weather", 1, "{}"),
    ]
    origin = write_tables(tmp_path / "origin", cities=[city(1)], feed_responses=rows)
    warehouse = str(tmp_path / "w")
    assert (
        main(
            [
                "setup",
                warehouse,
                f"{origin}/incoming_cities.parquet",
                "--origin",
                origin,
            ]
        )
        == 0
    )
    assert [main(["ingest", warehouse, origin, *options]) for _ in statuses] == statuses


def test_build_rejects_nonexistent_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="run setup first"):
        main(["build", str(tmp_path / "mistyped")])
    assert not list(tmp_path.iterdir())
