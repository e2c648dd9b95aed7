from __future__ import annotations

from starkeep.cli import main
from tests.shop import FEBRUARY, JANUARY, make_order_line, make_shop_rows
from tests.support import rows_of, write_tables


def test_refresh_validate_and_query(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    output = str(tmp_path / "output")
    january_source = write_tables(
        tmp_path / "january",
        make_shop_rows(JANUARY, {1: "Acme"}, [make_order_line(10, 1)]),
    )
    february_source = write_tables(
        tmp_path / "february", make_shop_rows(FEBRUARY, {1: None, 2: "Birch"})
    )

    assert main(["refresh", january_source, warehouse], spark) == 0
    assert "fact_sales +1" in capsys.readouterr().out
    assert main(["validate", january_source, warehouse, "--rerun"], spark) == 0
    assert (
        main(
            ["query", "reports.sales.sales_star", warehouse, "--output", output], spark
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output), "customer_name", "product_name") == [
        ("Acme", "Rope")
    ]
    assert (
        main(
            [
                "sql",
                warehouse,
                "SELECT weekday_name FROM fact_sales JOIN dim_date USING (date_key)",
            ],
            spark,
        )
        == 0
    )
    assert "söndag" in capsys.readouterr().out

    assert main(["refresh", february_source, warehouse, "--no-screen"], spark) == 1
    assert "customer_name breaks not_null" in capsys.readouterr().out
    assert main(["update", february_source, warehouse], spark) == 0
    assert main(["validate", february_source, warehouse], spark) == 1


def test_missing_source_is_rejected_before_creating_warehouse(spark, tmp_path, capsys):
    assert (
        main(
            ["catch-up", str(tmp_path / "nowhere"), str(tmp_path / "warehouse")], spark
        )
        == 1
    )
    assert "refused: customers is missing" in capsys.readouterr().out
    assert not (tmp_path / "warehouse").exists()
