"""End-to-end CLI tests, from argument parsing to persisted tables."""

import pytest

from tests.support import assert_rows
from tillhouse.cli import main
from tillhouse.jobs import JOBS


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert all(line.endswith(".") for line in lines[1::2])


def test_report_reads_data_persisted_by_previous_command(spark, small, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output_path = str(tmp_path / "result")
    update_args = [
        "--input",
        small,
        "--set",
        "description=Paper bag",
        "--database",
        "first_command",
    ]
    update_args += ["--set", "product_code=10001/01/001"]
    main(["run", "update_description", *warehouse_args, *update_args])
    main(
        [
            "run",
            "stock_valuation",
            *warehouse_args,
            "--database",
            "second_command",
            "--output",
            output_path,
        ]
    )
    product_df = spark.read.parquet(output_path).filter("product_code = '10001/01/001'")
    assert_rows(product_df.select("product_description").distinct(), [("Paper bag",)])


@pytest.mark.parametrize(
    "arguments",
    [
        ["customer_age"],
        ["customer_age", "--input", "inputs", "--warehouse", "stored"],
        ["update_description", "--input", "inputs", "--set", "product_code=A"],
        ["no_such_job", "--input", "inputs"],
        ["customer_age", "--input", "inputs", "--set", "colour=red"],
        ["customer_age", "--input", "inputs", "--set", "as_of=soon"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
