import pytest

from tests.comparing import assert_rows_equal
from tillhouse.cli import JOBS, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert set(JOBS) <= set(help_words)


def test_job_parameters_are_exposed_as_cli_options(spark, awkward_shop, target):
    main(
        ["top_products_per_category", awkward_shop, "--places", "1", "--output", target]
    )
    assert_rows_equal(spark.read.parquet(target), [(1,)], "max(sales_rank)")


def test_prints_result_when_output_is_omitted(spark, awkward_shop, capsys):
    main(["revenue_by_payment_method_oltp", awkward_shop])
    assert "Wire" in capsys.readouterr().out
