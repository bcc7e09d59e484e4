import os

from tablewash.__main__ import main


def test_cli_runs_a_job(spark, sf001, scratch, capsys):
    main(["drive.catalog_first_n", sf001])
    assert capsys.readouterr().out.strip() == "10"
    out = f"{scratch}/first_n"
    main(["drive.catalog_first_n", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 10
    assert os.environ["TEST_DATA_DIR"]
