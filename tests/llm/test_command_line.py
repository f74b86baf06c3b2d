"""Tests for the corpus jobs CLI."""

from seriesforge.llm.__main__ import main
from tests.support import dataset_path, read_landed


def test_writes_job_output_to_printed_path(spark, tmp_path, capsys):
    main(
        [
            "license_findings",
            "--data",
            dataset_path("sf0.001"),
            "--save",
            str(tmp_path),
        ],
        spark,
    )
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.count() == len(read_landed(dataset_path("sf0.001"), "documents"))
