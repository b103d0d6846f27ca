import pytest

from rosterlens.llm import queries
from rosterlens.llm.__main__ import main
from tests.support import assert_same_rows, collect_rows, sample_folder


def test_writes_query_result_as_parquet(spark, tmp_path):
    input_dir = sample_folder("sf0.001")
    output_dir = str(tmp_path / "licenses")
    main(["stated_licenses", "--data", input_dir, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir),
        collect_rows(queries.stated_licenses(spark, input_dir)),
    )


def test_help_lists_queries_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "similar_documents" in help_text and "standard_mix" not in help_text
