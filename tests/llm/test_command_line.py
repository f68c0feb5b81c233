from shopgauge.llm.__main__ import main
from tests.llm.support import sample_rows
from tests.support import sample_tables


def test_query_writes_one_row_per_document(spark, tmp_path):
    main(["quality", sample_tables("sf0.001"), f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        sample_rows("sf0.001")
    )
