from footfall.llm.__main__ import main
from tests.llm.support import write_documents
from tests.support import collect_sorted_rows


def test_prints_and_writes_report(spark, tmp_path, capsys, tokenizer_dir):
    data_dir = write_documents(tmp_path, ["two words"])
    main(["document_token_counts", data_dir, "--output", f"{data_dir}/counts"], spark)
    assert capsys.readouterr().out.strip().endswith("0\t9\t2\tFalse")
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/counts")) == [
        (0, 9, 2, False)
    ]
