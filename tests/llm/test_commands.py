"""CLI tests for queries that need no preprocessed input. All turns and words are synthetic."""

from barloom.llm.__main__ import main
from tests.build import create_df


def test_cli_runs_transcript_repair_and_spelling_queries(spark, tmp_path):
    def run_query(query: str):
        main([query, "--data", str(tmp_path), "--output", str(tmp_path / query)])
        return spark.read.parquet(str(tmp_path / query))

    turns = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for conv_id in range(60)
        for turn in range(4)
    ]
    tables = {
        "conversations": create_df(
            spark, "conv_id long, turn long, role string, text string", turns[:-1]
        ),
        "transcripts": create_df(spark, "text string", [("Human: Hi.\nAI: Hello.",)]),
        "documents": create_df(
            spark, "text string", [("separate " * 20 + "seperate " * 2,)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    expected_chatml = (
        "<|im_start|>user\nHi.<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert run_query("formatted_transcripts").first().text == expected_chatml
    assert run_query("repaired_conversations").where("cost > 0").select(
        "conv_id", "audit"
    ).collect() == [(59, "KKKI")]
    assert run_query("spelling_groups").select("root").collect() == [("separate",)] * 2
