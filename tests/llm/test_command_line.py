from tickwarden.llm.__main__ import QUERIES, main


def test_cli_registers_all_queries_and_runs_one_by_name(spark, sample_dir, tmp_path):
    assert len(QUERIES) == 10
    main(
        [
            "embedding_neighbours",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    ranks_df = spark.read.parquet(str(tmp_path / "out")).select("rank").distinct()
    assert sorted(row["rank"] for row in ranks_df.collect()) == list(range(1, 21))
