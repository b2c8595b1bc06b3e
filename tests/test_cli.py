import json

import pytest

from casemart.cli import main
from casemart.plans.warehouse import Warehouse
from tests.support import DELTA_CSV, HISTORY_CSV


def test_warehouse_lifecycle_end_to_end(spark, odd_folder, tmp_path, capsys):
    root = f"{tmp_path}/warehouse"
    landing_dir = tmp_path / "landing"
    lexicon = f"{odd_folder}/sentiment_lexicon.parquet"

    def run_cli(*args: str) -> list[str]:
        capsys.readouterr()
        assert main(args) == 0
        return capsys.readouterr().out.splitlines()

    landing_dir.mkdir()
    (landing_dir / "history.csv").write_text(HISTORY_CSV)
    run_cli("build", root, str(landing_dir), "--lexicon", lexicon)
    (landing_dir / "delta.csv").write_text(DELTA_CSV)
    run_cli("load", root, str(landing_dir), "--lexicon", lexicon)

    (hit,) = map(
        json.loads, run_cli("search", root, "neurology AND surgery", "--year", "2018")
    )
    assert (hit["load_no"], hit["findings"]) == (1, "Neurology advised surgery.")
    count_sql = "SELECT count(*) n FROM silver_fact JOIN silver_dim_date USING (date_sk) WHERE reference_id LIKE '%SAM%'"
    assert run_cli("sql", root, count_sql) == ['{"n":2}']
    assert len(run_cli("unused", root)) == 3
    # The check fails because the history file contains a duplicate id.
    assert main(["check", root]) == 1

    run_cli("index", root, "--cells")
    # The corpus has too few co-occurrences to learn word embeddings, so search falls back on texts containing the term.
    (hit,) = map(
        json.loads, run_cli("search", root, "surgery", "--cells", "--year", "2018")
    )
    assert (hit["hit_rank"], hit["load_no"], hit["row_id"], hit["findings"]) == (
        1,
        1,
        0,
        "Neurology advised surgery.",
    )
    ivf_index = Warehouse(spark, root).concept_cells
    assert {row.segment for row in ivf_index.census().collect()} == {0, 1}

    raw_path, *_ = run_cli("publish", root)
    assert spark.read.parquet(raw_path).count() == 11
    run_cli("withdraw", root, "1")
    run_cli("load", root, str(landing_dir), "--lexicon", lexicon)
    assert (
        spark.read.parquet(raw_path).count() == 7
        and run_cli("search", root, "neurology") == []
    )
    assert {row.segment for row in ivf_index.census().collect()} == {0}


def test_check_fails_when_warehouse_does_not_exist(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["check", str(tmp_path)])
    assert "there is no warehouse" in capsys.readouterr().err


def test_build_from_empty_directory_exits_without_writing(
    spark, odd_folder, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "build",
                f"{tmp_path}/warehouse",
                str(tmp_path),
                "--lexicon",
                f"{odd_folder}/sentiment_lexicon.parquet",
            ]
        )
    assert "nothing was replaced" in capsys.readouterr().err and not list(
        tmp_path.iterdir()
    )


def test_enrich_backfills_rows_after_model_failure(spark, odd_folder, tmp_path):
    root = f"{tmp_path}/_warehouse"
    (tmp_path / "history.csv").write_text(HISTORY_CSV)
    # None of the findings are valid JSON, so this stub model fails on all of them.
    assert main(["build", root, str(tmp_path), "--model", "json:loads"]) == 0
    assert (
        Warehouse(spark, root).fact.read().filter("sentiment IS NOT NULL").count() == 0
    )
    assert (
        main(["enrich", root, "--lexicon", f"{odd_folder}/sentiment_lexicon.parquet"])
        == 0
    )
    assert (
        Warehouse(spark, root).fact.read().filter("sentiment IS NOT NULL").count() == 5
    )
