"""The command line lists jobs, runs one into a new folder, and refuses to replace output."""

import pytest

from reelhouse.__main__ import main


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "top_rated_movies:" in out and "warehouse_refresh:" in out


def test_run_writes_a_new_folder_only(spark, data_dir, scratch):
    target = f"{scratch}/latest"
    main(["run", "latest_ratings", f"{data_dir}/sf0.001", "--out", target])
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(Exception):
        main(["run", "latest_ratings", f"{data_dir}/sf0.001", "--out", target])
