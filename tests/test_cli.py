"""End-to-end CLI tests, from raw input files to dashboard tables."""

import json
from pathlib import Path
from zonepulse.cli import main
from zonepulse.streaming.outputs import PREDICTIONS


def test_stage_failure_aborts_run_with_nonzero_exit_code(spark, folder, caplog):
    assert main(["retrain", folder, f"{folder}/out"], spark) == 1
    assert main(["train", f"{folder}/out/features", f"{folder}/out"], spark) == 1
    assert (
        main(["predict", "1,x", folder, folder], spark) == 1
        and "comma-separated" in caplog.text
    )
    assert (
        "no files named" in caplog.text
        and "Run 'preprocess' and then 'features' first" in caplog.text
    )
    assert not Path(folder, "out").exists()
