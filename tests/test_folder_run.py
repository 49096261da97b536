"""Reading files by path and the job from folder to folder.  The pages are made up for the test."""

import os
import random

import pytest

from verdant.plans import folder_run
from verdant.schema import LABELED_FIELDS
from verdant.sources.text_files import folder_lines


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write("".join(f"{line}\n" for line in lines))


def _page(rng, n, label=None):
    numbers = [f'"{rng.gauss(3.0 * (label or 0), 1):.3f}"' for _ in range(14)]
    fields = [f'"http://site/{n}"', f'"{n}"', '"text"', '"news"', *numbers]
    return "\t".join(fields + ([f'"{label}"'] if label is not None else []))


def test_one_header_per_file(spark, scratch_dir):
    files = {"a/train-0.tsv": ["", "x", "", "y\r"], "b/train-0.tsv": ["head", "head", "z"], "b/test-1.tsv": ["only"], "c/test-2.tsv": [f"line {i}" for i in range(30_000)]}
    for name, lines in files.items():
        _write(f"{scratch_dir}/{name}", lines)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "50000")  # so that the long file is read in several blocks
    try:
        rows = folder_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(r["line"] for r in rows) == sorted(line for lines in files.values() for line in lines)
    assert sorted((r["file_name"], r["line"]) for r in rows if r["line_no"] == 0) == [
        ("/test-1.tsv", "only"), ("/test-2.tsv", "line 0"), ("/train-0.tsv", ""), ("/train-0.tsv", "head"),
    ]


def test_folder_to_folder(spark, scratch_dir):
    rng = random.Random(1)
    judged = [_page(rng, n, n % 2) for n in range(300)]
    _write(f"{scratch_dir}/in/train-0.tsv", ["", *judged[:150], "broken"])
    _write(f"{scratch_dir}/in/train-1.tsv", ["\t".join(LABELED_FIELDS), *judged[150:]])
    _write(f"{scratch_dir}/in/test-0.tsv", ["head", *[_page(rng, n) for n in range(40)]])
    for tuned in (False, True):
        out = f"{scratch_dir}/out-{tuned}"
        (r,) = folder_run.run(spark, f"{scratch_dir}/in", out, tuned).collect()
        lines = [r["value"] for r in spark.read.text(out).collect()]
        assert len(lines) == r["scored_rows"] == 40 and all(line.startswith(" 網址：  http://site/") for line in lines)
        assert r["evergreen_rows"] == sum(line.endswith("長青網頁(evergreen)") for line in lines)
        assert r["labeled_rows"] == 300 == r["train_rows"] + r["validation_rows"] + r["test_rows"]
        assert r["validation_auc"] > 0.9 and r["test_auc"] > 0.9
        with pytest.raises(FileExistsError):
            folder_run.run(spark, f"{scratch_dir}/missing", out, tuned)
