import runpy
from pathlib import Path

from starmart.cli import discover_jobs
from starmart.llm import jobs
from tests.support import read_raw_rows


def test_job_runs_from_command_line(spark, sample_dir, tmp_path, monkeypatch):
    arguments = [
        "extract_articles",
        sample_dir,
        "--output",
        str(tmp_path / "articles.parquet"),
    ]
    monkeypatch.setattr("sys.argv", ["starmart.llm", *arguments])
    runpy.run_module("starmart.llm", run_name="__main__")
    assert len(read_raw_rows(tmp_path, "articles")) == len(
        read_raw_rows(sample_dir, "pages")
    )


def test_readme_lists_every_job():
    readme = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs(jobs) if f"| `{name}` |" not in readme] == []
