"""Test that the documentation stays in sync with the code."""

import re
from pathlib import Path

from snapledger import catalog

REPO_ROOT = Path(__file__).parent.parent


def test_documented_jobs_match_catalog():
    markdown = (REPO_ROOT / "docs/jobs.md").read_text()
    documented_jobs = re.findall(r"^\| \[`(\w+)`\]\S+ \| (.*) \|$", markdown, re.M)
    assert dict(documented_jobs) == {
        name: catalog.summary(job) for name, job in catalog.discover_jobs().items()
    }


def test_readme_example_runs(spark, tmp_path, out_dir, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```", (REPO_ROOT / "README.md").read_text(), re.S
    )
    page_path = tmp_path / "page.json"
    page_path.write_text(
        '[{"refund_id": "R1", "refunded_on": "8/2/2025", "amount": 1.005}]'
    )
    exec(example, {"spark": spark, "pages": str(page_path), "warehouse": out_dir})
    assert re.search(r"R1\| *2025-08-02\| *1\.01", capsys.readouterr().out)
