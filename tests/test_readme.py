"""Check that the README's Python examples run in order, as written."""

import re
from pathlib import Path

from tests.support import assert_rows

README = Path(__file__).resolve().parents[1] / "README.md"


def test_examples_run(spark, tmp_path, capsys):
    examples = "\n".join(
        re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    )
    exec(examples.replace("/data/lake", str(tmp_path)), {})

    assert_rows(spark.table("shop.orders_curated"), [("Top", 2, 7.5), (None, 1, 40.0)])
    assert_rows(
        spark.table("shop.orders_per_buyer"), [("ann", 1), ("bob", 1), (None, 1)]
    )
    assert_rows(
        spark.table("shop.customers").select("customer_id", "tier"), [("ann", "Top")]
    )
    assert "current_tier" in capsys.readouterr().out
